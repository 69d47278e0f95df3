SELECT
    check_in_month, booking_channel, days_before::BIGINT AS days_before,
    count(*) FILTER (lead_days >= days_before) AS rows_in_hand,
    coalesce(sum(cents) FILTER (lead_days >= days_before), 0) / 100 AS revenue_in_hand_zar,
    rows_in_hand / count(*) AS share_in_hand
FROM (
    SELECT *, check_in::DATE - created_at::DATE AS lead_days, unnest([0, 7, 14, 30, 60, 90, 180]) AS days_before
    FROM priced
    WHERE created_at IS NOT NULL
)
GROUP BY check_in_month, booking_channel, days_before
