WITH nights AS (
    SELECT
        property_id,
        unnest(range(check_in::DATE, check_out::DATE, INTERVAL 1 DAY)) AS night,
        revenue_zar / (check_out::DATE - check_in::DATE) AS earned
    FROM priced
),
months AS (
    SELECT
        property_id, date_trunc('month', night)::DATE AS stay_month, count(*) AS room_nights,
        fsum(earned) AS earned_zar, favg(earned) AS daily_rate_zar
    FROM nights
    GROUP BY ALL
),
rooms AS (SELECT property_id, last(room_count ORDER BY row_id) AS room_count FROM properties GROUP BY ALL)
SELECT
    months.*,
    CASE WHEN room_count > 0 THEN day(last_day(stay_month)) * room_count END AS available_room_nights,
    room_nights / available_room_nights AS occupancy,
    earned_zar / available_room_nights AS revenue_per_room_zar
FROM months
JOIN rooms USING (property_id)
