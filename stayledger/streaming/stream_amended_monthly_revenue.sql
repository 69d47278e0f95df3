SELECT
    check_in_month, count(*) AS num_bookings, count(update_id) AS amended_bookings,
    sum(cents) / 100 AS total_revenue_zar
FROM merged
WHERE own_faults = []
GROUP BY ALL
