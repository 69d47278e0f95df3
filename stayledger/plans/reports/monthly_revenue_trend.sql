SELECT check_in_month, sum(cents) / 100 AS total_revenue_zar, count(booking_id) AS num_bookings
FROM modelled
WHERE check_in_month BETWEEN DATE '2025-01-01' AND DATE '2025-12-01'
GROUP BY ALL
