SELECT
    booking_channel,
    count(booking_id) AS num_bookings,
    (20 * sum(num_nights) + count(*)) // (2 * count(*)) / 10 AS avg_nights,
    round(sum(cents) / count(cents)) / 100 AS avg_revenue_zar
FROM modelled
GROUP BY ALL
