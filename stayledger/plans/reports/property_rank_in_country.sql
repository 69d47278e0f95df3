SELECT
    country, property_name, sum(cents) / 100 AS total_revenue_zar, count(booking_id) AS num_bookings,
    rank() OVER (PARTITION BY country ORDER BY sum(cents) DESC NULLS LAST) AS revenue_rank_in_country
FROM modelled
GROUP BY country, property_id, property_name
