SELECT property_name, country, sum(cents) / 100 AS total_revenue_zar, count(booking_id) AS num_bookings
FROM modelled
GROUP BY property_name, country
QUALIFY row_number() OVER (ORDER BY sum(cents) DESC NULLS LAST, property_name NULLS LAST, country NULLS LAST) <= 5
