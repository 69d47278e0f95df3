SELECT
    CASE grouping(country, region, property_id)
        WHEN 0 THEN 'property' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'all'
    END AS level,
    country, region, property_id,
    count(booking_id) AS num_bookings,
    sum(num_nights)::BIGINT AS total_nights,
    sum(cents) / 100 AS total_revenue_zar,
    sum(cents) / (SELECT nullif(sum(cents), 0) FROM modelled) AS revenue_share
FROM modelled
GROUP BY ROLLUP (country, region, property_id)
HAVING count(*) > 0
