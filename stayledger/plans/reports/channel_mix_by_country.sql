SELECT
    country, year(check_in) AS check_in_year, count(booking_id) AS num_bookings, sum(cents) / 100 AS total_revenue_zar,
    coalesce(sum(cents) FILTER (booking_channel = 'Direct'), 0) / nullif(sum(cents), 0) AS direct_share,
    coalesce(sum(cents) FILTER (booking_channel = 'Website'), 0) / nullif(sum(cents), 0) AS website_share,
    coalesce(sum(cents) FILTER (booking_channel = 'OTA'), 0) / nullif(sum(cents), 0) AS ota_share,
    coalesce(sum(cents) FILTER (booking_channel = 'Travel Agent'), 0) / nullif(sum(cents), 0) AS travel_agent_share,
    coalesce(sum(cents) FILTER (booking_channel = 'Unknown'), 0) / nullif(sum(cents), 0) AS unknown_share
FROM modelled
GROUP BY ALL
