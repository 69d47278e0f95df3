SELECT
    check_in_month, count(*) AS num_rows, count(DISTINCT property_id) AS num_properties,
    min(check_in) AS first_check_in, max(check_in) AS last_check_in, sum(cents) / 100 AS total_revenue_zar
FROM modelled
GROUP BY ALL
