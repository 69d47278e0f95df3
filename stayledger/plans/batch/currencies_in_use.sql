SELECT
    currency, count(*) AS num_rows, fsum(revenue) AS total_revenue, fx_rate_to_zar,
    fx_rate_to_zar IS NOT NULL AS has_rate, sum(cents) / 100 AS total_revenue_zar
FROM priced
GROUP BY ALL
