SELECT
    row_id, currency, exchange_rate,
    currency IS NOT NULL AND row_id = max(row_id) OVER (PARTITION BY currency) AS applies
FROM all_rates
WHERE NOT dated
