SELECT 'Total raw rows ingested' AS issue, count(*) AS count, '—' AS resolution FROM raw_bookings
UNION ALL
SELECT 'Rows in clean dataset', count(*), 'Kept' FROM modelled
UNION ALL
SELECT coalesce(rejection_reason, 'Rows quarantined (total)'), count(*), 'Quarantined'
FROM judged
WHERE rejection_reason IS NOT NULL
GROUP BY ROLLUP (rejection_reason)
