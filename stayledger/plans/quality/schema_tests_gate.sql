WITH tested AS (
    SELECT 'cleaned' AS dataset, * FROM judged
    UNION ALL BY NAME
    SELECT 'modelled' AS dataset, * FROM modelled
    UNION ALL BY NAME
    SELECT unnest(['cleaned', 'modelled']) AS dataset
),
-- The last two rows have no row_id; they only keep an empty dataset in the result.
counts AS (
    SELECT
        dataset,
        count(row_id) - count(COLUMNS(['booking_id', 'property_id', 'check_in', 'check_out', 'revenue']))
            AS "not_null \0",
        count(DISTINCT booking_id) FILTER (copies > 1) AS "unique booking_id",
        count(*) FILTER (currency NOT IN ('USD', 'EUR', 'GBP', 'ZAR')) AS "accepted_values currency",
        count(*) FILTER (booking_channel NOT IN ('Direct', 'Website', 'OTA', 'Travel Agent', 'Unknown'))
            AS "accepted_values booking_channel",
        count(property_id) - count(listed) AS "relationships property_id"
    FROM (SELECT *, count(*) OVER (PARTITION BY dataset, booking_id) AS copies FROM tested)
    GROUP BY dataset
)
SELECT
    dataset, split_part(test, ' ', 1) AS test_name, split_part(test, ' ', 2) AS column_name, failures,
    failures = 0 AS passed, bool_or(dataset = 'modelled' AND failures > 0) OVER () AS reports_blocked
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE dataset) INTO NAME test VALUE failures)
