WITH pairs AS (
    SELECT max_nights, unnest([10, 20, 30, 50])::BIGINT AS max_guests
    FROM (SELECT unnest([14, 30, 60, 90, 120, 180])::BIGINT AS max_nights)
),
trials AS (
    SELECT
        *,
        list_min(
            list_filter(faults, lambda n: n NOT IN (5, 9))
            || [if(num_nights > max_nights, 5, NULL), if(num_guests > max_guests, 9, NULL)]
        ) AS fault
    FROM pairs
    LEFT JOIN judged ON true
)
SELECT
    max_nights, max_guests, count(row_id) - count(fault) AS kept_rows, count(fault) AS quarantined_rows,
    count(*) FILTER (fault = 5) AS rejected_for_nights, count(*) FILTER (fault = 9) AS rejected_for_guests,
    coalesce(sum(cents) FILTER (fault IS NULL), 0) / 100 AS kept_revenue_zar
FROM trials
GROUP BY ALL
