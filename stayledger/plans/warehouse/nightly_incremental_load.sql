WITH loaded AS (
    SELECT
        *,
        landed_at::DATE + (hour(landed_at) >= 3)::INTEGER AS load_date,
        row_number() OVER (PARTITION BY booking_id ORDER BY load_date, row_id) > 1 AS seen,
        NOT seen AND own_faults = [] AS kept
    FROM judged
)
SELECT
    load_date, count(*) AS raw_rows, count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (NOT kept) AS quarantined_rows, count(*) FILTER (seen) AS duplicate_rows,
    sum(cents) FILTER (kept) / 100 AS kept_revenue_zar, (sum(kept_rows) OVER (ORDER BY load_date))::BIGINT AS table_rows
FROM loaded
GROUP BY load_date
