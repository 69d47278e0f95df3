SELECT
    landed_date, source_system, rejection_reason, count(*) AS rejected_rows,
    count(DISTINCT property_id) AS num_properties, count(*) / any_value(landed_rows) AS share_of_landed,
    coalesce(sum(cents) FILTER (revenue > 0), 0) / 100 AS revenue_held_zar
FROM (
    SELECT
        judged.*, source_system, judged.landed_at::DATE AS landed_date,
        count(*) OVER (PARTITION BY landed_date, source_system) AS landed_rows
    FROM judged
    LEFT JOIN extract_files USING (file_id)
)
WHERE rejection_reason IS NOT NULL
GROUP BY ALL
