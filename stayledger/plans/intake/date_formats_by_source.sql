SELECT
    source_system, column_name,
    CASE
        WHEN coalesce(raw_value, '') IN ('', 'nan', '<NA>') THEN 'missing'
        WHEN cleans_to_null THEN 'unparsed'
        WHEN raw_value LIKE '%/%' THEN 'day_first'
        ELSE 'iso'
    END AS date_format,
    count(*) AS num_cells,
    count(*) / sum(count(*)) OVER (PARTITION BY source_system, column_name) AS share
FROM typed_cells
LEFT JOIN extract_files USING (file_id)
WHERE column_name IN ('check_in', 'check_out', 'created_at')
GROUP BY source_system, column_name, date_format
