SELECT column_name, raw_value, count(*) AS num_rows, count(DISTINCT file_id) AS num_files, min(row_id) AS first_row_id
FROM typed_cells
WHERE cleans_to_null AND raw_value NOT IN ('', 'nan', '<NA>')
GROUP BY ALL
