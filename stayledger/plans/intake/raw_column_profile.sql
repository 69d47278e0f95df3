WITH cells AS (
    SELECT 'raw_bookings' AS table_name, column_name, cell, row_id
    FROM (SELECT * FROM raw_bookings UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, file_id, landed_at))))
    UNION ALL
    SELECT 'raw_properties', column_name, cell, row_id
    FROM (SELECT * FROM raw_properties UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
    UNION ALL
    SELECT 'raw_fx_rates', column_name, cell, row_id
    FROM (SELECT * FROM raw_fx_rates UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
)
-- The added rows have no row_id; they only keep the columns of an empty table in the result.
SELECT
    table_name, column_name,
    count(row_id) AS num_rows,
    count(row_id) - count(cell) AS null_cells,
    count(*) FILTER (bare = '') AS blank_cells,
    count(*) FILTER (bare IN ('nan', '<NA>')) AS sentinel_cells,
    count(*) FILTER (bare != cell) AS padded_cells,
    count(DISTINCT bare) FILTER (bare NOT IN ('', 'nan', '<NA>')) AS distinct_values,
    max(length(cell)) AS max_length
FROM (SELECT *, regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS bare FROM cells)
GROUP BY ALL
