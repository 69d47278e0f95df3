WITH ids AS (
    SELECT
        booking_id, count(*) AS num_copies, count(DISTINCT file_id) AS num_files, min(row_id) AS first_row_id,
        count(DISTINCT (
            property_id, check_in, check_out, num_guests, room_rate, currency, revenue, booking_channel, created_at
        )) AS num_versions,
        count(DISTINCT [COLUMNS(* EXCLUDE (booking_id, row_id, file_id))]) AS "\0"
    FROM (SELECT * EXCLUDE (update_id, landed_at, updated_at, updated_at_text, notes) FROM cleaned)
    GROUP BY booking_id
    HAVING num_copies > 1
)
SELECT
    booking_id, num_copies, num_files, first_row_id, num_versions,
    coalesce(string_agg(name, ',' ORDER BY name) FILTER (num_values > 1), '') AS differing_columns
FROM (
    UNPIVOT ids ON COLUMNS(* EXCLUDE (booking_id, num_copies, num_files, first_row_id, num_versions))
    INTO NAME name VALUE num_values
)
GROUP BY ALL
