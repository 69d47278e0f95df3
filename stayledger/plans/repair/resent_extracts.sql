WITH files AS (
    SELECT
        file_id, min(row_id) AS first_row_id, min(landed_at) AS landed_at, count(*) AS num_rows,
        list_sort(list([
            booking_id, property_id, check_in, check_out, num_guests, room_rate, currency, revenue, booking_channel,
            created_at
        ])) AS content
    FROM raw_bookings
    GROUP BY file_id
)
SELECT
    file_id, source_system, files.landed_at, num_rows, first_value(file_id) OVER alike AS original_file_id,
    first_value(files.landed_at) OVER alike AS original_landed_at
FROM files
LEFT JOIN extract_files USING (file_id)
WINDOW alike AS (PARTITION BY content ORDER BY first_row_id)
QUALIFY file_id != original_file_id
