WITH issues AS (
    SELECT file_id, check_name FROM row_findings WHERE found
    UNION ALL
    SELECT file_id, 'Duplicate booking_id' FROM cleaned QUALIFY row_number() OVER (PARTITION BY file_id, booking_id) = 2
)
SELECT file_id, check_name, count(*) AS issue_count, landed_at
FROM issues
JOIN (SELECT file_id, max(landed_at) AS landed_at FROM raw_bookings GROUP BY ALL) USING (file_id)
GROUP BY ALL
