SELECT
    row_id, rejection_reason,
    row_number() OVER (PARTITION BY rejection_reason ORDER BY sha256(row_id::VARCHAR)) AS sample_no,
    count(*) OVER (PARTITION BY rejection_reason) AS reason_rows,
    raw_bookings.* EXCLUDE (row_id, file_id, landed_at, updated_at, notes)
FROM raw_bookings
JOIN (SELECT row_id, rejection_reason FROM judged WHERE rejection_reason IS NOT NULL) USING (row_id)
QUALIFY sample_no <= 25
