SELECT column_name, raw_value, count(*) AS estimated_rows, (SELECT count(*) FROM raw_bookings) AS total_rows
FROM (SELECT * FROM stripped WHERE update_id IS NULL)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (booking_id, property_id, room_rate, revenue, created_at))
GROUP BY column_name, raw_value
HAVING count(*) * 1000 >= (SELECT count(*) FROM raw_bookings)
