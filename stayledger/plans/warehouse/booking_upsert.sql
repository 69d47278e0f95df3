SELECT
    booking_id, property_id, check_in, check_out, num_guests, room_rate, currency, revenue, booking_channel,
    created_at, updated_at, update_id,
    CASE WHEN update_id IS NULL THEN 'unchanged' WHEN in_extracts THEN 'updated' ELSE 'inserted' END AS merge_action
FROM merged
