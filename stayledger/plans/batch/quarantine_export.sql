SELECT
    row_id, booking_id, property_id, check_in, check_out, num_guests, room_rate, currency, revenue, booking_channel,
    created_at, updated_at_text AS updated_at, notes, rejection_reason
FROM judged
WHERE rejection_reason IS NOT NULL
