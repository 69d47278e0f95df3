SELECT
    row_id, booking_id, property_id, check_in, check_out, num_guests, room_rate, currency, revenue, booking_channel,
    created_at
FROM cleaned
