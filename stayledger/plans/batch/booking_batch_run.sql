SELECT
    booking_id, property_id, property_name, country, region, check_in, check_out, num_nights, num_guests,
    booking_channel, currency, room_rate, revenue, fx_rate_to_zar, revenue_zar, created_at
FROM modelled
