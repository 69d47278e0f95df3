SELECT
    booking_id, update_id, updated_at, property_id, check_in, check_out, currency, revenue,
    count(*) OVER (PARTITION BY booking_id) AS num_updates,
    count(*) FILTER (landed_at > updated_at + INTERVAL 24 HOUR) OVER (PARTITION BY booking_id) AS late_updates
FROM updates
WHERE booking_id != ''
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
