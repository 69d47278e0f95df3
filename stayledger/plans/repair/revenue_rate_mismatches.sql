SELECT
    row_id, booking_id, property_id, currency, room_rate, revenue,
    check_out::DATE - check_in::DATE AS billed_nights,
    CASE WHEN room_rate > 0 THEN room_rate * billed_nights END AS expected_revenue,
    CASE
        WHEN expected_revenue IS NULL THEN 'no_rate'
        WHEN revenue < expected_revenue THEN 'below'
        ELSE 'above'
    END AS finding
FROM priced
WHERE expected_revenue IS NULL OR abs(revenue - expected_revenue) > 0.005
