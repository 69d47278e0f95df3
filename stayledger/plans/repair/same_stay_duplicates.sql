SELECT
    row_id, booking_id, property_id, revenue_zar, first_value(row_id) OVER stay AS original_row_id,
    first_value(booking_id) OVER stay AS original_booking_id, count(*) OVER stay AS stay_rows
FROM priced
WHERE created_at IS NOT NULL
WINDOW stay AS (
    PARTITION BY property_id, check_in, check_out, num_guests, currency, revenue, created_at
    ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_id != original_row_id
