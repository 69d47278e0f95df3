WITH timed AS (
    SELECT booking_id, updated_at, struct_pack(property_id, check_in, check_out, num_guests, currency, revenue) AS state
    FROM versions
    WHERE booking_id != '' AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id, updated_at ORDER BY update_id DESC NULLS LAST, row_id) = 1
),
changed AS (
    SELECT * FROM timed QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY booking_id ORDER BY updated_at)
)
SELECT
    booking_id, row_number() OVER life AS version_no, updated_at AS valid_from, lead(updated_at) OVER life AS valid_to,
    valid_to IS NULL AS is_current, state.*
FROM changed
WINDOW life AS (PARTITION BY booking_id ORDER BY updated_at)
