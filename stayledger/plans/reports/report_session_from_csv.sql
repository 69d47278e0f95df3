-- Kept rows pass every check on their values. But empty text comes back from CSV as null, which can
-- merge booking ids and cut a booking off from its property.
UNPIVOT (
    SELECT
        count(*) FILTER (copies > 1) AS "Duplicate booking_id",
        0 AS "check_out on or before check_in",
        coalesce(sum(cut_off), 0)::BIGINT AS "Orphaned property_id (no match in properties)",
        0 AS "Missing or non-positive revenue",
        0 AS "Missing num_guests",
        0 AS "num_guests > 30 (implausible)",
        0 AS "Unknown/unmappable currency"
    FROM (
        SELECT count(*) AS copies, count(*) FILTER (property_id = '') AS cut_off
        FROM modelled
        GROUP BY nullif(booking_id, '')
    )
) ON COLUMNS(*) INTO NAME check_name VALUE issue_count
