-- Empty text comes back from CSV as null.
WITH published AS (
    SELECT booking_id, property_id, faults FROM modelled
    UNION ALL
    SELECT booking_id, property_id, faults FROM judged WHERE rejection_reason IS NOT NULL
)
UNPIVOT (
    SELECT
        count(*) FILTER (copy_no = 2) AS "Duplicate booking_id",
        count(*) FILTER (4 IN faults) AS "check_out on or before check_in",
        count(*) FILTER (10 IN faults OR property_id = '') AS "Orphaned property_id (no match in properties)",
        count(*) FILTER (6 IN faults OR 7 IN faults) AS "Missing or non-positive revenue",
        count(*) FILTER (8 IN faults) AS "Missing num_guests",
        count(*) FILTER (9 IN faults) AS "num_guests > 30 (implausible)",
        count(*) FILTER (11 IN faults) AS "Unknown/unmappable currency"
    FROM (SELECT *, row_number() OVER (PARTITION BY nullif(booking_id, '')) AS copy_no FROM published)
) ON COLUMNS(*) INTO NAME check_name VALUE issue_count
