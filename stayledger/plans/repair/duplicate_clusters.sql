WITH RECURSIVE links AS (
    SELECT row_id AS one, min(row_id) OVER (PARTITION BY booking_id) AS other FROM cleaned WHERE booking_id != ''
    UNION
    SELECT
        row_id,
        min(row_id) OVER (PARTITION BY property_id, check_in, check_out, num_guests, currency, revenue, created_at)
    FROM cleaned
    WHERE COLUMNS(['property_id', 'check_in', 'check_out', 'num_guests', 'currency', 'revenue', 'created_at']) NOTNULL
),
neighbours AS (SELECT unnest([one, other]) AS one, unnest([other, one]) AS other FROM links WHERE one != other),
reached (row_id, origin) AS (
    SELECT DISTINCT one, one FROM neighbours
    UNION
    SELECT other, origin FROM reached JOIN neighbours ON one = row_id WHERE origin < other
)
SELECT
    row_id, booking_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_rows,
    count(DISTINCT nullif(booking_id, '')) OVER (PARTITION BY cluster_id) AS cluster_booking_ids
FROM cleaned
JOIN (SELECT row_id, min(origin) AS cluster_id FROM reached GROUP BY ALL) USING (row_id)
