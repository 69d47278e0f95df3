WITH meant AS (
    SELECT ltrim(regexp_replace(property_id, '\D', '', 'g'), '0') AS digits, min(property_id) AS likely_property_id
    FROM properties
    GROUP BY digits
    HAVING digits != '' AND count(DISTINCT property_id) = 1
)
SELECT
    property_id, count(*) AS num_rows, count(*) FILTER (rule_no = 10) AS rejected_as_orphan,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, likely_property_id
FROM judged
LEFT JOIN meant ON digits = ltrim(regexp_replace(property_id, '\D', '', 'g'), '0')
WHERE listed IS NULL
GROUP BY ALL
