WITH repeated AS (
    SELECT
        property_id, count(*) AS num_listings,
        count(DISTINCT (property_name, country, region, room_count)) = 1 AS listings_agree
    FROM properties
    WHERE property_id IS NOT NULL
    GROUP BY property_id
    HAVING num_listings > 1
),
differences AS (
    SELECT property_id, 1 AS num_rows, cents FROM modelled UNION ALL SELECT property_id, -1, -cents FROM priced
)
SELECT
    repeated.*, coalesce(sum(num_rows), 0)::BIGINT AS surplus_rows, coalesce(sum(cents), 0) / 100 AS surplus_revenue_zar
FROM repeated
LEFT JOIN differences USING (property_id)
GROUP BY ALL
