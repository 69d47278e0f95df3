WITH reviews AS (
    SELECT property_id, max_nights AS agreed_nights, max_guests AS agreed_guests
    FROM property_limits
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY reviewed_at DESC NULLS LAST, row_id DESC) = 1
),
retried AS (
    SELECT
        row_id, property_id, rejection_reason AS default_reason,
        coalesce(agreed_nights, 90)::BIGINT AS max_nights,
        coalesce(agreed_guests, 30)::BIGINT AS max_guests,
        list_min(
            list_filter(faults, lambda n: n NOT IN (5, 9))
            || [if(num_nights > max_nights, 5, NULL), if(num_guests > max_guests, 9, NULL)]
        ) AS fault
    FROM judged
    LEFT JOIN reviews USING (property_id)
)
SELECT
    row_id, property_id, max_nights, max_guests,
    CASE fault
        WHEN 5 THEN replace(rule_text, '90', max_nights::VARCHAR)
        WHEN 9 THEN replace(rule_text, '30', max_guests::VARCHAR)
        ELSE rule_text
    END AS rejection_reason,
    default_reason
FROM retried
LEFT JOIN rules ON rule_no = fault
