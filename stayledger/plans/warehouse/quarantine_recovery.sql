WITH corrections AS (
    SELECT booking_id, update_id, revenue_zar, rule_text
    FROM assessed
    LEFT JOIN rules ON rule_no = own_faults[1]
    WHERE update_id IS NOT NULL AND booking_id != ''
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT
    row_id, judged.booking_id, rejection_reason AS original_reason,
    CASE
        WHEN rule_no = 1 OR coalesce(judged.booking_id, '') = '' THEN 'not_eligible'
        WHEN corrections.update_id IS NULL THEN 'no_correction'
        WHEN rule_text IS NULL THEN 'recovered'
        ELSE 'still_rejected'
    END AS status,
    corrections.update_id, rule_text AS remaining_reason,
    CASE WHEN status = 'recovered' THEN corrections.revenue_zar END AS revenue_zar
FROM judged
LEFT JOIN corrections ON corrections.booking_id = if(rule_no > 1, judged.booking_id, NULL)
WHERE rejection_reason IS NOT NULL
