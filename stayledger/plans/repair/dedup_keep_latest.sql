SELECT
    booking_id, row_id, updated_at, revenue, count(*) OVER copies AS num_copies,
    min(row_id) OVER copies AS first_row_id, rule_text AS rejection_reason
FROM judged
LEFT JOIN rules ON rules.rule_no = own_faults[1]
WINDOW copies AS (PARTITION BY booking_id)
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST, row_id) = 1
