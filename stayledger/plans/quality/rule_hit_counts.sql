SELECT
    rule_no::BIGINT AS rule_no, rule_text,
    (SELECT count(*) FROM judged WHERE list_contains(faults, rules.rule_no)) AS hits,
    (SELECT count(*) FROM judged WHERE faults[1] = rules.rule_no) AS wins
FROM rules
UNION ALL
SELECT 12, 'Unknown booking_channel', count(*), 0 FROM priced WHERE booking_channel = 'Unknown'
