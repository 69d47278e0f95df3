SELECT
    file_id, source_system, count(*) AS raw_rows, count(rule_no) AS quarantined_rows,
    quarantined_rows / raw_rows AS quarantine_rate, quarantined_rows * 20 > raw_rows AS alert,
    first(rejection_reason ORDER BY alike DESC, rule_no) AS top_reason
FROM (SELECT *, count(rule_no) OVER (PARTITION BY file_id, rule_no) AS alike FROM judged)
LEFT JOIN extract_files USING (file_id)
GROUP BY file_id, source_system
