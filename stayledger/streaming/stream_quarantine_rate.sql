SELECT
    window_start, source_system, count(*) AS raw_rows, count(rule_no) AS quarantined_rows,
    quarantined_rows / raw_rows AS quarantine_rate, quarantined_rows * 20 > raw_rows AS alert
FROM (SELECT file_id, rule_no, (landed_at::DATE - unnest(range(7))::INTEGER)::TIMESTAMP AS window_start FROM judged)
LEFT JOIN extract_files USING (file_id)
GROUP BY window_start, source_system
