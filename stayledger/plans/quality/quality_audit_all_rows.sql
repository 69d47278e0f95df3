SELECT check_name, count(*) FILTER (found) AS issue_count
FROM row_findings
GROUP BY ALL
UNION ALL
SELECT 'Duplicate booking_id', count(DISTINCT [booking_id])
FROM judged
WHERE rule_no = 1
