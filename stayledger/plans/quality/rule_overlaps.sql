SELECT array_to_string(faults, ',') AS failed_rules, len(faults) AS num_rules, rejection_reason, count(*) AS num_rows
FROM judged
WHERE rejection_reason IS NOT NULL
GROUP BY faults, rejection_reason
