SELECT
    file_id,
    coalesce(sent, 0) AS raw_rows,
    coalesce(sent - rejected, 0) AS kept_rows,
    coalesce(rejected, 0) AS quarantined_rows,
    coalesce(published, 0) AS modelled_rows,
    CASE
        WHEN path IS NULL THEN 'unregistered'
        WHEN raw_rows = 0 THEN 'empty'
        WHEN extract_kind = 'full_season' AND kept_rows < 150 THEN 'too_few_clean'
        WHEN modelled_rows != kept_rows THEN 'rows_multiplied'
    END AS violation,
    violation IS NULL AS passed
FROM extract_files
FULL JOIN (SELECT file_id, count(*) AS sent, count(rule_no) AS rejected FROM judged GROUP BY ALL) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS published FROM modelled GROUP BY ALL) USING (file_id)
