WITH attempts AS (
    SELECT
        row_id, column_name, raw_value,
        CASE
            WHEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'iso_t'
            WHEN regexp_full_match(raw_value, '\d{4}(0[1-9]|1[0-2])[0-3]\d') THEN 'compact'
            WHEN regexp_full_match(raw_value, '(\d\d? [A-Za-z]+|[A-Za-z]+ \d\d?,) \d{4}') THEN 'written'
            WHEN regexp_full_match(raw_value, '\d{5}') THEN 'serial'
        END AS form,
        CASE
            WHEN form = 'serial' THEN TIMESTAMP '1899-12-30' + to_days(try_cast(raw_value AS INTEGER))
            WHEN form IS NOT NULL THEN try_strptime(
                raw_value, ['%Y-%m-%dT%H:%M:%S', '%Y%m%d', '%d %b %Y', '%d %B %Y', '%b %d, %Y', '%B %d, %Y']
            )
        END AS moment,
        year(moment) BETWEEN 1678 AND 2261 AS fits
    FROM typed_cells
    WHERE column_name IN ('check_in', 'check_out', 'created_at')
        AND cleans_to_null AND raw_value NOT IN ('', 'nan', '<NA>')
)
SELECT row_id, column_name, raw_value, if(fits, form, NULL) AS matched_form, if(fits, moment, NULL) AS recovered
FROM attempts
