WITH recovered AS (
    SELECT
        row_id, column_name,
        CASE
            WHEN regexp_full_match(raw_value, '\d{5}')
                THEN TIMESTAMP '1899-12-30' + to_days(try_cast(raw_value AS INTEGER))
            WHEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                OR regexp_full_match(raw_value, '\d{4}(0[1-9]|1[0-2])[0-3]\d|(\d\d? [A-Za-z]+|[A-Za-z]+ \d\d?,) \d{4}')
                THEN try_strptime(
                    raw_value, ['%Y-%m-%dT%H:%M:%S', '%Y%m%d', '%d %b %Y', '%d %B %Y', '%b %d, %Y', '%B %d, %Y']
                )
        END AS moment
    FROM typed_cells
    WHERE cleans_to_null AND year(moment) BETWEEN 1678 AND 2261
),
readable AS (
    SELECT
        judged.*, coalesce(check_in, arrival.moment) AS read_in, coalesce(check_out, departure.moment) AS read_out,
        try_strptime(strftime(read_in, '%Y-%d-%m %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS other_in,
        try_strptime(strftime(read_out, '%Y-%d-%m %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS other_out
    FROM judged
    LEFT JOIN recovered AS arrival ON arrival.row_id = judged.row_id AND arrival.column_name = 'check_in'
    LEFT JOIN recovered AS departure ON departure.row_id = judged.row_id AND departure.column_name = 'check_out'
    WHERE rule_no IS DISTINCT FROM 1
),
meant AS (
    SELECT ltrim(regexp_replace(property_id, '\D', '', 'g'), '0') AS digits, min(property_id) AS likely_property_id
    FROM properties
    GROUP BY digits
    HAVING digits != '' AND count(DISTINCT property_id) = 1
),
repaired AS (
    SELECT
        *,
        coalesce(
            list_filter(
                [[read_in, read_out], [other_in, read_out], [read_in, other_out], [other_in, other_out]],
                lambda pair: room_rate > 0 AND revenue > 0
                    AND abs((pair[2]::DATE - pair[1]::DATE) * room_rate - revenue) <= 0.005
            )[1],
            [read_in, read_out]
        ) AS stay
    FROM readable
    LEFT JOIN meant ON digits = if(listed, NULL, ltrim(regexp_replace(property_id, '\D', '', 'g'), '0'))
),
rejudged AS (
    SELECT
        * EXCLUDE (rule_no),
        date_diff('second', stay[1], stay[2]) // 86400 AS nights,
        CASE
            WHEN stay[1] IS NULL THEN 2
            WHEN stay[2] IS NULL THEN 3
            WHEN stay[2] <= stay[1] THEN 4
            WHEN nights > 90 THEN 5
            ELSE list_filter(own_faults, lambda n: n > 5 AND (n != 10 OR likely_property_id IS NULL))[1]
        END AS rule_no
    FROM repaired
)
SELECT
    row_id, booking_id,
    concat_ws(
        ',',
        if([read_in, read_out] IS DISTINCT FROM [rejudged.check_in, rejudged.check_out], 'date_format', NULL),
        if(stay IS DISTINCT FROM [read_in, read_out], 'day_month', NULL),
        if(likely_property_id IS NULL, NULL, 'property_id')
    ) AS repairs,
    coalesce(likely_property_id, property_id) AS property_id, stay[1] AS check_in, stay[2] AS check_out,
    rejection_reason AS original_reason, rule_text AS remaining_reason,
    if(rule_no IS NULL, nights, NULL) AS num_nights, if(rule_no IS NULL, revenue_zar, NULL) AS revenue_zar
FROM rejudged
LEFT JOIN rules USING (rule_no)
WHERE repairs != ''
