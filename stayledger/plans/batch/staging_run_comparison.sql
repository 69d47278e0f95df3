WITH runs (run, max_nights, max_guests) AS (VALUES ('production', 90, 30), ('staging', 60, 50)),
rejudged AS (
    SELECT
        *,
        list_min(
            list_filter(faults, lambda n: n NOT IN (5, 9))
            || [if(num_nights > max_nights, 5, NULL), if(num_guests > max_guests, 9, NULL)]
        ) AS run_rule
    FROM judged, runs
),
run_rows AS (
    SELECT rejudged.*, property_name, country FROM rejudged JOIN properties USING (property_id) WHERE run_rule IS NULL
),
counted AS (
    SELECT run, 'quality_summary' AS report, unnest(
        ['Total raw rows ingested', 'Rows in clean dataset', 'Rows quarantined (total)']
    ) AS item, 0 AS value FROM runs
    UNION ALL SELECT run, 'quality_summary', 'Total raw rows ingested', 1 FROM rejudged
    UNION ALL SELECT run, 'quality_summary', 'Rows in clean dataset', 1 FROM run_rows
    UNION ALL SELECT run, 'quality_summary', unnest([
        'Rows quarantined (total)', replace(replace(rule_text, '90', max_nights::TEXT), '30', max_guests::TEXT)
    ]), 1 FROM rejudged JOIN rules ON rules.rule_no = run_rule
    UNION ALL SELECT run, 'quality_audit_all_rows', check_name, found::INTEGER
    FROM row_findings, runs WHERE check_name NOT LIKE 'num_guests >%'
    UNION ALL SELECT run, 'quality_audit_all_rows', 'num_guests > ' || max_guests || ' (implausible)', (
        SELECT count(*) FROM cleaned WHERE num_guests > max_guests
    ) FROM runs
    UNION ALL SELECT run, 'quality_audit_all_rows', 'Duplicate booking_id', (
        SELECT count(*) FROM (SELECT 1 FROM cleaned GROUP BY booking_id HAVING count(*) > 1)
    ) FROM runs
    UNION ALL SELECT run, 'channel_summary', coalesce(booking_channel, 'Unknown'), (booking_id NOTNULL)::INTEGER
    FROM run_rows
),
figures AS (
    SELECT run, report, item, sum(value)::DOUBLE AS value FROM counted GROUP BY ALL
    UNION ALL
    SELECT run, 'monthly_revenue_trend', strftime(check_in, '%Y-%m'), sum(cents) / 100
    FROM run_rows WHERE year(check_in) = 2025 GROUP BY ALL
    UNION ALL
    SELECT run, 'top_properties_by_revenue', place::TEXT, total FROM (
        SELECT run, sum(cents) / 100 AS total, row_number() OVER (PARTITION BY run ORDER BY total DESC) AS place
        FROM run_rows GROUP BY run, property_name, country
    ) WHERE place <= 5
    UNION ALL
    SELECT run, 'property_rank_in_country', property_id, rank() OVER (PARTITION BY run, country ORDER BY sum(cents) DESC)
    FROM run_rows GROUP BY run, country, property_id, property_name
)
SELECT
    report, item,
    min(value) FILTER (run = 'production') AS production_value, min(value) FILTER (run = 'staging') AS staging_value,
    production_value IS DISTINCT FROM staging_value AS changed
FROM figures
GROUP BY report, item
