UNPIVOT (
    SELECT *, modelled + quarantined - raw_bookings AS surplus
    FROM (
        SELECT
            (SELECT count(*) FROM raw_bookings) AS raw_bookings,
            (SELECT count(*) FROM raw_properties) AS raw_properties,
            (SELECT count(*) FROM raw_fx_rates) AS raw_fx_rates,
            (SELECT count(*) FROM priced) AS kept,
            (SELECT count(rule_no) FROM judged) AS quarantined,
            (SELECT count(*) FROM modelled) AS modelled,
            (SELECT 3 + count(DISTINCT rule_no) FROM judged) AS summary
    )
) ON COLUMNS(*) INTO NAME dataset VALUE row_count
