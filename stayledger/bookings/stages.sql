-- The stages of a run. Extract rows and change messages are cleaned alike.
WITH stripped AS (
    SELECT
        row_id, file_id, update_id, landed_at,
        regexp_replace(
            COLUMNS(* EXCLUDE (row_id, file_id, update_id, landed_at)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
        ) AS "\0"
    FROM (SELECT * FROM raw_bookings UNION ALL BY NAME SELECT DISTINCT * FROM booking_updates)
),
parsed AS (
    SELECT
        row_id, file_id, update_id, landed_at, currency, booking_channel,
        nullif(nullif(COLUMNS(['booking_id', 'property_id', 'notes']), 'nan'), '<NA>') AS "\0",
        nullif(nullif(updated_at, 'nan'), '<NA>') AS updated_at_text,
        try_strptime(
            regexp_extract(
                COLUMNS(['check_in', 'check_out', 'created_at', 'updated_at']),
                '^(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?)$'
            ),
            ['%d/%m/%Y', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S']
        ) AS "\0",
        try_cast(
            regexp_extract(
                regexp_replace(COLUMNS(['num_guests', 'room_rate', 'revenue']), '[£€$R,\s\v\x85\pZ]', '', 'g'),
                '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
            ) AS DOUBLE
        ) AS "\0"
    FROM stripped
),
versions AS (
    SELECT
        row_id, file_id, update_id, landed_at, booking_id, property_id, notes, updated_at_text,
        CASE WHEN year(COLUMNS('^(check_in|check_out|created_at|updated_at)$')) BETWEEN 1678 AND 2261
            THEN COLUMNS('^(check_in|check_out|created_at|updated_at)$') END AS "\0",
        CASE WHEN isfinite(COLUMNS('num_guests|room_rate|revenue'))
            THEN COLUMNS('num_guests|room_rate|revenue') END AS "\0",
        CASE
            WHEN lower(currency) IN ('usd', 'us$', '$') THEN 'USD'
            WHEN lower(currency) IN ('eur', 'euro', '€') THEN 'EUR'
            WHEN lower(currency) IN ('gbp', '£') THEN 'GBP'
            WHEN lower(currency) IN ('zar', 'r') THEN 'ZAR'
        END AS currency,
        CASE
            WHEN lower(booking_channel) = 'direct' THEN 'Direct'
            WHEN lower(booking_channel) = 'website' THEN 'Website'
            WHEN lower(booking_channel) IN ('ota', 'o.t.a') THEN 'OTA'
            WHEN lower(booking_channel) IN ('travel agent', 'travel  agent') THEN 'Travel Agent'
        END AS booking_channel
    FROM parsed
),
cleaned AS (SELECT * FROM versions WHERE update_id IS NULL),
updates AS (SELECT * FROM versions WHERE update_id IS NOT NULL),
typed_cells AS (
    SELECT row_id, file_id, column_name, raw_value, cleans_to_null
    FROM (
        UNPIVOT (
            SELECT
                row_id,
                COLUMNS('^(check_.*|created_at|num_guests|room_rate|revenue|currency|booking_channel)$') IS NULL AS "\0"
            FROM cleaned
        ) ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE cleans_to_null
    )
    JOIN (
        FROM stripped
        UNPIVOT INCLUDE NULLS (
            raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, file_id, update_id, landed_at)))
        )
    ) USING (row_id, column_name)
),
properties AS (
    SELECT
        row_id, property_id, property_name,
        regexp_replace(country, '^S\.[\s\v\x85\pZ]*Africa$', 'South Africa') AS country,
        region,
        CASE WHEN regexp_full_match(room_count, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(room_count AS DOUBLE)) THEN try_cast(room_count AS DOUBLE) END AS room_count
    FROM (
        SELECT row_id, regexp_replace(COLUMNS(* EXCLUDE row_id), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS "\0"
        FROM raw_properties
    )
),
all_rates AS (
    SELECT
        row_id, dated, upper(currency) AS currency,
        CASE WHEN regexp_full_match(exchange_rate, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(exchange_rate AS DOUBLE)) THEN try_cast(exchange_rate AS DOUBLE) END AS exchange_rate,
        try_strptime(
            regexp_extract(rate_date, '^(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?)$'),
            ['%d/%m/%Y', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S']
        )::DATE AS rate_date
    FROM (
        SELECT
            row_id, dated,
            regexp_replace(COLUMNS(* EXCLUDE (row_id, dated)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS "\0"
        FROM (SELECT *, false AS dated FROM raw_fx_rates UNION ALL BY NAME SELECT *, true AS dated FROM fx_rate_history)
    )
),
static_rates AS (
    SELECT currency, exchange_rate AS fx_rate_to_zar
    FROM all_rates
    WHERE NOT dated
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY row_id DESC) = 1
),
dated_rates AS (
    SELECT currency, rate_date, arg_max(exchange_rate, row_id) AS rate
    FROM all_rates
    WHERE dated AND exchange_rate > 0 AND year(rate_date) BETWEEN 1678 AND 2261
    GROUP BY ALL
),
rules (rule_no, rule_text) AS (
    VALUES
        (1, 'Duplicate booking_id – second occurrence removed'),
        (2, 'check_in could not be parsed'),
        (3, 'check_out could not be parsed'),
        (4, 'check_out on or before check_in'),
        (5, 'Stay length > 90 nights (implausible outlier)'),
        (6, 'Revenue is missing'),
        (7, 'Revenue is zero or negative'),
        (8, 'num_guests is missing'),
        (9, 'num_guests > 30 (implausible)'),
        (10, 'property_id not found in properties table'),
        (11, 'Currency unknown or unmappable')
),
-- Every version with its price and the rules from 2 to 11 that it fails.
assessed AS (
    SELECT
        *,
        date_trunc('month', check_in)::DATE AS check_in_month,
        date_diff('second', check_in, check_out) // 86400 AS num_nights,
        CASE WHEN isfinite(revenue * fx_rate_to_zar * 100)
            THEN round_even(revenue * fx_rate_to_zar * 100, 0) END AS cents,
        cents / 100 AS revenue_zar,
        list_filter([
            if(check_in IS NULL, 2, 0),
            if(check_out IS NULL, 3, 0),
            if(check_out <= check_in, 4, 0),
            if(num_nights > 90, 5, 0),
            if(revenue IS NULL, 6, 0),
            if(revenue <= 0, 7, 0),
            if(num_guests IS NULL, 8, 0),
            if(num_guests > 30, 9, 0),
            if(listed IS NULL, 10, 0),
            if(currency IS NULL, 11, 0)
        ], lambda n: n > 0) AS own_faults
    FROM versions
    LEFT JOIN static_rates USING (currency)
    LEFT JOIN (SELECT DISTINCT property_id, true AS listed FROM properties) USING (property_id)
),
judged AS (
    SELECT marked.*, rule_no, rule_text AS rejection_reason
    FROM (
        SELECT *, if(row_number() OVER (PARTITION BY booking_id ORDER BY row_id) > 1, [1], []) || own_faults AS faults
        FROM assessed
        WHERE update_id IS NULL
    ) AS marked
    LEFT JOIN rules ON rule_no = faults[1]
),
-- The audit's checks on single rows. The added row finds nothing, and keeps them listed for an empty table.
row_findings AS (
    UNPIVOT (
        SELECT
            file_id,
            4 IN faults AS "check_out on or before check_in",
            10 IN faults AS "Orphaned property_id (no match in properties)",
            6 IN faults OR 7 IN faults AS "Missing or non-positive revenue",
            8 IN faults AS "Missing num_guests",
            9 IN faults AS "num_guests > 30 (implausible)",
            11 IN faults AS "Unknown/unmappable currency"
        FROM (SELECT file_id, faults FROM judged UNION ALL SELECT NULL, [])
    ) ON COLUMNS(* EXCLUDE file_id) INTO NAME check_name VALUE found
),
priced AS (
    SELECT * REPLACE (coalesce(booking_channel, 'Unknown') AS booking_channel) FROM judged WHERE rule_no IS NULL
),
priced_when_booked AS (
    SELECT
        priced.*, rate_date, rate AS dated_rate,
        CASE WHEN isfinite(revenue * rate * 100) THEN round_even(revenue * rate * 100, 0) / 100 END AS dated_revenue_zar
    FROM priced
    ASOF LEFT JOIN dated_rates ON priced.currency = dated_rates.currency AND created_at::DATE >= rate_date
),
modelled AS (
    SELECT priced.*, property_name, country, region FROM priced JOIN properties USING (property_id)
),
-- The version of each booking that stands once the whole change feed is merged.
merged AS (
    SELECT *, count(row_id) OVER (PARTITION BY booking_id) > 0 AS in_extracts
    FROM assessed
    WHERE booking_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST, update_id DESC NULLS LAST, row_id
    ) = 1
)
