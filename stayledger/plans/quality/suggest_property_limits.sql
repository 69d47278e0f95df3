WITH history AS (
    SELECT
        property_id, num_nights, num_guests,
        count(*) OVER (PARTITION BY property_id) AS num_rows,
        count(*) OVER (PARTITION BY property_id ORDER BY num_nights) * 100 >= num_rows * 99 AS covers_nights,
        count(*) OVER (PARTITION BY property_id ORDER BY num_guests) * 100 >= num_rows * 99 AS covers_guests
    FROM judged
    WHERE list_has_all([5, 9], faults)
),
suggestions AS (
    SELECT
        property_id, num_rows, num_rows >= 30 AS from_history,
        if(from_history, min(num_nights) FILTER (covers_nights), 90) AS suggested_max_nights,
        if(from_history, min(num_guests) FILTER (covers_guests), 30) AS suggested_max_guests
    FROM history
    GROUP BY property_id, num_rows
)
SELECT
    suggestions.*,
    count(*) FILTER (num_nights > suggested_max_nights OR num_guests > suggested_max_guests) AS rows_over
FROM suggestions
JOIN history USING (property_id)
GROUP BY ALL
