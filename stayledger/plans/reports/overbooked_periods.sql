WITH nights AS (
    SELECT property_id, night::DATE AS night, count(*) AS occupied
    FROM (SELECT property_id, unnest(range(check_in::DATE, check_out::DATE, INTERVAL 1 DAY)) AS night FROM priced)
    GROUP BY ALL
),
rooms AS (SELECT property_id, last(room_count ORDER BY row_id) AS room_count FROM properties GROUP BY ALL),
overbooked AS (
    SELECT *, night - (row_number() OVER (PARTITION BY property_id ORDER BY night))::INTEGER AS run
    FROM nights
    JOIN rooms USING (property_id)
    WHERE room_count > 0 AND occupied > room_count
)
SELECT
    property_id, min(night) AS first_night, max(night) AS last_night, count(*) AS num_nights, room_count,
    max(occupied) AS peak_rooms, sum(occupied - room_count) AS excess_room_nights
FROM overbooked
GROUP BY property_id, room_count, run
