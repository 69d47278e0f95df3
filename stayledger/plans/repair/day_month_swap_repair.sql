WITH stays AS (
    SELECT
        row_id, booking_id, check_in, check_out, room_rate, revenue,
        try_strptime(strftime(check_in, '%Y-%d-%m %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS other_in,
        try_strptime(strftime(check_out, '%Y-%d-%m %H:%M:%S'), '%Y-%m-%d %H:%M:%S') AS other_out
    FROM cleaned
    WHERE room_rate > 0 AND revenue > 0
),
readings AS (
    SELECT
        *,
        unnest([0, 1, 2, 3]) AS attempt,
        unnest([NULL, 'check_in', 'check_out', 'both']) AS swapped,
        unnest([check_in, other_in, check_in, other_in]) AS repaired_check_in,
        unnest([check_out, check_out, other_out, other_out]) AS repaired_check_out
    FROM stays
)
SELECT
    row_id, booking_id, check_in, check_out, swapped, repaired_check_in, repaired_check_out,
    repaired_check_out::DATE - repaired_check_in::DATE AS repaired_nights
FROM readings
WHERE abs(repaired_nights * room_rate - revenue) <= 0.005
QUALIFY attempt = min(attempt) OVER (PARTITION BY row_id) AND attempt > 0
