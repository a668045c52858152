-- Gaps between successive vehicles at a stop.
WITH gaps AS (
    SELECT *, lead(trip_id) OVER stop AS next_trip,
           lead(scheduled_arrival_seconds) OVER stop - scheduled_arrival_seconds AS scheduled,
           (lead(epoch_us(actual_arrival_time)) OVER stop - epoch_us(actual_arrival_time)) / 1e6
               AS reported
    FROM trip_stop_delays
    WHERE route_id IS NOT NULL AND direction_id IS NOT NULL
    WINDOW stop AS (
        PARTITION BY start_date, route_id, direction_id, stop_id
        ORDER BY scheduled_arrival_seconds, trip_id, stop_sequence
    )
)
SELECT start_date, route_id, direction_id, count(*) AS pairs,
       count(*) FILTER (reported < scheduled / 2) AS bunched,
       count(*) FILTER (reported < 0) AS overtaken
FROM gaps
WHERE next_trip != trip_id AND scheduled > 0
GROUP BY ALL
