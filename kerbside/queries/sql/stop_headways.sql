-- Gaps between the distinct departures of each route, direction, service and stop.
WITH times AS (
    SELECT DISTINCT route_id, direction_id, service_id, stop_id,
           scheduled_departure_seconds AS seconds
    FROM timed_calls
    JOIN dim_trips USING (trip_id)
    WHERE scheduled_departure_seconds IS NOT NULL
),
gaps AS (
    SELECT *, lead(seconds) OVER (
        PARTITION BY route_id, direction_id, service_id, stop_id ORDER BY seconds
    ) - seconds AS gap
    FROM times
)
SELECT route_id, direction_id, service_id, stop_id, count(*) AS departures,
       min(gap) AS min_gap_seconds, avg(gap) AS mean_gap_seconds, max(gap) AS max_gap_seconds,
       sum(gap::HUGEINT * gap) / (2 * sum(gap)) AS mean_wait_seconds
FROM gaps
GROUP BY ALL
HAVING count(*) > 1
