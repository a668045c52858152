-- Arrival times improve over all possible rides until nothing changes.
WITH RECURSIVE calls AS (
    SELECT DISTINCT trip_id, stop_id, stop_sequence, route_type,
           scheduled_arrival_seconds AS arrives, scheduled_departure_seconds AS departs
    FROM timed_calls
    JOIN dim_trips USING (trip_id)
    WHERE stop_sequence IS NOT NULL AND service_id IN (
        SELECT service_id FROM scheduled_runs WHERE service_date = DATE '2026-10-05'
    )
),
rides AS MATERIALIZED (
    SELECT a.stop_id AS here, a.departs, b.stop_id AS there, b.arrives
    FROM calls a
    JOIN calls b ON a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence
    WHERE a.departs <= b.arrives
),
reached(stop_id, arrival_seconds) USING KEY (stop_id) AS (
    SELECT DISTINCT stop_id, 28800::BIGINT FROM calls WHERE route_type = 2
    UNION ALL
    SELECT there, min(arrives)
    FROM reached r
    JOIN rides ON here = r.stop_id AND departs >= r.arrival_seconds
    LEFT JOIN recurring.reached known ON known.stop_id = there
    WHERE known.stop_id IS NULL OR arrives < known.arrival_seconds
    GROUP BY there
)
SELECT * FROM reached
