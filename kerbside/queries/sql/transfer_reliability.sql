-- Missed connections, by listing every candidate of every feeder.
WITH connections AS (
    SELECT f.start_date, f.stop_id, f.route_id AS from_route_id, c.route_id AS to_route_id,
           c.trip_id, c.stop_sequence, f.actual_arrival_time AS fed_at
    FROM trip_stop_delays f
    JOIN fact_stop_events c ON c.stop_id = f.stop_id AND c.trip_id != f.trip_id
        AND c.route_id != f.route_id AND c.stop_sequence IS NOT NULL
        AND c.scheduled_arrival_seconds - f.scheduled_arrival_seconds BETWEEN 120 AND 1800
    SEMI JOIN scheduled_runs r ON r.service_id = c.service_id AND r.service_date = f.start_date
    QUALIFY row_number() OVER (
        PARTITION BY f.start_date, f.trip_id, f.stop_sequence, c.route_id
        ORDER BY c.scheduled_arrival_seconds, c.trip_id, c.stop_sequence
    ) = 1
)
SELECT stop_id, from_route_id, to_route_id, count(*) AS connections,
       count(actual_arrival_time) AS observed,
       count(*) FILTER (actual_arrival_time < fed_at + INTERVAL 120 SECONDS) AS missed,
       missed / nullif(observed, 0) AS missed_share
FROM connections
LEFT JOIN trip_stop_delays USING (start_date, trip_id, stop_sequence, stop_id)
GROUP BY 1, 2, 3
