-- Each route and direction's lists of stops, ranked by their trips.
WITH patterns AS (
    SELECT trip_id, list(stop_id ORDER BY stop_sequence, stop_id) AS stops
    FROM (SELECT DISTINCT trip_id, stop_sequence, stop_id FROM stg_stop_times)
    WHERE stop_sequence IS NOT NULL
    GROUP BY ALL
),
used AS (
    SELECT route_id, direction_id, stops, count(*) AS trips, min(trip_id) AS first_trip_id
    FROM (SELECT DISTINCT trip_id, route_id, direction_id FROM dim_trips)
    JOIN patterns USING (trip_id)
    GROUP BY ALL
)
SELECT route_id, direction_id,
       row_number() OVER (line ORDER BY trips DESC, first_trip_id) AS pattern_no,
       array_to_string(stops, '>') AS stop_ids, len(stops) AS stop_count, trips, first_trip_id,
       trips / sum(trips) OVER line AS trip_share
FROM used
WINDOW line AS (PARTITION BY route_id, direction_id)
