-- The network snapshot.
WITH stops AS (
    SELECT stop_id, stop_name, sum(total_departures) AS visits, count(stop_lat) AS located
    FROM mart_stop_map
    GROUP BY ALL
),
routes AS (
    SELECT route_short_name, sum(total_trips) AS trips FROM mart_route_trip_counts GROUP BY ALL
),
calls AS (
    SELECT departure_hour, row_number() OVER (
        PARTITION BY trip_id
        ORDER BY stop_sequence NULLS FIRST, scheduled_departure_seconds NULLS FIRST, departure_hour
    ) = 1 AS is_start
    FROM fact_stop_events
),
hours AS (
    SELECT departure_hour, count(*) FILTER (is_start) AS starts
    FROM calls
    WHERE departure_hour IS NOT NULL
    GROUP BY ALL
)
SELECT count(DISTINCT stop_id) FILTER (located > 0) AS total_stops,
       coalesce(sum(visits), 0)::BIGINT AS total_departures,
       (SELECT count(DISTINCT route_short_name) FROM dim_routes) AS total_routes,
       first(stop_name ORDER BY visits DESC, stop_id, stop_name NULLS FIRST) AS top_stop,
       (SELECT first(route_short_name ORDER BY trips DESC, route_short_name) FROM routes)
           AS busiest_route,
       (SELECT max(trips)::BIGINT FROM routes) AS busiest_route_trips,
       (SELECT first(departure_hour ORDER BY starts DESC, departure_hour) FROM hours) AS peak_hour
FROM stops
