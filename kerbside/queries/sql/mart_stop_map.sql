-- Visits per stop and transport type.
SELECT stop_id, stop_name, stop_lat, stop_lon, route_type, count(*) AS total_departures
FROM fact_stop_events
GROUP BY ALL
