-- Trips per route name and transport type.
SELECT route_short_name, route_long_name, route_type, count(DISTINCT trip_id) AS total_trips
FROM stg_trips
JOIN dim_routes USING (route_id)
WHERE route_short_name IS NOT NULL
GROUP BY ALL
