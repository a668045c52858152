-- Scheduled calls with their trip and stop.
SELECT trip_id, stop_id, stop_sequence, route_id, service_id, shape_id, direction_id,
       route_short_name, route_long_name, route_type, route_type_name, agency_id, stop_name,
       stop_lat, stop_lon, lga_name, arrival_time, departure_time, scheduled_arrival_seconds,
       scheduled_departure_seconds, departure_hour,
       CASE WHEN departure_hour < 7 OR departure_hour > 18 THEN 'Off Peak'
            WHEN departure_hour < 10 THEN 'AM Peak (7-9h)'
            WHEN departure_hour < 16 THEN 'Mid Day (10-15h)'
            WHEN departure_hour < 19 THEN 'PM Peak (16-18h)' END AS departure_time_bucket,
       shape_dist_traveled
FROM timed_calls
JOIN dim_trips USING (trip_id)
LEFT JOIN dim_stops USING (stop_id)
