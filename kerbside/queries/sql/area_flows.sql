-- Segments between areas by time of day.
SELECT from_lga_name, to_lga_name, departure_time_bucket, count(*) AS segments,
       count(DISTINCT trip_id) AS trips, count(DISTINCT route_id) AS routes,
       sum(segment_distance_km) AS total_km,
       sum(segment_distance_km) / sum(scheduled_travel_time_seconds) * 3600 AS speed_kmh
FROM fact_route_segments
GROUP BY ALL
