-- The slowest corridor and time of day.
SELECT count(DISTINCT corridor_name) OVER () AS corridors_displayed, corridor_name, time_bucket,
       corridor_avg_speed_kmh
FROM mart_corridor_speed
ORDER BY corridor_avg_speed_kmh, corridor_name, time_bucket
LIMIT 1
