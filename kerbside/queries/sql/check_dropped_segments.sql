-- The call pairs that give no segment, by route and first fault.
SELECT route_id,
       CASE WHEN segment_distance_km IS NULL THEN 'distance missing'
            WHEN segment_distance_km <= 0 THEN 'distance not rising'
            WHEN scheduled_travel_time_seconds IS NULL THEN 'time missing'
            ELSE 'time not rising' END AS reason,
       count(*) AS pairs, count(DISTINCT trip_id) AS trips
FROM (
    SELECT * FROM call_pairs
    EXCEPT ALL
    SELECT * EXCLUDE (scheduled_speed_kmh) FROM fact_route_segments
)
GROUP BY ALL
