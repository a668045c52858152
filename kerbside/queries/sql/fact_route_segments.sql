-- The call pairs with rising distance and time.
SELECT *, segment_distance_km / scheduled_travel_time_seconds * 3600 AS scheduled_speed_kmh
FROM call_pairs
WHERE segment_distance_km > 0 AND scheduled_travel_time_seconds > 0
