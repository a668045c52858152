-- Corridor speeds, in whole billionths of a kilometre until the final rounding.
WITH corridors(priority, word, name) AS (
    VALUES (1, 'King William', 'King William St'), (2, 'Grenfell', 'Grenfell St'),
           (3, 'North Tce', 'North Tce'), (4, 'Currie', 'Currie St'),
           (5, 'Victoria Sq', 'Victoria Sq')
),
named AS (
    SELECT *, (
        SELECT arg_min(name, priority) FROM corridors
        WHERE contains(from_stop_name, word) OR contains(to_stop_name, word)
    ) AS corridor_name
    FROM fact_route_segments
    WHERE scheduled_speed_kmh <= 80
),
totals AS (
    SELECT corridor_name, departure_time_bucket AS time_bucket,
           count(DISTINCT trip_id) AS unique_trips, count(*) AS analyzed_segments,
           sum((segment_distance_km::DECIMAL(27, 9) * 1000000000)::HUGEINT) AS nano,
           sum(scheduled_travel_time_seconds) AS seconds
    FROM named
    WHERE corridor_name IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (nano, seconds),
       (nano + 5000000) // 10000000 / 100 AS total_km,
       (seconds * 100 + 30) // 60 / 100 AS total_minutes,
       (nano * 3600 + seconds * 5000000) // (seconds * 10000000) / 100 AS corridor_avg_speed_kmh
FROM totals
