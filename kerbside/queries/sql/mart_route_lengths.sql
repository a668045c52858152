-- Route lengths, in whole billionths of a kilometre until the final rounding.
SELECT route_id, route_short_name, route_long_name, route_type,
       ((2 * sum(nano) + count(*)) // (2 * count(*)) + 5000000) // 10000000 / 100 AS avg_length_km,
       (min(nano) + 5000000) // 10000000 / 100 AS min_length_km,
       (max(nano) + 5000000) // 10000000 / 100 AS max_length_km,
       count(*) AS shape_count
FROM (
    SELECT DISTINCT route_id, shape_id,
           (max_shape_dist_traveled::DECIMAL(27, 9) * 1000000000)::HUGEINT AS nano
    FROM stg_trips
    JOIN dim_shapes USING (shape_id)
    WHERE max_shape_dist_traveled > 0
)
JOIN dim_routes USING (route_id)
GROUP BY ALL
