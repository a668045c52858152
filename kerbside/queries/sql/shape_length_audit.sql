-- Stated against measured shape lengths.
WITH path AS (
    SELECT DISTINCT shape_id, TRY_CAST(shape_pt_sequence AS BIGINT) AS place,
           shape_pt_lat AS lat, shape_pt_lon AS lon
    FROM stg_shapes
    WHERE regexp_full_match(shape_pt_sequence, ' *[+-]?[0-9]+ *') AND place + lat + lon IS NOT NULL
),
steps AS (
    SELECT *, lag(lat) OVER shape AS lat0, lag(lon) OVER shape AS lon0,
           2 * 6371.0088 * asin(sqrt(pow(sin(radians(lat - lat0) / 2), 2)
               + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))
                   AS km
    FROM path
    WINDOW shape AS (PARTITION BY shape_id ORDER BY place, lat, lon)
)
SELECT shape_id, count(place) AS points, max_shape_dist_traveled AS stated_km,
       coalesce(sum(km), 0) AS measured_km,
       coalesce(abs(stated_km - measured_km) > 0.05 * measured_km, true) AS suspect
FROM dim_shapes
LEFT JOIN steps USING (shape_id)
GROUP BY shape_id, max_shape_dist_traveled
