-- Stops in their areas. Each area is projected gnomonically around the stop, which turns
-- great-circle edges into straight lines, and a ray is cast east from the origin.
WITH places AS (
    SELECT DISTINCT stop_lat, stop_lon FROM stg_stops
),
corners AS (
    SELECT feature_id, ring_no, unnest(ring) AS p, generate_subscripts(ring, 1) AS point_no
    FROM (
        SELECT feature_id, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
        FROM area_rings
    )
),
projected AS (
    SELECT stop_lat, stop_lon, feature_id, lga_name, ring_no, point_no,
           radians(p[2] - stop_lat) AS up, radians(p[1] - stop_lon) AS east,
           2 * cos(radians(p[2])) * pow(sin(east / 2), 2) AS bend,
           cos(up) - cos(radians(stop_lat)) * bend AS depth,
           cos(radians(p[2])) * sin(east) / depth AS x,
           (sin(up) + sin(radians(stop_lat)) * bend) / depth AS y
    FROM places
    JOIN ingest_area_boundaries
      ON stop_lon BETWEEN min_lon AND max_lon AND stop_lat BETWEEN min_lat - 1 AND max_lat + 1
    JOIN corners USING (feature_id)
    WHERE lga_name IS NOT NULL
),
edges AS (
    SELECT *, coalesce(lead(x) OVER ring, first(x) OVER ring) AS x2,
           coalesce(lead(y) OVER ring, first(y) OVER ring) AS y2
    FROM projected
    WINDOW ring AS (PARTITION BY stop_lat, stop_lon, feature_id, ring_no ORDER BY point_no)
),
inside AS (
    SELECT stop_lat, stop_lon, feature_id, lga_name
    FROM edges
    GROUP BY ALL
    HAVING count(*) FILTER ((y > 0) != (y2 > 0) AND (x * y2 - x2 * y) / (y2 - y) > 0) % 2 = 1
       AND NOT bool_or(x * y2 = x2 * y AND x * x2 + y * y2 <= 0)
)
SELECT stop_id, stop_name, stop_lat, stop_lon, coalesce(lga_name, 'Other') AS lga_name
FROM stg_stops
LEFT JOIN inside USING (stop_lat, stop_lon)
WHERE stop_lat + stop_lon IS NOT NULL
