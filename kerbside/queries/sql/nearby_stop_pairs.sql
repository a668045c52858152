-- Every pair of stops within 400 metres, by comparing all pairs.
WITH stops AS (
    SELECT DISTINCT ON (stop_id) stop_id, stop_lat AS lat, stop_lon AS lon
    FROM stg_stops
    WHERE stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180
    ORDER BY stop_lat, stop_lon
)
SELECT a.stop_id AS stop_id_a, b.stop_id AS stop_id_b,
       2 * 6371008.8 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat))
                   * pow(sin(radians(b.lon - a.lon) / 2), 2)))
           AS distance_m
FROM stops a
JOIN stops b ON a.stop_id < b.stop_id
WHERE distance_m <= 400
