-- The size and extent of each area.
SELECT feature_id, lga_name, ring_count, count(*) AS point_count, min(p[1]) AS min_lon,
       max(p[1]) AS max_lon, min(p[2]) AS min_lat, max(p[2]) AS max_lat
FROM (
    SELECT feature_id, lga_name, len(rings) AS ring_count, unnest(flatten(rings)) AS p
    FROM area_rings
)
GROUP BY ALL
