-- The areas that have a name.
SELECT feature_id, lga_name, ring_count, point_count
FROM ingest_area_boundaries
WHERE lga_name IS NOT NULL
