-- The greatest stated distance of each shape with at least two located points.
SELECT shape_id, max(shape_dist_traveled) AS max_shape_dist_traveled
FROM stg_shapes
WHERE shape_id IS NOT NULL AND shape_pt_lat + shape_pt_lon IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
