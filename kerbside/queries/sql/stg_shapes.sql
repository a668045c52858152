-- Shape points with readable numbers.
SELECT shape_id, TRY_CAST(shape_pt_lat AS DOUBLE) AS shape_pt_lat,
       TRY_CAST(shape_pt_lon AS DOUBLE) AS shape_pt_lon, shape_pt_sequence,
       TRY_CAST(shape_dist_traveled AS DOUBLE) AS shape_dist_traveled
FROM gtfs_shapes
WHERE list_bool_and([
    v IS NULL OR coalesce(isfinite(TRY_CAST(v AS DOUBLE)), false)
        AND regexp_full_match(v, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
    FOR v IN [shape_pt_lat, shape_pt_lon, shape_dist_traveled]
])
