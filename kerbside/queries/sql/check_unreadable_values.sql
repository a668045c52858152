-- The raw values that aren't the number or date that they should be.
WITH examined AS (
    SELECT 'gtfs_routes' AS table_name, route_type FROM gtfs_routes WHERE route_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'gtfs_stops' AS table_name, stop_lat, stop_lon FROM gtfs_stops WHERE stop_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'gtfs_stop_times' AS table_name, stop_sequence, shape_dist_traveled
    FROM gtfs_stop_times WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'gtfs_calendar' AS table_name, * EXCLUDE (service_id)
    FROM gtfs_calendar WHERE service_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'gtfs_shapes' AS table_name, shape_pt_lat, shape_pt_lon, shape_dist_traveled
    FROM gtfs_shapes
    UNION ALL BY NAME
    SELECT 'rt_trip_updates' AS table_name, start_date FROM rt_trip_updates
)
SELECT table_name, column_name, raw_value, count(*) AS occurrences
FROM (UNPIVOT examined ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE raw_value)
WHERE CASE
    WHEN table_name = 'rt_trip_updates'
        THEN length(raw_value) = 10 AND TRY_CAST(raw_value AS DATE)::VARCHAR = raw_value
    WHEN column_name IN ('start_date', 'end_date')
        THEN regexp_full_match(raw_value, ' *[+]?0*[1-9][0-9]{7} *')
             AND try_strptime(right(trim(raw_value), 8), '%Y%m%d') IS NOT NULL
    WHEN regexp_matches(column_name, '_(lat|lon|traveled)$')
        THEN regexp_full_match(raw_value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
             AND isfinite(TRY_CAST(raw_value AS DOUBLE))
    ELSE regexp_full_match(raw_value, ' *[+-]?[0-9]+ *')
         AND TRY_CAST(raw_value AS BIGINT) IS NOT NULL
END IS NOT TRUE
GROUP BY ALL
