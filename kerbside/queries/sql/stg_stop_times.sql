-- Stop times with a trip, a stop and readable numbers.
SELECT trip_id, stop_id, TRY_CAST(stop_sequence AS BIGINT) AS stop_sequence, arrival_time,
       departure_time, TRY_CAST(shape_dist_traveled AS DOUBLE) AS shape_dist_traveled
FROM gtfs_stop_times
WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
  AND (stop_sequence IS NULL OR regexp_full_match(stop_sequence, ' *[+-]?[0-9]+ *')
       AND TRY_CAST(stop_sequence AS BIGINT) IS NOT NULL)
  AND (shape_dist_traveled IS NULL OR isfinite(TRY_CAST(shape_dist_traveled AS DOUBLE))
       AND regexp_full_match(shape_dist_traveled,
           ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'))
