-- Stops with an id and readable coordinates.
SELECT stop_id, stop_name,
       TRY_CAST(stop_lat AS DOUBLE) AS stop_lat, TRY_CAST(stop_lon AS DOUBLE) AS stop_lon
FROM gtfs_stops
WHERE stop_id IS NOT NULL
  AND (stop_lat IS NULL OR isfinite(TRY_CAST(stop_lat AS DOUBLE))
       AND regexp_full_match(stop_lat, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'))
  AND (stop_lon IS NULL OR isfinite(TRY_CAST(stop_lon AS DOUBLE))
       AND regexp_full_match(stop_lon, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *'))
