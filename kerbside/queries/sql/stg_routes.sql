-- Routes with an id and a readable type.
SELECT route_id, route_short_name, route_long_name, route_desc,
       TRY_CAST(route_type AS BIGINT) AS route_type, agency_id
FROM gtfs_routes
WHERE route_id IS NOT NULL
  AND (route_type IS NULL OR regexp_full_match(route_type, ' *[+-]?[0-9]+ *')
       AND TRY_CAST(route_type AS BIGINT) IS NOT NULL)
