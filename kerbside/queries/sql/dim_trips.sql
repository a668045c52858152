-- Trips with their route's details and their service's pattern.
SELECT trip_id, route_id, service_id, shape_id, trip_headsign, trip_short_name,
       CASE WHEN regexp_full_match(direction_id, ' *[+-]?[0-9]+ *')
            THEN TRY_CAST(direction_id AS BIGINT) END AS direction_id,
       block_id, wheelchair_accessible, route_short_name, route_long_name, route_type,
       route_type_name, agency_id, service_pattern
FROM stg_trips
LEFT JOIN dim_routes USING (route_id)
LEFT JOIN dim_services USING (service_id)
