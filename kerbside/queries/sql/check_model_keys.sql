-- The column checks of the timetable models.
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'dim_routes', 'route_id', 'not_null', count(*) - count(route_id)
    FROM dim_routes
    UNION ALL SELECT 'dim_routes', 'route_id', 'unique', count(route_id)
    FROM (SELECT route_id FROM dim_routes GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_trips', 'trip_id', 'not_null', count(*) - count(trip_id)
    FROM dim_trips
    UNION ALL SELECT 'dim_trips', 'trip_id', 'unique', count(trip_id)
    FROM (SELECT trip_id FROM dim_trips GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_stops', 'stop_id', 'not_null', count(*) - count(stop_id)
    FROM dim_stops
    UNION ALL SELECT 'dim_stops', 'stop_id', 'unique', count(stop_id)
    FROM (SELECT stop_id FROM dim_stops GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'dim_shapes', 'shape_id', 'not_null', count(*) - count(shape_id)
    FROM dim_shapes
    UNION ALL SELECT 'dim_shapes', 'shape_id', 'unique', count(shape_id)
    FROM (SELECT shape_id FROM dim_shapes GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'mart_area_service', 'lga_name', 'not_null', count(*) - count(lga_name)
    FROM mart_area_service
    UNION ALL SELECT 'mart_area_service', 'lga_name', 'unique', count(lga_name)
    FROM (SELECT lga_name FROM mart_area_service GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'fact_stop_events', 'trip_id', 'not_null', count(*) - count(trip_id)
    FROM fact_stop_events
    UNION ALL SELECT 'fact_stop_events', 'stop_id', 'not_null', count(*) - count(stop_id)
    FROM fact_stop_events
    UNION ALL SELECT 'fact_stop_events', 'stop_sequence', 'not_null',
        count(*) - count(stop_sequence)
    FROM fact_stop_events
) results(model, column_name, check_name, failures)
