-- Null and unknown ids in the raw tables.
SELECT *
FROM (
    SELECT 'gtfs_trips', 'route_id', count(*), count(*) - count(route_id),
           count(orphan), count(DISTINCT orphan)
    FROM (SELECT route_id, if(route_id IN (SELECT route_id FROM gtfs_routes), NULL, route_id)
              AS orphan FROM gtfs_trips)
    UNION ALL
    SELECT 'gtfs_trips', 'service_id', count(*), count(*) - count(service_id),
           count(orphan), count(DISTINCT orphan)
    FROM (SELECT service_id,
        if(service_id IN (SELECT service_id FROM gtfs_calendar), NULL, service_id)
              AS orphan FROM gtfs_trips)
    UNION ALL
    SELECT 'gtfs_trips', 'shape_id', count(*), count(*) - count(shape_id),
           count(orphan), count(DISTINCT orphan)
    FROM (SELECT shape_id, if(shape_id IN (SELECT shape_id FROM gtfs_shapes), NULL, shape_id)
              AS orphan FROM gtfs_trips)
    UNION ALL
    SELECT 'gtfs_stop_times', 'trip_id', count(*), count(*) - count(trip_id),
           count(orphan), count(DISTINCT orphan)
    FROM (SELECT trip_id, if(trip_id IN (SELECT trip_id FROM gtfs_trips), NULL, trip_id)
              AS orphan FROM gtfs_stop_times)
    UNION ALL
    SELECT 'gtfs_stop_times', 'stop_id', count(*), count(*) - count(stop_id),
           count(orphan), count(DISTINCT orphan)
    FROM (SELECT stop_id, if(stop_id IN (SELECT stop_id FROM gtfs_stops), NULL, stop_id)
              AS orphan FROM gtfs_stop_times)
    UNION ALL
    SELECT 'rt_trip_updates', 'trip_id', count(*), count(*) - count(trip_id),
           count(orphan), count(DISTINCT orphan)
    FROM (SELECT trip_id, if(trip_id IN (SELECT trip_id FROM gtfs_trips), NULL, trip_id)
              AS orphan FROM rt_trip_updates)
    UNION ALL
    SELECT 'rt_trip_updates', 'route_id', count(*), count(*) - count(route_id),
           count(orphan), count(DISTINCT orphan)
    FROM (SELECT route_id, if(route_id IN (SELECT route_id FROM gtfs_routes), NULL, route_id)
              AS orphan FROM rt_trip_updates)
    UNION ALL
    SELECT 'rt_trip_updates', 'stop_id', count(*), count(*) - count(stop_id),
           count(orphan), count(DISTINCT orphan)
    FROM (SELECT stop_id, if(stop_id IN (SELECT stop_id FROM gtfs_stops), NULL, stop_id)
              AS orphan FROM rt_trip_updates)
) links(table_name, column_name, row_count, null_rows, orphan_rows, orphan_values)
