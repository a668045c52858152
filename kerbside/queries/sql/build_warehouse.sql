-- The size of every table of a demo build.
-- with updates_in_scope as demo_day_updates
SELECT 'stg_routes' AS table_name, count(*) AS row_count FROM stg_routes
UNION ALL SELECT 'stg_stops', count(*) FROM stg_stops
UNION ALL SELECT 'stg_trips', count(*) FROM stg_trips
UNION ALL SELECT 'stg_stop_times', count(*) FROM stg_stop_times
UNION ALL SELECT 'stg_calendar', count(*) FROM stg_calendar
UNION ALL SELECT 'stg_shapes', count(*) FROM stg_shapes
UNION ALL SELECT 'stg_rt_demo_day', count(*) FROM stg_rt_demo_day
UNION ALL SELECT 'dim_routes', count(*) FROM dim_routes
UNION ALL SELECT 'dim_services', count(*) FROM dim_services
UNION ALL SELECT 'dim_shapes', count(*) FROM dim_shapes
UNION ALL SELECT 'dim_areas', count(*) FROM dim_areas
UNION ALL SELECT 'dim_stops', count(*) FROM dim_stops
UNION ALL SELECT 'dim_trips', count(*) FROM dim_trips
UNION ALL SELECT 'fact_stop_events', count(*) FROM fact_stop_events
UNION ALL SELECT 'fact_route_segments', count(*) FROM fact_route_segments
UNION ALL SELECT 'fact_rt_updates', count(*) FROM fact_rt_updates
UNION ALL SELECT 'mart_stop_map', count(*) FROM mart_stop_map
UNION ALL SELECT 'mart_route_trip_counts', count(*) FROM mart_route_trip_counts
UNION ALL SELECT 'mart_route_lengths', count(*) FROM mart_route_lengths
UNION ALL SELECT 'mart_area_service', count(*) FROM mart_area_service
UNION ALL SELECT 'mart_corridor_speed', count(*) FROM mart_corridor_speed
UNION ALL SELECT 'mart_delay_propagation', count(*) FROM mart_delay_propagation
UNION ALL SELECT 'mart_network_kpi', count(*) FROM mart_network_kpi
