-- The timetable files in loading order, with their headers.
SELECT *
FROM (
    VALUES
        (1, 'routes.txt', 'route_id,agency_id,route_short_name,route_long_name,route_desc,'
            || 'route_type,route_url,route_color,route_text_color,RouteGroup'),
        (2, 'stops.txt', 'stop_id,stop_code,stop_name,stop_desc,stop_lat,stop_lon,zone_id,'
            || 'stop_url,location_type,parent_station,stop_timezone,wheelchair_boarding'),
        (3, 'trips.txt', 'route_id,service_id,trip_id,trip_headsign,trip_short_name,direction_id,'
            || 'block_id,shape_id,wheelchair_accessible'),
        (4, 'stop_times.txt', 'trip_id,arrival_time,departure_time,stop_id,stop_sequence,'
            || 'stop_headsign,pickup_type,drop_off_type,shape_dist_traveled,timepoint,'
            || 'pickup_booking_rule_id,drop_off_booking_rule_id'),
        (5, 'calendar.txt', 'service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,'
            || 'start_date,end_date'),
        (6, 'shapes.txt',
            'shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence,shape_dist_traveled')
) declared(turn, file_name, header)
