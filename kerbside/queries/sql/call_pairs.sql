-- Each call with the next one of its trip, if that is at another stop.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY trip_id
        ORDER BY stop_sequence NULLS FIRST, scheduled_departure_seconds NULLS FIRST,
                 agency_id NULLS FIRST, arrival_time NULLS FIRST, departure_hour NULLS FIRST,
                 departure_time NULLS FIRST, departure_time_bucket NULLS FIRST,
                 direction_id NULLS FIRST, lga_name NULLS FIRST, route_id NULLS FIRST,
                 route_long_name NULLS FIRST, route_short_name NULLS FIRST, route_type NULLS FIRST,
                 route_type_name NULLS FIRST, scheduled_arrival_seconds NULLS FIRST,
                 service_id NULLS FIRST, shape_dist_traveled NULLS FIRST, shape_id NULLS FIRST,
                 stop_id NULLS FIRST, stop_lat NULLS FIRST, stop_lon NULLS FIRST,
                 stop_name NULLS FIRST
    ) AS place
    FROM fact_stop_events
)
SELECT a.trip_id, a.route_id, a.service_id, a.shape_id, a.direction_id, a.route_short_name,
       a.route_long_name, a.route_type, a.route_type_name, a.agency_id,
       a.stop_sequence AS from_stop_sequence, b.stop_sequence AS to_stop_sequence,
       a.stop_id AS from_stop_id, a.stop_name AS from_stop_name, a.stop_lat AS from_stop_lat,
       a.stop_lon AS from_stop_lon, a.lga_name AS from_lga_name,
       b.stop_id AS to_stop_id, b.stop_name AS to_stop_name, b.stop_lat AS to_stop_lat,
       b.stop_lon AS to_stop_lon, b.lga_name AS to_lga_name,
       a.scheduled_departure_seconds, b.scheduled_arrival_seconds, a.departure_hour,
       a.departure_time_bucket, a.shape_dist_traveled AS from_shape_dist_traveled,
       b.shape_dist_traveled AS to_shape_dist_traveled,
       b.shape_dist_traveled - a.shape_dist_traveled AS segment_distance_km,
       b.scheduled_arrival_seconds - a.scheduled_departure_seconds AS scheduled_travel_time_seconds
FROM numbered a
JOIN numbered b ON a.trip_id = b.trip_id AND a.place + 1 = b.place
WHERE a.stop_id != b.stop_id
