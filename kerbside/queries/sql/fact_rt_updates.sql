-- The newest updates beside the timetable.
SELECT u.* EXCLUDE (arrival_time), u.arrival_time AS actual_arrival_time, route_short_name,
       route_type, route_type_name, stop_name, scheduled_arrival_seconds,
       start_date + to_seconds(scheduled_arrival_seconds) AS scheduled_arrival_datetime,
       date_diff('minute', scheduled_arrival_datetime,
                 timezone('Australia/South', u.arrival_time)) AS delay_minutes
FROM rt_latest_update u
LEFT JOIN fact_stop_events USING (trip_id, stop_sequence, stop_id)
WHERE u.trip_id IS NOT NULL AND u.stop_id IS NOT NULL
