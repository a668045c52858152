-- One delay per run and position, with the delay before it.
SELECT *, lag(delay_minutes) OVER (PARTITION BY start_date, trip_id ORDER BY stop_sequence)
              AS previous_delay_minutes
FROM (
    SELECT DISTINCT ON (start_date, trip_id, stop_sequence)
           start_date, trip_id, stop_sequence, stop_id, stop_name, route_id, route_short_name,
           direction_id, scheduled_arrival_seconds, actual_arrival_time, trip_update_timestamp,
           delay_minutes
    FROM fact_rt_updates
    WHERE delay_minutes IS NOT NULL
    ORDER BY trip_update_timestamp DESC NULLS LAST, feed_timestamp DESC NULLS LAST, stop_id,
             scheduled_arrival_seconds, route_short_name NULLS FIRST, stop_name NULLS FIRST
)
