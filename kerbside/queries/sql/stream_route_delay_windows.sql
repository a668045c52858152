-- Reported delay per route and five-minute window.
WITH schedule AS (
    SELECT trip_id, stop_sequence, stop_id, min(scheduled_arrival_seconds) AS seconds
    FROM timed_calls
    WHERE trip_id IN (SELECT trip_id FROM gtfs_trips)
    GROUP BY ALL
),
reports AS (
    SELECT route_id, to_timestamp(epoch_us(fetched_at) // 300000000 * 300) AS window_start,
           date_diff('minute', start_date + to_seconds(seconds),
                     timezone('Australia/South', arrival_time)) AS delay
    FROM rt_typed_updates
    JOIN schedule USING (trip_id, stop_sequence, stop_id)
)
SELECT route_id, window_start, count(*) AS reports, count(*) FILTER (delay > 5) AS late_reports,
       avg(delay) AS mean_delay_mins, max(delay) AS max_delay_mins
FROM reports
WHERE delay IS NOT NULL
GROUP BY ALL
