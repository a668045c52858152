-- Earlier predictions against the last reported arrival.
WITH errors AS (
    SELECT route_id, (epoch_us(f.arrival_time) - epoch_us(p.fetched_at)) / 6e7 AS minutes_ahead,
           (epoch_us(p.arrival_time) - epoch_us(f.arrival_time)) / 1e6 AS error
    FROM stream_latest_update_upsert f
    JOIN (
        SELECT DISTINCT start_date, trip_id, stop_sequence, stop_id, fetched_at, arrival_time
        FROM rt_typed_updates
    ) p USING (start_date, trip_id, stop_sequence, stop_id)
    WHERE p.arrival_time IS NOT NULL AND p.fetched_at < f.fetched_at
        AND p.fetched_at <= f.arrival_time
)
SELECT route_id,
       list_max([m FOR m IN [0, 5, 10, 20, 30, 60] IF m <= minutes_ahead])::BIGINT
           AS horizon_from_mins,
       count(*) AS predictions, avg(error) AS mean_error_seconds,
       avg(abs(error)) AS mean_abs_error_seconds
FROM errors
GROUP BY ALL
