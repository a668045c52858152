-- Staged stop times with their clock times in seconds.
SELECT *,
       CASE WHEN regexp_full_match(arrival_time, '[0-9]+:[0-9]{2}:[0-9]{2}')
            THEN TRY(split_part(arrival_time, ':', 1)::BIGINT * 3600
                     + split_part(arrival_time, ':', 2)::BIGINT * 60
                     + split_part(arrival_time, ':', 3)::BIGINT) END AS scheduled_arrival_seconds,
       CASE WHEN regexp_full_match(departure_time, '[0-9]+:[0-9]{2}:[0-9]{2}')
            THEN TRY(split_part(departure_time, ':', 1)::BIGINT * 3600
                     + split_part(departure_time, ':', 2)::BIGINT * 60
                     + split_part(departure_time, ':', 3)::BIGINT) END
                         AS scheduled_departure_seconds,
       CASE WHEN scheduled_departure_seconds IS NOT NULL
            THEN TRY_CAST(split_part(departure_time, ':', 1) AS BIGINT) % 24 END AS departure_hour
FROM stg_stop_times
