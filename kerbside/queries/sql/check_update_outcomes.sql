-- What becomes of each day's newest updates.
SELECT ingested_date,
       CASE WHEN trip_id IS NULL THEN 'no trip id'
            WHEN trip_id NOT IN (SELECT trip_id FROM fact_stop_events) THEN 'trip not in timetable'
            WHEN events IS NULL THEN 'call not in timetable'
            WHEN due IS NULL THEN 'no scheduled time'
            WHEN start_date IS NULL THEN 'no service date'
            WHEN arrival_time IS NULL THEN 'no arrival time'
            ELSE 'delay measured' END AS outcome,
       count(*) AS updates
FROM rt_latest_update
LEFT JOIN (
    SELECT trip_id, stop_sequence, stop_id, count(*) AS events,
           min(scheduled_arrival_seconds) AS due
    FROM fact_stop_events
    GROUP BY ALL
) USING (trip_id, stop_sequence, stop_id)
GROUP BY 1, 2
