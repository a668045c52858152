-- Raw updates with a real service date and filled fetch times.
SELECT ingested_date, coalesce(fetched_date, ingested_date) AS fetched_date, entity_id, trip_id,
       route_id, direction_id, feed_timestamp, TRY_CAST(start_date AS DATE) AS start_date,
       schedule_relationship, vehicle_id, vehicle_label, trip_update_timestamp, stop_sequence,
       stop_id, arrival_time, coalesce(fetched_at, ingested_at) AS fetched_at
FROM updates_in_scope
WHERE start_date IS NULL
   OR length(start_date) = 10 AND TRY_CAST(start_date AS DATE)::VARCHAR = start_date
