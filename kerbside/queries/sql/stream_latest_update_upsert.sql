-- The newest update per service date, trip, sequence and stop.
SELECT *
FROM rt_typed_updates
QUALIFY row_number() OVER (
    PARTITION BY start_date, trip_id, stop_sequence, stop_id
    ORDER BY trip_update_timestamp DESC NULLS LAST, feed_timestamp DESC NULLS LAST,
             fetched_at DESC, arrival_time DESC NULLS LAST, direction_id DESC NULLS LAST,
             entity_id DESC NULLS LAST, fetched_date DESC, ingested_date DESC,
             route_id DESC NULLS LAST, schedule_relationship DESC NULLS LAST,
             vehicle_id DESC NULLS LAST, vehicle_label DESC NULLS LAST
) = 1
