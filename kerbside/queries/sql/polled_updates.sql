-- The raw rows that the successful polls from 2026-10-06 on give once published and consumed.
SELECT left(fetched_at, 10)::DATE AS ingested_date, fetched_at::TIMESTAMPTZ AS ingested_at,
       to_timestamp(nullif(feed_timestamp, 0)) AS feed_timestamp, entity_id,
       nullif(report.trip.trip_id, '') AS trip_id, nullif(report.trip.route_id, '') AS route_id,
       report.trip.direction_id,
       nullif(day, '')[1:4] || '-' || day[5:6] || '-' || day[7:8] AS start_date,
       nullif(report.trip.schedule_relationship, '') AS schedule_relationship,
       nullif(report.vehicle.id, '') AS vehicle_id,
       nullif(report.vehicle.label, '') AS vehicle_label,
       to_timestamp(nullif(report.timestamp, 0)) AS trip_update_timestamp,
       stop.stop_sequence, nullif(stop.stop_id, '') AS stop_id,
       to_timestamp(nullif(stop.arrival.time, 0)) AS arrival_time,
       ingested_date AS fetched_date, ingested_at AS fetched_at
FROM (
    SELECT fetched_at, feed_timestamp, entity.id AS entity_id, entity.trip_update AS report,
           entity.trip_update.trip.start_date AS day,
           unnest(entity.trip_update.stop_time_update) AS stop
    FROM (SELECT *, unnest(entities) AS entity FROM feed_polls WHERE error_message IS NULL)
    WHERE TRY_CAST(fetched_at AS TIMESTAMPTZ) IS NOT NULL AND fetched_at >= '2026-10-06'
)
