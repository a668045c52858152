-- One raw row per stop update of each JSON trip-update message.
WITH stamps AS (
    SELECT message_id,
           coalesce(max(header_value) FILTER (header_name = 'fetched_at'),
                    max(header_value) FILTER (header_name = 'fetch_time_local')) AS fetch_header,
           max(header_value) FILTER (header_name = 'feed_timestamp') AS feed_header
    FROM decode_message_headers
    GROUP BY ALL
),
stops AS (
    SELECT body, body -> '$.trip_update.trip' AS trip, body -> '$.trip_update.vehicle' AS vehicle,
           coalesce(fetch_header, '2026-10-07T09:00:00+10:30') AS written,
           TRY_CAST(written || if(regexp_matches(written, 'T.*[Z+-]'), '', 'Z') AS TIMESTAMPTZ)
               AS fetched_at,
           TRY_CAST(left(written, 10) AS DATE) AS fetched_date,
           TRY_CAST(coalesce(feed_header, '0') AS BIGINT) AS feed_epoch,
           unnest(body -> '$.trip_update.stop_time_update[*]') AS stop
    FROM json_messages
    LEFT JOIN stamps USING (message_id)
    WHERE topic = 'gtfs.trip_updates'
)
SELECT fetched_date AS ingested_date, fetched_at AS ingested_at,
       to_timestamp(nullif(feed_epoch, 0)) AS feed_timestamp, 'kafka_stream' AS source_gcs_uri,
       body ->> 'id' AS entity_id, nullif(trip ->> 'trip_id', '') AS trip_id,
       nullif(trip ->> 'route_id', '') AS route_id,
       (trip ->> 'direction_id')::BIGINT AS direction_id,
       nullif(trip ->> 'start_date', '')[1:4] || '-' || (trip ->> 'start_date')[5:6] || '-'
           || (trip ->> 'start_date')[7:8] AS start_date,
       nullif(trip ->> 'schedule_relationship', '') AS schedule_relationship,
       nullif(vehicle ->> 'id', '') AS vehicle_id, nullif(vehicle ->> 'label', '') AS vehicle_label,
       to_timestamp(nullif((body ->> '$.trip_update.timestamp')::BIGINT, 0))
           AS trip_update_timestamp,
       (stop ->> 'stop_sequence')::BIGINT AS stop_sequence,
       nullif(stop ->> 'stop_id', '') AS stop_id,
       to_timestamp(nullif((stop ->> '$.arrival.time')::BIGINT, 0)) AS arrival_time,
       fetched_date, fetched_at
FROM stops
WHERE fetched_at IS NOT NULL AND feed_epoch IS NOT NULL
