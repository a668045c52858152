-- One row per valid poll-status message.
SELECT TRY_CAST(left(body ->> 'polled_at', 10) AS DATE) AS polled_date,
       TRY_CAST(body ->> 'polled_at' AS TIMESTAMPTZ) AS polled_at,
       body ->> 'feed_name' AS feed_name,
       to_timestamp(nullif((body ->> 'feed_timestamp')::BIGINT, 0)) AS feed_timestamp,
       (body ->> 'entity_count')::BIGINT AS entity_count,
       (body ->> 'http_success')::BOOLEAN AS http_success,
       body ->> 'error_message' AS error_message
FROM json_messages
WHERE topic = 'gtfs.feed_status'
  AND json_type(body, 'feed_name') = 'VARCHAR'
  AND json_type(body, 'entity_count') IN ('BIGINT', 'UBIGINT')
  AND json_type(body, 'http_success') = 'BOOLEAN'
  AND coalesce(json_type(body, 'feed_timestamp'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
  AND polled_at IS NOT NULL AND regexp_matches(body ->> 'polled_at', 'T.*[Z+-]')
