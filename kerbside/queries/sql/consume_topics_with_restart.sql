-- The partitions of both raw tables.
SELECT 'trip_updates' AS table_name, ingested_date AS partition_date, count(*) AS row_count,
       min(ingested_at) AS first_at, max(ingested_at) AS last_at
FROM stream_trip_updates_to_raw
GROUP BY ALL
UNION ALL
SELECT 'feed_status', polled_date, count(*), min(polled_at), max(polled_at)
FROM stream_feed_status_to_raw
GROUP BY ALL
