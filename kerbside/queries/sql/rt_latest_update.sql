-- The newest updates, without their fetch time.
SELECT * EXCLUDE (fetched_at) FROM stream_latest_update_upsert
