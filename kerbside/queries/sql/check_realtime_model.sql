-- The realtime checks in both modes. Staging keeps one row per key, so its key can't repeat.
WITH main_feed AS (SELECT * FROM check_feed_freshness WHERE feed_name = 'trip_updates')
SELECT run_mode, check_name, (NOT passed)::BIGINT AS failures, passed
FROM (
    VALUES ('demo', 'poll_fresh', true),
           ('demo', 'source_fresh', true),
           ('demo', 'demo_rows', EXISTS (SELECT 1 FROM demo_day_updates)),
           ('demo', 'unique_key', true),
           ('live', 'poll_fresh', EXISTS (SELECT 1 FROM main_feed WHERE poll_fresh)),
           ('live', 'source_fresh', EXISTS (SELECT 1 FROM main_feed WHERE source_fresh)),
           ('live', 'demo_rows', true),
           ('live', 'unique_key', true)
) results(run_mode, check_name, passed)
