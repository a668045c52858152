-- The newest updates of the demo day.
-- with updates_in_scope as demo_day_updates
SELECT * FROM rt_latest_update
