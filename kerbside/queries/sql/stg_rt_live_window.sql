-- The newest updates of the live window.
-- with updates_in_scope as live_window_updates
SELECT * FROM rt_latest_update
