-- The delay mart of the live window.
-- with updates_in_scope as live_window_updates
SELECT * FROM mart_delay_propagation
