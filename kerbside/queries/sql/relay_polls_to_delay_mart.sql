-- The live delay mart of the feed polls.
-- with updates_in_scope as polled_updates
SELECT * FROM mart_delay_propagation
