-- The delay mart once the message log is consumed.
-- with updates_in_scope as loaded_and_streamed_updates
SELECT * FROM mart_delay_propagation
