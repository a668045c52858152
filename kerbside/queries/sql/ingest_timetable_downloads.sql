-- The loader's log.
SELECT * EXCLUDE (file_id) FROM download_outcomes
