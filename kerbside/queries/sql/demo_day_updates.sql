-- The raw updates of the demo day.
SELECT * FROM rt_trip_updates WHERE ingested_date = DATE '2026-10-05'
