-- The raw updates fetched since local yesterday.
SELECT * FROM rt_trip_updates WHERE coalesce(fetched_date, ingested_date) >= DATE '2026-10-05'
