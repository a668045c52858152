-- The raw updates that a run looks at: by default, all of them.
SELECT * FROM rt_trip_updates
