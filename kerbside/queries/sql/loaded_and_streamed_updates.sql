-- The loaded history together with the updates still in the message log.
SELECT * FROM rt_trip_updates
UNION ALL BY NAME
SELECT * FROM stream_trip_updates_to_raw
