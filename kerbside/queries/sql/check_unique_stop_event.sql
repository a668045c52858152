-- The trip positions with more than one event.
SELECT trip_id, stop_sequence, count(*) AS events, count(DISTINCT stop_id) AS distinct_stops
FROM fact_stop_events
GROUP BY ALL
HAVING count(*) > 1
