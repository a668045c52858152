-- Trips and stop visits per date and route.
SELECT service_date, route_id, count(*) AS trips, coalesce(sum(visits), 0)::BIGINT AS stop_visits
FROM (SELECT DISTINCT service_date, route_id, trip_id FROM scheduled_runs)
LEFT JOIN (
    SELECT trip_id, count(DISTINCT stop_sequence) AS visits FROM stg_stop_times GROUP BY ALL
) USING (trip_id)
GROUP BY ALL
