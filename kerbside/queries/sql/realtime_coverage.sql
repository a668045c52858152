-- Scheduled, tracked and cancelled runs per reported date and route.
SELECT service_date, r.route_id, count(DISTINCT r.trip_id) AS scheduled_runs,
       count(DISTINCT u.trip_id) AS tracked_runs,
       count(DISTINCT u.trip_id) FILTER (schedule_relationship = 'CANCELED') AS cancelled_runs,
       tracked_runs / scheduled_runs AS coverage
FROM scheduled_runs r
LEFT JOIN rt_typed_updates u ON u.start_date = r.service_date AND u.trip_id = r.trip_id
WHERE service_date IN (SELECT start_date FROM rt_typed_updates)
GROUP BY service_date, r.route_id
