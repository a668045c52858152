-- Every trip on every date on which one of its services runs.
SELECT DISTINCT service_date, trip_id, route_id, service_id
FROM (
    SELECT *, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS service_date
    FROM dim_services
)
JOIN stg_trips USING (service_id)
WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
