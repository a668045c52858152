-- Vehicle hours and the busiest second, by counting the runs under way at each run's start.
WITH spans AS (
    SELECT trip_id, min(least(scheduled_arrival_seconds, scheduled_departure_seconds)) AS starts,
           max(greatest(scheduled_arrival_seconds, scheduled_departure_seconds)) AS ends
    FROM timed_calls
    GROUP BY ALL
    HAVING starts < ends
),
runs AS (
    SELECT DISTINCT unnest([{'scope': 'route', 'id': route_id}, {'scope': 'network', 'id': NULL}])
               AS part, service_date, trip_id, starts, ends
    FROM scheduled_runs
    JOIN spans USING (trip_id)
),
counted AS (
    SELECT part, service_date, a.trip_id, a.starts, a.ends, count(*) AS under_way
    FROM runs a
    JOIN runs b USING (part, service_date)
    WHERE b.starts <= a.starts AND a.starts < b.ends
    GROUP BY ALL
)
SELECT part.scope, service_date, part.id AS route_id, count(*) AS runs,
       sum(ends - starts) / 3600 AS vehicle_hours, max(under_way) AS peak_vehicles,
       first(starts ORDER BY under_way DESC, starts) AS peak_seconds
FROM counted
GROUP BY part, service_date
