-- Mean and added delay, rounded in whole-number arithmetic.
SELECT route_short_name, stop_sequence, stop_name, total_trips_analyzed,
       sign(delay) * ((abs(delay) * 200 + n) // (2 * n)) / 100 AS avg_delay_mins,
       sign(added) * ((abs(added) * 200 + n) // (2 * n)) / 100 AS delay_added_mins,
       data_as_of
FROM (
    SELECT route_short_name, stop_sequence, stop_name, count(*) AS n,
           count(DISTINCT (start_date, trip_id)) AS total_trips_analyzed,
           sum(delay_minutes) AS delay,
           coalesce(sum(delay_minutes - previous_delay_minutes), 0) AS added,
           max(trip_update_timestamp) AS data_as_of
    FROM trip_stop_delays
    GROUP BY ALL
)
