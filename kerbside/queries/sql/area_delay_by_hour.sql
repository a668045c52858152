-- Delay per area and scheduled hour.
SELECT coalesce(lga_name, 'Other') AS lga_name,
       scheduled_arrival_seconds // 3600 % 24 AS scheduled_hour, count(*) AS arrivals,
       count(DISTINCT (start_date, trip_id)) AS runs, avg(delay_minutes) AS mean_delay_mins,
       avg(coalesce(delay_minutes - previous_delay_minutes, 0)) AS mean_added_mins
FROM trip_stop_delays
LEFT JOIN (SELECT DISTINCT stop_id, lga_name FROM dim_stops) USING (stop_id)
GROUP BY 1, 2
