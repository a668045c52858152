-- Daily punctuality per route.
SELECT start_date, route_short_name, count(*) AS arrivals,
       count(*) FILTER (delay_minutes < -1) AS early,
       count(*) FILTER (delay_minutes BETWEEN -1 AND 5) AS on_time,
       count(*) FILTER (delay_minutes > 5) AS late,
       on_time / arrivals AS on_time_share,
       list_sort(list(delay_minutes))[(arrivals + 1) // 2] AS median_delay,
       list_sort(list(delay_minutes))[(9 * arrivals + 9) // 10] AS p90_delay
FROM trip_stop_delays
GROUP BY start_date, route_short_name
