-- Each route's delay stop by stop.
SELECT route_short_name,
       row_number() OVER (
           PARTITION BY route_short_name ORDER BY stop_sequence, stop_name NULLS FIRST
       ) AS profile_no,
       stop_sequence, stop_name, stop_sequence || '. ' || stop_name AS stop_label,
       total_trips_analyzed, avg_delay_mins, delay_added_mins, delay_added_mins > 0 AS worse
FROM mart_delay_propagation
WHERE route_short_name IS NOT NULL
