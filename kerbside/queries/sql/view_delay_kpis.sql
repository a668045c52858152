-- Each route's headline delay figures.
SELECT route_short_name, max(total_trips_analyzed) AS max_trips,
       first(stop_name ORDER BY avg_delay_mins DESC, profile_no) AS highest_delay_stop,
       max(avg_delay_mins) AS highest_delay_mins,
       first(stop_name ORDER BY delay_added_mins DESC, profile_no) AS largest_change_stop,
       max(delay_added_mins) AS largest_change_mins
FROM view_delay_profile
GROUP BY ALL
