-- Speed and trips of each corridor by time of day.
SELECT corridor_name,
       max(corridor_avg_speed_kmh) FILTER (time_bucket = 'AM Peak (7-9h)') AS am_peak_kmh,
       max(corridor_avg_speed_kmh) FILTER (time_bucket = 'Mid Day (10-15h)') AS mid_day_kmh,
       max(corridor_avg_speed_kmh) FILTER (time_bucket = 'PM Peak (16-18h)') AS pm_peak_kmh,
       max(corridor_avg_speed_kmh) FILTER (time_bucket = 'Off Peak') AS off_peak_kmh,
       max(if(time_bucket = 'AM Peak (7-9h)', unique_trips, 0)) AS am_peak_trips,
       max(if(time_bucket = 'Mid Day (10-15h)', unique_trips, 0)) AS mid_day_trips,
       max(if(time_bucket = 'PM Peak (16-18h)', unique_trips, 0)) AS pm_peak_trips,
       max(if(time_bucket = 'Off Peak', unique_trips, 0)) AS off_peak_trips
FROM mart_corridor_speed
GROUP BY ALL
