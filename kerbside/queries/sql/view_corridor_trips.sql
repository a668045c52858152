-- Trips per corridor and time of day, with the times of day numbered.
SELECT corridor_name,
       list_position(['AM Peak (7-9h)', 'Mid Day (10-15h)', 'PM Peak (16-18h)', 'Off Peak'],
                     time_bucket)::BIGINT AS bucket_no,
       time_bucket, unique_trips
FROM mart_corridor_speed
