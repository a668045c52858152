-- The records of each feed's last loaded stop-times file.
SELECT feed_name, downloaded_at,
       fields[1] AS trip_id, fields[2] AS arrival_time, fields[3] AS departure_time,
       fields[4] AS stop_id, fields[5] AS stop_sequence, fields[6] AS stop_headsign,
       fields[7] AS pickup_type, fields[8] AS drop_off_type, fields[9] AS shape_dist_traveled,
       fields[10] AS timepoint, fields[11] AS pickup_booking_rule_id,
       fields[12] AS drop_off_booking_rule_id
FROM (
    SELECT DISTINCT ON (feed_name) *
    FROM download_outcomes
    WHERE file_name = 'stop_times.txt' AND outcome = 'loaded'
    ORDER BY downloaded_at DESC
)
JOIN download_records USING (file_id)
