-- Scheduled and reported speed on each link.
WITH links AS (
    SELECT trip_id, from_stop_sequence, from_stop_id, to_stop_sequence, to_stop_id,
           max(segment_distance_km) AS km
    FROM fact_route_segments
    GROUP BY ALL
),
passes AS (
    SELECT l.*, b.scheduled_arrival_seconds - a.scheduled_arrival_seconds AS scheduled,
           (epoch_us(b.actual_arrival_time) - epoch_us(a.actual_arrival_time)) / 1e6 AS reported
    FROM links l
    JOIN trip_stop_delays a
      ON a.trip_id = l.trip_id AND a.stop_sequence = from_stop_sequence AND a.stop_id = from_stop_id
    JOIN trip_stop_delays b
      ON b.trip_id = l.trip_id AND b.stop_sequence = to_stop_sequence AND b.stop_id = to_stop_id
     AND b.start_date = a.start_date
)
SELECT from_stop_id, to_stop_id, count(*) AS passes,
       sum(km) / sum(scheduled) * 3600 AS scheduled_kmh,
       sum(km) / sum(reported) * 3600 AS reported_kmh,
       avg(reported - scheduled) AS mean_lost_seconds
FROM passes
WHERE scheduled > 0 AND reported > 0
GROUP BY ALL
