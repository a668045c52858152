-- Each vehicle's spells without a silence of over 30 minutes.
WITH heard AS (
    SELECT vehicle_id, trip_id, coalesce(fetched_at, ingested_at) AS seen_at,
           epoch_us(seen_at) - lag(epoch_us(seen_at))
               OVER (PARTITION BY vehicle_id ORDER BY seen_at)
               > 1800000000 AS after_silence
    FROM rt_trip_updates
    WHERE vehicle_id IS NOT NULL
)
SELECT vehicle_id, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS updates,
       count(DISTINCT trip_id) AS trips
FROM (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY vehicle_id ORDER BY seen_at)
        AS spell
    FROM heard
)
GROUP BY vehicle_id, spell
