-- The trips that differ between successive loaded trips files.
WITH versions AS (
    SELECT feed_name, downloaded_at, file_id, lag(file_id) OVER feed AS previous_id,
           lag(downloaded_at) OVER feed AS previous_at
    FROM download_outcomes
    WHERE file_name = 'trips.txt' AND outcome = 'loaded'
    WINDOW feed AS (PARTITION BY feed_name ORDER BY downloaded_at)
    QUALIFY previous_id IS NOT NULL
),
trips AS (
    SELECT file_id, fields[3] AS trip_id, list_sort(list(DISTINCT to_json(fields)::VARCHAR))
        AS records
    FROM download_records
    WHERE trip_id IS NOT NULL
    GROUP BY ALL
),
earlier AS (SELECT v.*, trip_id, records FROM versions v JOIN trips t ON t.file_id = v.previous_id),
later AS (SELECT v.*, trip_id, records FROM versions v JOIN trips t ON t.file_id = v.file_id)
SELECT feed_name, downloaded_at, trip_id, previous_at,
       CASE WHEN earlier.records IS NULL THEN 'added'
            WHEN later.records IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type
FROM earlier
FULL JOIN later USING (feed_name, downloaded_at, previous_at, trip_id)
WHERE earlier.records IS DISTINCT FROM later.records
