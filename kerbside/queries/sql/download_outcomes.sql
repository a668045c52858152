-- What the loader does with each declared file of each download.
WITH files AS (
    SELECT f.*, turn,
           (SELECT count(*) FROM download_records r WHERE r.file_id = f.file_id) AS line_count,
           NOT passed OR EXISTS (
               SELECT 1 FROM download_records r
               WHERE r.file_id = f.file_id AND len(fields) IS DISTINCT FROM len(split(header, ','))
           ) AS faulty
    FROM timetable_files f
    LEFT JOIN declared_headers d ON d.file_name = f.file_name
    LEFT JOIN check_header h ON h.file_id = f.file_id
    QUALIFY f.file_id = max(f.file_id) OVER (PARTITION BY f.feed_name, downloaded_at, f.file_name)
),
downloads AS (
    SELECT feed_name, downloaded_at, min(turn) FILTER (faulty) AS failed_turn,
           list([file_name, content] ORDER BY file_name) AS everything
    FROM files
    GROUP BY ALL
),
compared AS (
    SELECT *, everything = (
        SELECT arg_max(e.everything, e.downloaded_at) FROM downloads e
        WHERE e.feed_name = d.feed_name AND e.downloaded_at < d.downloaded_at
          AND e.failed_turn IS NULL
    ) AS unchanged
    FROM downloads d
)
SELECT feed_name, downloaded_at, file_name,
       CASE WHEN unchanged THEN 'unchanged'
            WHEN turn > failed_turn THEN 'not_reached'
            WHEN file_id IS NULL THEN 'missing'
            WHEN faulty THEN 'failed'
            ELSE 'loaded' END AS outcome,
       CASE WHEN outcome = 'loaded' THEN line_count END AS rows_loaded, file_id
FROM (SELECT * FROM compared JOIN declared_headers ON true)
LEFT JOIN files USING (feed_name, downloaded_at, file_name, turn)
