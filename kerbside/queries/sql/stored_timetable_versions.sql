-- The size of each feed's last loaded version of each file.
SELECT feed_name, file_name, downloaded_at, count(fields) AS row_count,
       coalesce(sum(length(array_to_string(fields, ''))), 0)::BIGINT AS total_chars
FROM (
    SELECT DISTINCT ON (feed_name, file_name) *
    FROM download_outcomes
    WHERE outcome = 'loaded'
    ORDER BY downloaded_at DESC
)
LEFT JOIN download_records USING (file_id)
GROUP BY ALL
