-- Failed polls, grouped by the next success after them.
WITH polls AS (
    SELECT feed_name, polled_at, bool_or(http_success) AS worked FROM rt_feed_status GROUP BY ALL
)
SELECT f.feed_name, min(f.polled_at) AS started_at, max(f.polled_at) AS last_failed_at,
       count(*) AS failed_polls, s.polled_at AS recovered_at
FROM (SELECT * FROM polls WHERE NOT worked) f
ASOF LEFT JOIN (SELECT * FROM polls WHERE worked) s
  ON f.feed_name = s.feed_name AND f.polled_at < s.polled_at
GROUP BY ALL
