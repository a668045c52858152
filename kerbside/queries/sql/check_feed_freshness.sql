-- Each feed's last successful poll and its freshness.
SELECT feed_name, polled_at AS last_success_at, feed_timestamp AS source_time,
       coalesce(polled_at >= TIMESTAMPTZ '2026-10-05 22:27:00+00', false) AS poll_fresh,
       coalesce(feed_timestamp >= TIMESTAMPTZ '2026-10-05 22:20:00+00', false) AS source_fresh
FROM (SELECT DISTINCT feed_name FROM rt_feed_status)
LEFT JOIN (
    SELECT DISTINCT ON (feed_name) *
    FROM rt_feed_status
    WHERE http_success
    ORDER BY polled_at DESC, feed_timestamp DESC NULLS LAST
) USING (feed_name)
