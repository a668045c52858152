-- Distinct polls per feed and sliding ten-minute window.
SELECT feed_name, to_timestamp((epoch_us(polled_at) // 300000000 - back) * 300) AS window_start,
       count(*) AS polls, count(*) FILTER (NOT http_success) AS failed_polls,
       count(*) FILTER (http_success AND entity_count = 0) AS empty_polls,
       sum(entity_count)::BIGINT AS entities,
       max(epoch_us(polled_at) // 1000000 - epoch_us(feed_timestamp) // 1000000)
           FILTER (http_success) AS max_lag_seconds
FROM (SELECT *, unnest([0, 1]) AS back FROM (SELECT DISTINCT * FROM rt_feed_status))
GROUP BY ALL
