-- Both freshness checks at every tick, counted per feed and local day.
WITH feed_ticks AS (
    SELECT feed_name, unnest(generate_series(
        TIMESTAMPTZ '2026-09-29 14:30:00+00', TIMESTAMPTZ '2026-10-05 22:30:00+00',
            INTERVAL 5 MINUTE
    )) AS tick
    FROM (SELECT DISTINCT feed_name FROM rt_feed_status)
),
polls AS (
    SELECT feed_name, polled_at, max(feed_timestamp) AS source_time
    FROM rt_feed_status
    WHERE http_success
    GROUP BY ALL
)
SELECT t.feed_name, timezone('Australia/South', tick)::DATE AS local_date, count(*) AS ticks,
       count(*) FILTER (polled_at >= tick - INTERVAL 3 MINUTE) AS poll_fresh_ticks,
       count(*) FILTER (source_time >= tick - INTERVAL 10 MINUTE) AS source_fresh_ticks
FROM feed_ticks t
ASOF LEFT JOIN polls p ON t.feed_name = p.feed_name AND tick >= polled_at
GROUP BY ALL
