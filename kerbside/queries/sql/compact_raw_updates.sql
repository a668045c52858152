-- Each fetch date's rows before and after equal ones are merged.
SELECT fetched_date, sum(copies)::BIGINT AS rows_before, sum(legacy)::BIGINT AS legacy_rows,
       count(*) AS rows_after, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM (
    SELECT * EXCLUDE (is_legacy), count(*) AS copies, count(*) FILTER (is_legacy) AS legacy
    FROM (
        SELECT * EXCLUDE (ingested_date, ingested_at) REPLACE (
                   coalesce(fetched_date, ingested_date) AS fetched_date,
                   coalesce(fetched_at, ingested_at) AS fetched_at),
               fetched_date IS NULL OR fetched_at IS NULL AS is_legacy
        FROM rt_trip_updates
    )
    GROUP BY ALL
)
GROUP BY ALL
