-- The least stop id spreads along shared trips until nothing changes.
WITH RECURSIVE calls AS (
    SELECT DISTINCT trip_id, stop_id FROM stg_stop_times SEMI JOIN stg_trips USING (trip_id)
),
pairs AS MATERIALIZED (
    SELECT DISTINCT a.stop_id AS here, b.stop_id AS there FROM calls a JOIN calls b USING (trip_id)
),
labels(stop_id, component_id) USING KEY (stop_id) AS (
    SELECT DISTINCT stop_id, stop_id FROM calls
    UNION ALL
    SELECT there, min(l.component_id)
    FROM labels l
    JOIN pairs ON here = l.stop_id
    JOIN recurring.labels known ON known.stop_id = there
    WHERE l.component_id < known.component_id
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
