-- A breadth-first search over all pairs of stops that one ride joins.
WITH RECURSIVE calls AS (
    SELECT DISTINCT trip_id, stop_id, stop_sequence, route_type
    FROM stg_stop_times
    JOIN dim_trips USING (trip_id)
    WHERE stop_sequence IS NOT NULL
),
pairs AS MATERIALIZED (
    SELECT DISTINCT a.stop_id AS here, b.stop_id AS there
    FROM calls a
    JOIN calls b ON a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence
),
reached(stop_id, rides) USING KEY (stop_id) AS (
    SELECT DISTINCT stop_id, 0::BIGINT FROM calls WHERE route_type = 2
    UNION ALL
    SELECT DISTINCT there, rides + 1
    FROM reached
    JOIN pairs ON here = stop_id
    WHERE there NOT IN (SELECT stop_id FROM recurring.reached)
)
SELECT * FROM (SELECT DISTINCT stop_id FROM calls) LEFT JOIN reached USING (stop_id)
