-- Each feature with a non-empty polygon: its title-cased name and all its rings.
WITH features AS (
    SELECT feature_id,
           CASE WHEN count(abbname) OVER () > 0 THEN abbname ELSE lga END AS name,
           CASE WHEN json_valid(geometry) THEN geometry::JSON END AS shape
    FROM area_features
)
SELECT feature_id,
       array_to_string([
           CASE WHEN i > 1 AND regexp_matches(name[i - 1], '[\p{Lu}\p{Ll}\p{Lt}]')
                THEN lower(name[i]) ELSE upper(name[i]) END
           FOR i IN range(1, length(name) + 1)
       ], '') AS lga_name,
       CASE shape ->> 'type'
           WHEN 'Polygon' THEN TRY_CAST(shape -> 'coordinates' AS DOUBLE[][][])
           WHEN 'MultiPolygon' THEN flatten(TRY_CAST(shape -> 'coordinates' AS DOUBLE[][][][]))
       END AS rings
FROM features
WHERE len(flatten(rings)) > 0
