-- The fifteen longest routes overall and of each transport type.
SELECT selection,
       row_number() OVER (
           PARTITION BY selection
           ORDER BY avg_length_km DESC, route_id, route_short_name NULLS FIRST,
                    route_type NULLS FIRST
       ) AS length_rank,
       route_id, route_short_name || ' / ' || transport AS route_label, avg_length_km
FROM (SELECT *, unnest(['All', transport]) AS selection FROM labelled_route_lengths)
QUALIFY length_rank <= 15
