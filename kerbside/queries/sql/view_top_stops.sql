-- The ten most visited stops of every selection.
SELECT route_type, area,
       row_number() OVER (
           PARTITION BY route_type, area
           ORDER BY total_departures DESC, stop_name NULLS LAST, stop_id
       ) AS stop_rank,
       stop_id, stop_name, total_departures, transport_type
FROM stop_selections
QUALIFY stop_rank <= 10
