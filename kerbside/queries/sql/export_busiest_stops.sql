-- The records of the export of bus stops in all areas.
SELECT stop_rank AS line_no, nullif(stop_name, '') AS stop_name,
       total_departures AS scheduled_stop_visits, transport_type
FROM view_top_stops
WHERE route_type = 3 AND area IS NULL
