-- Mappable stops with their area and transport label.
SELECT stop_id, m.stop_name, m.stop_lat, m.stop_lon, total_departures,
       coalesce(route_type, -1) AS route_type, lga_name,
       CASE route_type WHEN 0 THEN 'Tram' WHEN 2 THEN 'Rail' WHEN 3 THEN 'Bus' WHEN 4 THEN 'Ferry'
            WHEN 701 THEN 'Regional Bus' WHEN 712 THEN 'Express Bus' ELSE 'Unknown' END
                AS transport_type
FROM mart_stop_map m
JOIN dim_stops USING (stop_id)
WHERE m.stop_lat + m.stop_lon IS NOT NULL
