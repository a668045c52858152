-- Route lengths with their transport label.
SELECT *,
       CASE route_type WHEN 0 THEN 'Tram' WHEN 2 THEN 'Rail' WHEN 3 THEN 'Bus' WHEN 4 THEN 'Ferry'
            WHEN 701 THEN 'Regional Bus' WHEN 712 THEN 'Express Bus' ELSE 'Unknown' END AS transport
FROM mart_route_lengths
