-- The dashboard's four lists of choices.
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY choice) AS choice_no, choice
FROM (
    SELECT 'area' AS list_name, lga_name AS choice FROM view_stop_explorer
    UNION SELECT 'route', route_short_name FROM mart_delay_propagation
    UNION SELECT 'corridor', corridor_name FROM mart_corridor_speed
    UNION SELECT 'transport', transport FROM labelled_route_lengths
)
WHERE choice IS NOT NULL
