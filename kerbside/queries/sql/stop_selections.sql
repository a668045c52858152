-- The explorer's stops under every choice of transport type and area; a null area means all.
SELECT *, lga_name AS area FROM view_stop_explorer WHERE transport_type != 'Unknown'
UNION ALL
SELECT *, NULL FROM view_stop_explorer WHERE transport_type != 'Unknown'
