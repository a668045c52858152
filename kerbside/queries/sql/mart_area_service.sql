-- Stops, routes and visits per area.
SELECT lga_name, count(DISTINCT stop_id) AS stop_count, count(DISTINCT route_id) AS route_count,
       count(*) AS scheduled_stop_visits
FROM dim_areas
JOIN fact_stop_events USING (lga_name)
GROUP BY feature_id, lga_name
