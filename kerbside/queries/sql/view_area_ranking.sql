-- The top fifteen areas by each metric.
SELECT metric,
       row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, lga_name) AS area_rank,
       lga_name, metric_value
FROM mart_area_service
UNPIVOT (metric_value FOR metric IN (scheduled_stop_visits, stop_count, route_count))
QUALIFY area_rank <= 15
