"""Dashboard views and CSV export."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.transport import BUS, TRANSPORT_NAMES
from kerbside.operators import views
from kerbside.plans import export
from kerbside.queries.context import SETTINGS, models, create_build
from kerbside.sources.storage import create_scratch_folder


def view_stop_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mappable stops with their visit count, council area and transport label."""
    return views.stop_explorer(*models(spark, data_dir, "mart_stop_map", "dim_stops"))


def view_stops_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop count and map extent for each transport type and area filter."""
    return views.selection_extents(*models(spark, data_dir, "stop_explorer"))


def view_top_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most visited stops for each transport type and area."""
    return views.top_stops_per_selection(*models(spark, data_dir, "stop_explorer"))


def export_busiest_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten busiest bus stops as a CSV file, and return its records."""
    [explorer_df] = models(spark, data_dir, "stop_explorer")
    path = export.write_busiest_stops(explorer_df, create_scratch_folder(spark), BUS)
    return export.read_busiest_stops(spark, path)


def view_choice_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted filter options for areas, routes, corridors and transport types."""
    mart_names = ("mart_delay_propagation", "mart_corridor_speed", "mart_route_lengths")
    build = create_build(spark, data_dir)
    build.share("fact_stop_events")
    return views.choice_lists(*build.frames("stop_explorer", *mart_names))


def view_area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen council areas by each of visit, stop and route count."""
    return views.area_ranking(*models(spark, data_dir, "mart_area_service"))


def view_route_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bus routes with "St." in their number or name, longest first."""
    [route_lengths_df] = models(spark, data_dir, "mart_route_lengths")
    return views.route_table(
        views.search_routes(route_lengths_df, TRANSPORT_NAMES[BUS], " ST. ")
    )


def view_longest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen longest routes overall and per transport type."""
    return views.longest_routes(
        views.search_routes(*models(spark, data_dir, "mart_route_lengths"))
    )


def view_corridor_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data of speeds and trip counts by corridor and time of day."""
    return views.corridor_heatmap(*models(spark, data_dir, "mart_corridor_speed"))


def view_corridor_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts per corridor and time of day, with a time-of-day sort key for charts."""
    return views.corridor_trips(*models(spark, data_dir, "mart_corridor_speed"))


def view_slowest_corridor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corridor and time of day with the lowest scheduled speed."""
    [speeds_df] = models(spark, data_dir, "mart_corridor_speed")
    corridor_names = [corridor.name for corridor in SETTINGS.corridors]
    return views.slowest_corridor(views.filter_corridors(speeds_df, corridor_names))


def view_delay_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the latest update included in the delay metrics."""
    return views.delay_as_of(
        *models(spark, data_dir, "mart_delay_propagation"), SETTINGS.zone
    )


def view_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay at each stop along each route."""
    return views.delay_profile(*models(spark, data_dir, "mart_delay_propagation"))


def view_delay_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay KPIs per route."""
    return views.delay_kpis(*models(spark, data_dir, "mart_delay_propagation"))


def view_top_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stops with the largest delay increase on each route."""
    return views.top_delay_increases(*models(spark, data_dir, "mart_delay_propagation"))
