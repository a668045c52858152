"""Queries that build the full warehouse or individual tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans import build
from kerbside.queries.context import (
    SETTINGS,
    materialise_model,
    create_build,
    open_tables,
)
from kerbside.settings import Mode
from kerbside.sources.boundaries import describe_areas
from kerbside.sources.warehouse import Warehouse


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and validate all 23 tables in demo mode, and report their sizes."""
    settings = replace(SETTINGS, mode=Mode.DEMO)
    return build.build_warehouse(
        open_tables(spark, data_dir), Warehouse.scratch(spark), settings
    )


def refresh_realtime_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the realtime tables and return the mart.

    Only updates fetched since yesterday (local time) are included.
    """
    return build.refresh_live(
        open_tables(spark, data_dir), Warehouse.scratch(spark), SETTINGS
    )


def stg_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with typed columns."""
    return materialise_model(spark, data_dir, "stg_routes")


def stg_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stops with typed coordinates."""
    return materialise_model(spark, data_dir, "stg_stops")


def stg_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that have a trip ID."""
    return materialise_model(spark, data_dir, "stg_trips")


def stg_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed stop times that have both a trip ID and a stop ID."""
    return materialise_model(spark, data_dir, "stg_stop_times")


def stg_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed services with their weekday and weekend day counts."""
    return materialise_model(spark, data_dir, "stg_calendar")


def stg_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shape points with typed columns."""
    return materialise_model(spark, data_dir, "stg_shapes")


def rt_typed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all typed realtime rows, quarantining those with an unparseable service date."""
    return create_build(spark, data_dir).screened("rt_typed_updates")


def rt_latest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update per service date, trip, sequence and stop over the full history."""
    return materialise_model(spark, data_dir, "rt_latest_update")


def stg_rt_demo_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest updates among those ingested on the demo day."""
    return materialise_model(spark, data_dir, "stg_rt_demo_day", Mode.DEMO)


def stg_rt_live_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest updates among those fetched since yesterday (local time)."""
    return materialise_model(spark, data_dir, "stg_rt_live_window", Mode.LIVE)


def dim_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with their transport type name."""
    return materialise_model(spark, data_dir, "dim_routes")


def dim_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services with parsed dates and a weekday or weekend pattern."""
    return materialise_model(spark, data_dir, "dim_services")


def dim_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stated length of each shape."""
    return materialise_model(spark, data_dir, "dim_shapes")


def dim_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named council areas with ring and point counts. The table stores the full geometry."""
    areas = describe_areas(materialise_model(spark, data_dir, "dim_areas"))
    return areas.select("feature_id", "lga_name", "ring_count", "point_count")


def dim_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stops spatially joined to the council areas that contain them."""
    return materialise_model(spark, data_dir, "dim_stops")


def dim_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with their route details and service pattern."""
    return materialise_model(spark, data_dir, "dim_trips")


def fact_stop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled stop events with trip, stop, area, times in seconds and time of day."""
    return materialise_model(spark, data_dir, "fact_stop_events")


def fact_route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments between consecutive scheduled stops with distance, travel time and speed."""
    return materialise_model(spark, data_dir, "fact_route_segments")


def fact_rt_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest updates joined to the timetable, with their delay in minutes."""
    return materialise_model(spark, data_dir, "fact_rt_updates")


def trip_stop_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one delay per trip run and stop position, with the previous reported stop's delay."""
    return create_build(spark, data_dir)["trip_stop_delays"]


def mart_stop_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled visits per stop and transport type."""
    return materialise_model(spark, data_dir, "mart_stop_map")


def mart_route_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled trips per route name and transport type."""
    return materialise_model(spark, data_dir, "mart_route_trip_counts")


def mart_route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum shape length per route."""
    return materialise_model(spark, data_dir, "mart_route_lengths")


def mart_area_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stops, routes and scheduled visits per council area."""
    return materialise_model(spark, data_dir, "mart_area_service")


def mart_corridor_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scheduled speed and trip counts on the town-centre corridors by time of day."""
    return materialise_model(spark, data_dir, "mart_corridor_speed")


def mart_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay and mean added delay per route and stop position."""
    return materialise_model(spark, data_dir, "mart_delay_propagation")


def mart_network_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row snapshot of the network KPIs."""
    return materialise_model(spark, data_dir, "mart_network_kpi")
