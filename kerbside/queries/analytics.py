"""Analytics queries for the timetable, the network and service performance."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import (
    fleet,
    forecast,
    geography,
    network,
    profiles,
    punctuality,
    sketches,
    snapping,
    supply,
    transfers,
)
from kerbside.operators.facts import SCHEDULE_COLUMNS
from kerbside.queries.context import SETTINGS, models, create_build, raw
from kerbside.sources.storage import pin

_MORNING_START_SECONDS = 8 * 3600


def service_day_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled trips and stop visits per route and date."""
    inputs = models(spark, data_dir, "dim_services", "stg_trips", "stg_stop_times")
    return supply.service_day_supply(*inputs)


def stop_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled headways and wait times per route, direction, service and stop."""
    return supply.stop_headways(*models(spark, data_dir, "stg_stop_times", "stg_trips"))


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily vehicle hours and peak concurrent vehicles, per route and overall."""
    inputs = models(spark, data_dir, "dim_services", "stg_trips", "stg_stop_times")
    return fleet.peak_vehicles(*inputs)


def route_stop_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each route's distinct stopping patterns by trip count."""
    return fleet.route_stop_patterns(
        *models(spark, data_dir, "stg_stop_times", "stg_trips")
    )


def snap_stops_to_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's distance along, and offset from, the shapes of its trips."""
    inputs = models(
        spark, data_dir, "stg_stop_times", "stg_trips", "stg_stops", "stg_shapes"
    )
    return snapping.snap_stops_to_shapes(*inputs)


def area_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scheduled flows within and between council areas by time of day."""
    return supply.area_flows(*models(spark, data_dir, "fact_route_segments"))


def realtime_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of each route's daily runs reported in the realtime feed."""
    inputs = models(spark, data_dir, "dim_services", "stg_trips", "rt_typed_updates")
    return supply.realtime_coverage(*inputs)


def nearby_stop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of stops within 400 metres, as candidates for transfers."""
    return geography.nearby_stop_pairs(*models(spark, data_dir, "stg_stops"))


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily on-time performance per route."""
    return punctuality.on_time_performance(*models(spark, data_dir, "run_arrivals"))


def area_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay accumulation by council area and hour."""
    return punctuality.area_delay_by_hour(
        *models(spark, data_dir, "trip_stop_delays", "dim_stops")
    )


def link_reported_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and scheduled speeds between consecutive stops."""
    build = create_build(spark, data_dir)
    build.share("fact_stop_events")
    build.derive("rt_latest_update", times_only=True)
    inputs = build.frames("fact_route_segments", "run_arrivals")
    # Materialise the small result so the history is sorted in small input splits, regardless of
    # downstream operations.
    return pin(punctuality.link_reported_speed(*inputs))


def prediction_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's arrival prediction error per route and forecast horizon."""
    return punctuality.prediction_error_by_horizon(
        *models(spark, data_dir, "rt_typed_updates")
    )


def vehicle_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often consecutive vehicles arrive with a much shorter headway than scheduled."""
    return punctuality.vehicle_bunching(*models(spark, data_dir, "run_arrivals"))


def transfer_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often delays cause missed connections between routes at each stop."""
    build = create_build(spark, data_dir)
    build.share("fact_stop_events", *SCHEDULE_COLUMNS, "route_id", "service_id")
    inputs = build.frames("run_arrivals", "fact_stop_events", "dim_services")
    return transfers.transfer_reliability(*inputs)


def network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the network formed by scheduled trips."""
    stop_visits_df = supply.known_calls(
        *models(spark, data_dir, "stg_stop_times", "stg_trips")
    )
    return network.network_components(stop_visits_df)


def rides_from_rail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of rides from the rail network to each stop."""
    inputs = models(spark, data_dir, "stg_stop_times", "stg_trips", "dim_routes")
    return network.rides_from_rail(*inputs)


def earliest_arrival_from_rail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival at each stop, leaving any rail stop at 08:00 on the demo day."""
    stop_times_df, trips_df, routes_df, services_df = models(
        spark, data_dir, "stg_stop_times", "stg_trips", "dim_routes", "dim_services"
    )
    active_trips_df = supply.trips_running_on(trips_df, services_df, SETTINGS.demo_day)
    return network.earliest_arrival_from_rail(
        stop_times_df, active_trips_df, routes_df, _MORNING_START_SECONDS
    )


def stop_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stops by network centrality, based on scheduled vehicle flows."""
    return network.stop_importance(*models(spark, data_dir, "fact_route_segments"))


def approx_area_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stop, route and trip counts per area and for the whole network."""
    return sketches.approx_area_service(*models(spark, data_dir, "fact_stop_events"))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delay percentiles per route."""
    return sketches.approx_delay_percentiles(
        *models(spark, data_dir, "fact_rt_updates")
    )


def approx_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of vehicles, trips and stops."""
    return sketches.approx_daily_activity(raw(spark, data_dir, "rt_trip_updates"))


def predict_final_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the final delay of each run from the demo day onwards, training on earlier days."""
    runs_df = forecast.summarise_runs(
        *models(spark, data_dir, "run_arrivals", "fact_stop_events")
    )
    return forecast.predict_final_delay(runs_df, SETTINGS.demo_day)


def cluster_stop_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stops into six clusters by their distribution of departures over the day."""
    stop_visits_df = supply.known_calls(
        *models(spark, data_dir, "stg_stop_times", "stg_trips")
    )
    return profiles.cluster_stops(profiles.build_stop_profiles(stop_visits_df))
