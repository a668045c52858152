"""Warehouse model definitions: inputs, storage layouts and data quality checks."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from kerbside.operators import checks, dimensions, facts, marts, staging, updates, views
from kerbside.settings import Mode, Settings
from kerbside.sources.boundaries import named_polygons
from kerbside.sources.versions import UNORDERED, Layout
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.consumer import CONSUMER

Check = Callable[[DataFrame], DataFrame]

# The name of the realtime staging table in each mode.
REALTIME_STAGING = {
    Mode.DEMO: "stg_rt_demo_day",
    Mode.LIVE: "stg_rt_live_window",
    Mode.HISTORY: "rt_latest_update",
}


@dataclass(frozen=True)
class Model:
    """Definition of a table or intermediate result.

    Attributes:
        transform: Builds the model from the DataFrames named in ``inputs``, in that order.
        inputs: Names of upstream models or raw tables.
        rejects: Takes the same DataFrames as ``transform`` and returns the rows to quarantine.
        column_checks: Takes the model's DataFrame and returns column-level check results.
        table_checks: Like ``column_checks``, for rules that span multiple columns or tables.
        published: Whether a full build writes the model.
        pinned: Whether to materialise the model in a scratch table when it isn't a build target.
            Set for models joined to a fact table, so Spark has size statistics when choosing
            between a broadcast join and a shuffle join.
        rereads: Takes an input and returns the subset that the model scans more than once.
            That subset is materialised unless the input already is.
        ranged_by: Range partitioning columns, passed to ``transform`` when the table is written.
            Partitioning inside the transform is cheaper than shuffling its final output.
        parameters: The settings that directly affect the model's output.
    """

    name: str
    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    layout: Layout = UNORDERED
    rejects: Callable[..., DataFrame] | None = None
    column_checks: Check | None = None
    table_checks: Check | None = None
    published: bool = True
    pinned: bool = False
    rereads: Callable[[DataFrame], DataFrame] | None = None
    ranged_by: tuple[str, ...] = ()
    parameters: dict[str, object] = field(default_factory=dict)

    @property
    def checks(self) -> list[Check]:
        return [check for check in (self.column_checks, self.table_checks) if check]


def everything(rows: DataFrame) -> DataFrame:
    """Return the DataFrame unchanged (identity transform)."""
    return rows


def _clustered_layout(*columns: str) -> Layout:
    return Layout(cluster_by=columns)


def _primary_key_check(column: str) -> Check:
    return partial(checks.filled_and_unique, column=column)


def _staging_models(realtime: Warehouse, settings: Settings) -> list[Model]:
    start_dates = {Mode.DEMO: settings.demo_day, Mode.LIVE: settings.local_yesterday}
    if settings.mode == Mode.LIVE and realtime.writers("rt_trip_updates") == {CONSUMER}:
        settings = replace(settings, ingested_on_fetch=True)
    return [
        Model(
            "stg_routes",
            staging.stg_routes,
            ("gtfs_routes",),
            rejects=staging.ROUTE_CAST_SPEC.rejected,
        ),
        Model(
            "stg_stops",
            staging.stg_stops,
            ("gtfs_stops",),
            rejects=staging.STOP_CAST_SPEC.rejected,
        ),
        Model(
            "stg_trips",
            staging.stg_trips,
            ("gtfs_trips",),
            _clustered_layout("route_id"),
        ),
        Model(
            "stg_stop_times",
            staging.stg_stop_times,
            ("gtfs_stop_times",),
            _clustered_layout("stop_id", "trip_id"),
            rejects=staging.STOP_TIME_CAST_SPEC.rejected,
        ),
        Model(
            "stg_calendar",
            staging.stg_calendar,
            ("gtfs_calendar",),
            rejects=staging.CALENDAR_CAST_SPEC.rejected,
        ),
        Model(
            "stg_shapes",
            staging.stg_shapes,
            ("gtfs_shapes",),
            _clustered_layout("shape_id"),
            rejects=staging.SHAPE_CAST_SPEC.rejected,
        ),
        Model("stg_areas", named_polygons, ("area_features",), published=False),
        Model(
            "rt_typed_updates",
            updates.typed_updates,
            ("rt_trip_updates",),
            rejects=updates.UPDATE_CAST_SPEC.rejected,
            published=False,
        ),
        Model(
            REALTIME_STAGING[settings.mode],
            partial(updates.staged_updates, settings=settings),
            ("rt_trip_updates",),
            Layout(partition_by=("ingested_date",)),
            rejects=partial(updates.rejected_updates, settings=settings),
            table_checks=partial(
                checks.realtime_checks, read=realtime.read, settings=settings
            ),
            parameters={
                "mode": settings.mode,
                "first_day": start_dates.get(settings.mode),
            },
        ),
    ]


def _dimension_models() -> list[Model]:
    return [
        Model(
            "dim_routes",
            dimensions.dim_routes,
            ("stg_routes",),
            _clustered_layout("route_type"),
            column_checks=_primary_key_check("route_id"),
        ),
        Model(
            "dim_services",
            dimensions.dim_services,
            ("stg_calendar",),
            rejects=dimensions.services_with_impossible_dates,
        ),
        Model(
            "dim_shapes",
            dimensions.dim_shapes,
            ("stg_shapes",),
            _clustered_layout("shape_id"),
            column_checks=_primary_key_check("shape_id"),
        ),
        Model("dim_areas", dimensions.dim_areas, ("stg_areas",)),
        Model(
            "dim_stops",
            dimensions.dim_stops,
            ("stg_stops", "dim_areas"),
            _clustered_layout("lga_name"),
            rejects=lambda _stops_df, areas_df: dimensions.find_invalid_areas(areas_df),
            column_checks=_primary_key_check("stop_id"),
            pinned=True,
        ),
        Model(
            "dim_trips",
            dimensions.dim_trips,
            ("stg_trips", "dim_routes", "dim_services"),
            _clustered_layout("route_id", "service_id"),
            column_checks=_primary_key_check("trip_id"),
            pinned=True,
        ),
    ]


def _fact_models(settings: Settings) -> list[Model]:
    return [
        Model(
            "fact_stop_events",
            facts.fact_stop_events,
            ("stg_stop_times", "dim_trips", "dim_stops"),
            Layout(cluster_by=("route_id", "stop_id"), gather=False),
            ranged_by=("route_id", "stop_id"),
            column_checks=partial(checks.not_null, columns=facts.STOP_EVENT_KEY),
            table_checks=partial(
                checks.unique_key, columns=("trip_id", "stop_sequence")
            ),
        ),
        Model(
            "fact_route_segments",
            facts.fact_route_segments,
            ("fact_stop_events",),
            Layout(cluster_by=("route_id", "from_stop_id"), gather=False),
            ranged_by=("route_id",),
            rereads=everything,
        ),
        Model(
            "fact_rt_updates",
            partial(facts.fact_rt_updates, zone=settings.zone),
            (REALTIME_STAGING[settings.mode], "fact_stop_events"),
            Layout(partition_by=("ingested_date",), cluster_by=("route_id", "stop_id")),
            parameters={"zone": settings.zone},
        ),
        Model(
            "run_arrivals", facts.run_arrivals, ("fact_rt_updates",), published=False
        ),
        Model(
            "trip_stop_delays",
            facts.trip_stop_delays,
            ("fact_rt_updates",),
            published=False,
            rereads=facts.measured_arrivals,
        ),
    ]


def _mart_models(settings: Settings) -> list[Model]:
    corridor_params = {
        "corridors": settings.corridors,
        "speed_cap_kmh": settings.speed_cap_kmh,
    }
    return [
        Model("mart_stop_map", marts.mart_stop_map, ("fact_stop_events",)),
        Model(
            "mart_route_trip_counts",
            marts.mart_route_trip_counts,
            ("stg_trips", "dim_routes"),
        ),
        Model(
            "mart_route_lengths",
            marts.mart_route_lengths,
            ("stg_trips", "dim_shapes", "dim_routes"),
        ),
        Model(
            "mart_area_service",
            marts.mart_area_service,
            ("fact_stop_events", "dim_areas"),
            column_checks=_primary_key_check("lga_name"),
        ),
        Model(
            "mart_corridor_speed",
            partial(marts.mart_corridor_speed, **corridor_params),
            ("fact_route_segments",),
            parameters=corridor_params,
        ),
        Model(
            "mart_delay_propagation",
            marts.mart_delay_propagation,
            ("trip_stop_delays",),
        ),
        Model(
            "mart_network_kpi",
            marts.mart_network_kpi,
            (
                "dim_routes",
                "mart_stop_map",
                "mart_route_trip_counts",
                "fact_stop_events",
            ),
        ),
        Model(
            "stop_explorer",
            views.stop_explorer,
            ("mart_stop_map", "dim_stops"),
            published=False,
        ),
    ]


def declare_models(realtime: Warehouse, settings: Settings) -> dict[str, Model]:
    """Return all models keyed by name, configured with the realtime source and run settings."""
    models = (
        *_staging_models(realtime, settings),
        *_dimension_models(),
        *_fact_models(settings),
        *_mart_models(settings),
    )
    return {model.name: model for model in models}
