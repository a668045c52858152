"""Dashboard queries over the marts.

A view's optional arguments filter it to one selection. When they are omitted, it returns results
for every selection, so a dashboard can cache the output and serve each interaction from it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    lower,
    struct,
    when,
)

from kerbside.functions.clock import DAY_PARTS
from kerbside.functions.instants import to_local_timestamp
from kerbside.functions.transport import TRANSPORT_NAMES, transport_name
from kerbside.operators.frames import union_all
from kerbside.operators.ordered import group_by_chunk_expr, top_n_per_group

AREA_METRICS = ("scheduled_stop_visits", "stop_count", "route_count")

_ROUTE_STOP_ORDER = ("stop_sequence", "stop_name")


def _transport_label() -> Column:
    return transport_name(col("route_type"), "Unknown")


def _apply_filters(df: DataFrame, **choices: object) -> DataFrame:
    for column, value in choices.items():
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def stop_explorer(stop_map: DataFrame, stops: DataFrame) -> DataFrame:
    """Return stops that have coordinates, with their visits, council area and transport label."""
    return (
        stop_map.filter("stop_lat IS NOT NULL AND stop_lon IS NOT NULL")
        .join(stops.select("stop_id", "lga_name"), "stop_id")
        .select(
            "stop_id",
            "stop_name",
            "stop_lat",
            "stop_lon",
            "total_departures",
            coalesce("route_type", lit(-1)).alias("route_type"),
            "lga_name",
            _transport_label().alias("transport_type"),
        )
    )


def filter_stops(
    explorer: DataFrame, route_type: int | None = None, area: str | None = None
) -> DataFrame:
    """Filter the explorer's stops by transport type and area."""
    return _apply_filters(explorer, route_type=route_type, lga_name=area)


def _expand_area_selections(explorer: DataFrame) -> DataFrame:
    """Emit each stop once for its own area and once for a null area, meaning all areas."""
    selectable_stops = explorer.filter(col("route_type").isin(*TRANSPORT_NAMES))
    return selectable_stops.withColumn("area", explode(array("lga_name", lit(None))))


def selection_extents(explorer: DataFrame) -> DataFrame:
    """Return the stop count and map extent for each transport type and area selection."""
    return (
        _expand_area_selections(explorer)
        .groupBy("route_type", "area")
        .agg(
            count("*").alias("stops_shown"),
            F.min("stop_lat").alias("min_lat"),
            F.max("stop_lat").alias("max_lat"),
            F.min("stop_lon").alias("min_lon"),
            F.max("stop_lon").alias("max_lon"),
        )
    )


def top_stops(stops: DataFrame, n: int = 10, per: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` explorer stops by departures, overall or grouped by ``per``."""
    order = [desc("total_departures"), asc_nulls_last("stop_name"), "stop_id"]
    return top_n_per_group(stops, per, order, n, "stop_rank").select(
        *per, "stop_rank", "stop_id", "stop_name", "total_departures", "transport_type"
    )


def top_stops_per_selection(explorer: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` stops by departures for each transport type and area selection."""
    return top_stops(_expand_area_selections(explorer), n, per=("route_type", "area"))


def area_ranking(
    area_service: DataFrame, metrics: Sequence[str] = AREA_METRICS, n: int = 15
) -> DataFrame:
    """Return the top ``n`` council areas for each of the given metrics."""
    values = area_service.unpivot("lga_name", list(metrics), "metric", "metric_value")
    ranked = top_n_per_group(
        values, ["metric"], [desc("metric_value"), "lga_name"], n, "area_rank"
    )
    return ranked.select("metric", "area_rank", "lga_name", "metric_value")


def _distinct_choices(df: DataFrame, list_name: str, choice: Column) -> DataFrame:
    values = df.select(lit(list_name).alias("list_name"), choice.alias("choice"))
    return values.filter("choice IS NOT NULL").distinct()


def choice_lists(
    explorer: DataFrame,
    delay_mart: DataFrame,
    corridor_speed: DataFrame,
    route_lengths: DataFrame,
) -> DataFrame:
    """Return sorted, numbered filter options for areas, routes, corridors and transport types."""
    choices = union_all(
        [
            _distinct_choices(explorer, "area", col("lga_name")),
            _distinct_choices(delay_mart, "route", col("route_short_name")),
            _distinct_choices(corridor_speed, "corridor", col("corridor_name")),
            _distinct_choices(route_lengths, "transport", _transport_label()),
        ]
    )
    numbered = group_by_chunk_expr(choices, ["list_name"], ["choice"]).with_position(
        "choice_no"
    )
    return numbered.select("list_name", "choice_no", "choice")


def search_routes(
    route_lengths: DataFrame, transport: str | None = None, text: str = ""
) -> DataFrame:
    """Filter routes by transport type and a case-insensitive substring of their number or name."""
    labelled = route_lengths.withColumn("transport", _transport_label())
    routes = _apply_filters(labelled, transport=transport)
    if not text.strip():
        return routes
    query = lower(lit(text.strip()))
    return routes.filter(
        lower("route_short_name").contains(query)
        | lower("route_long_name").contains(query)
    )


def route_table(routes: DataFrame) -> DataFrame:
    """Number the routes in a search result by descending average length."""
    names = ("route_id", "route_short_name", "route_long_name")
    order = [desc("avg_length_km"), *names, "route_type"]
    return (
        group_by_chunk_expr(routes, [], order)
        .with_position("list_no")
        .select(
            "list_no",
            *names,
            "transport",
            "avg_length_km",
            "min_length_km",
            "max_length_km",
            "shape_count",
        )
    )


def longest_routes(routes: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` longest routes in a search result, overall and per transport type."""
    selections = routes.withColumn("selection", explode(array(lit("All"), "transport")))
    order = [desc("avg_length_km"), "route_id", "route_short_name", "route_type"]
    return top_n_per_group(selections, ["selection"], order, n, "length_rank").select(
        "selection",
        "length_rank",
        "route_id",
        concat("route_short_name", lit(" / "), "transport").alias("route_label"),
        "avg_length_km",
    )


def filter_corridors(corridor_speed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter the speed mart to the selected corridors."""
    return corridor_speed.filter(col("corridor_name").isin(*names))


def slowest_corridor(corridor_speed: DataFrame) -> DataFrame:
    """Return the corridor count and the slowest corridor and time bucket, or no row if empty."""
    slowest = F.min(struct("corridor_avg_speed_kmh", "corridor_name", "time_bucket"))
    summary = corridor_speed.agg(
        count_distinct("corridor_name").alias("corridors_displayed"),
        slowest.alias("slowest"),
    )
    return summary.filter("corridors_displayed > 0").select(
        "corridors_displayed",
        "slowest.corridor_name",
        "slowest.time_bucket",
        "slowest.corridor_avg_speed_kmh",
    )


def corridor_heatmap(corridor_speed: DataFrame) -> DataFrame:
    """Pivot to one row per corridor, with speed and trip count columns for each time bucket."""

    def get_bucket_value(column: str, label: str) -> Column:
        return F.max(when(col("time_bucket") == label, col(column)))

    speeds = [
        get_bucket_value("corridor_avg_speed_kmh", p.label).alias(f"{p.key}_kmh")
        for p in DAY_PARTS
    ]
    trips = [
        coalesce(get_bucket_value("unique_trips", p.label), lit(0)).alias(
            f"{p.key}_trips"
        )
        for p in DAY_PARTS
    ]
    return corridor_speed.groupBy("corridor_name").agg(*speeds, *trips)


def corridor_trips(corridor_speed: DataFrame) -> DataFrame:
    """Return bar chart trip counts per corridor and time bucket. A trip may span several rows."""
    labels = lit([part.label for part in DAY_PARTS])
    return corridor_speed.select(
        "corridor_name",
        array_position(labels, col("time_bucket")).alias("bucket_no"),
        "time_bucket",
        "unique_trips",
    )


def delay_as_of(delay_mart: DataFrame, zone: str) -> DataFrame:
    """Return one row with the timestamp of the latest update in the delay mart."""
    latest = F.max("data_as_of")
    return delay_mart.agg(
        latest.alias("data_as_of"), to_local_timestamp(latest, zone).alias("local_time")
    )


def _filter_named_routes(delay_mart: DataFrame, route: str | None) -> DataFrame:
    return _apply_filters(
        delay_mart.filter("route_short_name IS NOT NULL"), route_short_name=route
    )


def delay_profile(delay_mart: DataFrame, route: str | None = None) -> DataFrame:
    """Return a route's delay at each stop, flagging stops where it increases."""
    stops = group_by_chunk_expr(
        _filter_named_routes(delay_mart, route), ["route_short_name"], _ROUTE_STOP_ORDER
    )
    return stops.with_position("profile_no").select(
        "route_short_name",
        "profile_no",
        *_ROUTE_STOP_ORDER,
        concat("stop_sequence", lit(". "), "stop_name").alias("stop_label"),
        "total_trips_analyzed",
        "avg_delay_mins",
        "delay_added_mins",
        (col("delay_added_mins") > 0).alias("worse"),
    )


def delay_kpis(delay_mart: DataFrame, route: str | None = None) -> DataFrame:
    """Return a route's maximum trips per stop and its worst stops by average and added delay."""

    def get_stop_with_max(column: str) -> Column:
        return F.min(struct(-col(column), *_ROUTE_STOP_ORDER)).stop_name

    return (
        _filter_named_routes(delay_mart, route)
        .groupBy("route_short_name")
        .agg(
            F.max("total_trips_analyzed").alias("max_trips"),
            get_stop_with_max("avg_delay_mins").alias("highest_delay_stop"),
            F.max("avg_delay_mins").alias("highest_delay_mins"),
            get_stop_with_max("delay_added_mins").alias("largest_change_stop"),
            F.max("delay_added_mins").alias("largest_change_mins"),
        )
    )


def top_delay_increases(
    delay_mart: DataFrame, route: str | None = None, n: int = 10
) -> DataFrame:
    """Return the ``n`` stops on a route with the largest delay increases."""
    increases = _filter_named_routes(delay_mart, route).filter("delay_added_mins > 0")
    order = [desc("delay_added_mins"), *_ROUTE_STOP_ORDER]
    return top_n_per_group(
        increases, ["route_short_name"], order, n, "change_rank"
    ).select(
        "route_short_name",
        "change_rank",
        *_ROUTE_STOP_ORDER,
        "delay_added_mins",
        "avg_delay_mins",
    )
