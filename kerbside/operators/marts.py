"""Marts: the summary tables behind the dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from kerbside.functions.numbers import (
    FIXED_POINT_LIMIT,
    FIXED_POINT_SCALE,
    to_fixed_point,
    round_ratio,
    divide_half_up,
)
from kerbside.operators.facts import added_delay
from kerbside.operators.frames import union_all
from kerbside.settings import Corridor

ROUTE_POSITION = ("route_short_name", "stop_sequence", "stop_name")

_ROUTE_LABEL = ("route_short_name", "route_long_name", "route_type")
# Doubles divided by this can be summed without overflow.
_HEADROOM = 2.0**64


def mart_stop_map(events: DataFrame) -> DataFrame:
    """Count scheduled visits per stop and route type over the whole timetable."""
    return events.groupBy(
        "stop_id", "stop_name", "stop_lat", "stop_lon", "route_type"
    ).agg(count("*").alias("total_departures"))


def mart_route_trip_counts(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Count distinct scheduled trips per route name and route type."""
    named_routes = routes.filter("route_short_name IS NOT NULL").select(
        "route_id", *_ROUTE_LABEL
    )
    return (
        trips.join(named_routes.distinct(), "route_id")
        .groupBy(*_ROUTE_LABEL)
        .agg(count_distinct("trip_id").alias("total_trips"))
    )


def mart_route_lengths(
    trips: DataFrame, shapes: DataFrame, routes: DataFrame
) -> DataFrame:
    """Compute the mean, min and max shape length per route, unweighted by trip count.

    Duplicate route rows count their shapes once each. Values are rounded exactly in fixed point,
    unless they are too large for a double to have a fractional part.
    """
    length = col("max_shape_dist_traveled")
    route_stats = (
        trips.select("route_id", "shape_id")
        .distinct()
        .join(shapes.filter("max_shape_dist_traveled > 0"), "shape_id")
        .groupBy("route_id")
        .agg(
            F.sum(to_fixed_point(when(length < FIXED_POINT_LIMIT, length))).alias(
                "total"
            ),
            F.sum(length / _HEADROOM).alias("scaled_total"),
            F.min(length).alias("shortest"),
            F.max(length).alias("longest"),
            count("*").alias("shapes"),
        )
    )

    def round_length(km: Column) -> Column:
        exact = round_ratio(
            to_fixed_point(when(km < FIXED_POINT_LIMIT, km)), lit(FIXED_POINT_SCALE)
        )
        return coalesce(exact, km)

    exact_mean = round_ratio(
        divide_half_up(F.sum("total"), F.sum("shapes")), lit(FIXED_POINT_SCALE)
    )
    fallback_mean = F.sum("scaled_total") / F.sum("shapes") * _HEADROOM
    mean = when(F.max("longest") < FIXED_POINT_LIMIT, exact_mean).otherwise(
        fallback_mean
    )
    return (
        routes.join(route_stats, "route_id")
        .groupBy("route_id", *_ROUTE_LABEL)
        .agg(
            mean.alias("avg_length_km"),
            round_length(F.min("shortest")).alias("min_length_km"),
            round_length(F.max("longest")).alias("max_length_km"),
            F.sum("shapes").alias("shape_count"),
        )
    )


def mart_area_service(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Count stops, routes and scheduled visits for each council area with service."""
    # Pre-aggregate visits so that the two distinct counts have far fewer rows to expand.
    visits = events.groupBy("lga_name", "stop_id", "route_id").count()
    area_counts = visits.groupBy("lga_name").agg(
        count_distinct("stop_id").alias("stop_count"),
        count_distinct("route_id").alias("route_count"),
        F.sum("count").alias("scheduled_stop_visits"),
    )
    return area_counts.join(areas.select("lga_name"), "lga_name")


def match_corridor_name(corridors: Sequence[Corridor]) -> Column:
    """Return the name of the first corridor whose keyword is in either stop name of a segment."""
    from_name = col("from_stop_name")
    to_name = col("to_stop_name")
    matches = [
        when(from_name.contains(c.word) | to_name.contains(c.word), c.name)
        for c in corridors
    ]
    return coalesce(*matches, lit(None).cast("string"))


def mart_corridor_speed(
    segments: DataFrame, corridors: Sequence[Corridor], speed_cap_kmh: float
) -> DataFrame:
    """Aggregate trips and scheduled speed (total distance / time) per corridor and time bucket."""
    total_distance = F.sum(to_fixed_point(col("segment_distance_km")))
    total_seconds = F.sum(col("scheduled_travel_time_seconds").cast("decimal(20,0)"))
    return (
        segments.filter(col("scheduled_speed_kmh") <= speed_cap_kmh)
        .withColumn("corridor_name", match_corridor_name(corridors))
        .filter("corridor_name IS NOT NULL")
        .groupBy("corridor_name", col("departure_time_bucket").alias("time_bucket"))
        .agg(
            count_distinct("trip_id").alias("unique_trips"),
            count("*").alias("analyzed_segments"),
            round_ratio(total_distance, lit(FIXED_POINT_SCALE)).alias("total_km"),
            round_ratio(total_seconds, lit(60)).alias("total_minutes"),
            round_ratio(total_distance * 3600, total_seconds * FIXED_POINT_SCALE).alias(
                "corridor_avg_speed_kmh"
            ),
        )
    )


def aggregate_delay_totals(delays: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute partial aggregates for the delay mart that can be merged across service days.

    A run has one row per stop sequence, so the row count equals the distinct run count.
    """
    return delays.groupBy(*extra_keys, *ROUTE_POSITION).agg(
        count("*").alias("runs"),
        F.sum(col("delay_minutes").cast("decimal(20,0)")).alias("delay"),
        F.sum(added_delay().cast("decimal(20,0)")).alias("added"),
        F.max("trip_update_timestamp").alias("data_as_of"),
    )


def compute_delay_means(totals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_delay_totals`` output from any finer grain into the delay mart."""
    run_count = F.sum("runs")
    return totals.groupBy(*ROUTE_POSITION).agg(
        run_count.alias("total_trips_analyzed"),
        round_ratio(F.sum("delay"), run_count).alias("avg_delay_mins"),
        round_ratio(F.sum("added"), run_count).alias("delay_added_mins"),
        F.max("data_as_of").alias("data_as_of"),
    )


def mart_delay_propagation(delays: DataFrame) -> DataFrame:
    """Compute mean delay and mean delay added since the previous stop, per route stop position."""
    return compute_delay_means(aggregate_delay_totals(delays))


def _argmax(score: str, *tie_breakers: str) -> Column:
    """Aggregate to the highest-scoring row's ``tie_breakers``, taking the smallest on a tie."""
    return F.min(struct(-col(score), *tie_breakers))


def _stop_metrics(stop_map: DataFrame) -> DataFrame:
    stops = stop_map.groupBy("stop_id", "stop_name").agg(
        F.sum("total_departures").alias("visits"),
        (count("stop_lat") > 0).alias("located"),
    )
    return stops.agg(
        count_distinct(when(col("located"), col("stop_id"))).alias("total_stops"),
        coalesce(F.sum("visits"), lit(0)).alias("total_departures"),
        _argmax("visits", "stop_id", "stop_name").stop_name.alias("top_stop"),
    )


def _busiest_route(trip_counts: DataFrame) -> DataFrame:
    routes = trip_counts.groupBy("route_short_name").agg(
        F.sum("total_trips").alias("trips")
    )
    return routes.agg(
        _argmax("trips", "route_short_name").route_short_name.alias("busiest_route"),
        F.max("trips").alias("busiest_route_trips"),
    )


def _peak_hour(events: DataFrame) -> DataFrame:
    first_event = F.min(
        struct("stop_sequence", "scheduled_departure_seconds", "departure_hour")
    )
    trips = events.groupBy("trip_id").agg(
        first_event.departure_hour.alias("start_hour"),
        F.min("departure_hour").alias("least_hour"),
    )
    # If no trip has a known start hour, all hours tie at zero starts and the earliest is chosen.
    starts_by_hour = (
        trips.filter("least_hour IS NOT NULL")
        .groupBy(coalesce("start_hour", "least_hour").alias("hour"))
        .agg(count("start_hour").alias("starts"))
    )
    return starts_by_hour.agg(_argmax("starts", "hour")["hour"].alias("peak_hour"))


def mart_network_kpi(
    routes: DataFrame, stop_map: DataFrame, trip_counts: DataFrame, events: DataFrame
) -> DataFrame:
    """Build one row of KPIs: network totals, busiest stop and route, and peak trip start hour."""
    metrics = union_all(
        [
            _stop_metrics(stop_map),
            routes.agg(count_distinct("route_short_name").alias("total_routes")),
            _busiest_route(trip_counts),
            _peak_hour(events),
        ]
    )
    columns = (
        "total_stops",
        "total_departures",
        "total_routes",
        "top_stop",
        "busiest_route",
        "busiest_route_trips",
        "peak_hour",
    )
    return metrics.agg(*(F.max(column).alias(column) for column in columns))
