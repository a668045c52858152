"""Peak vehicle requirements and route stop patterns derived from the timetable."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    least,
    sort_array,
    struct,
)

from kerbside.functions.clock import parse_clock_seconds
from kerbside.functions.numbers import parse_integer
from kerbside.functions.text import fingerprint
from kerbside.operators.ordered import group_by_chunk_expr, group_by_measured_size
from kerbside.operators.supply import service_dates
from kerbside.sources.storage import pin

_SCOPE_KEYS = ["scope", "service_date", "route_id"]


def _trip_spans(stop_times: DataFrame) -> DataFrame:
    """Return the start and end time, in seconds, of each trip with a positive duration."""
    times = [
        parse_clock_seconds(col(column))
        for column in ("arrival_time", "departure_time")
    ]
    return (
        stop_times.groupBy("trip_id")
        .agg(
            F.min(least(*times)).alias("starts"), F.max(greatest(*times)).alias("ends")
        )
        .filter("starts < ends")
    )


def peak_vehicles(
    services: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Compute daily runs, vehicle hours and peak vehicle count and time, per route and network.

    Uses a sweep line: each run contributes +1 at its start and -1 at its end. Deltas are
    pre-aggregated per second, so the running total scans seconds rather than runs. Dates with the
    same set of services are computed once, using the earliest as their representative.
    """
    dates = pin(service_dates(services))
    date_fingerprints = dates.groupBy("service_date").agg(
        fingerprint("service_id").alias("services")
    )
    representative_date = F.min("service_date").over(Window.partitionBy("services"))
    date_mapping = pin(
        date_fingerprints.select(representative_date, "service_date").toDF(
            "service_date", "date"
        )
    )
    scopes_expr = "stack(2, 'route', route_id, 'network', NULL) AS (scope, route_id)"
    runs = (
        trips.selectExpr("trip_id", "service_id", scopes_expr)
        .distinct()
        .join(_trip_spans(stop_times), "trip_id")
        .join(pin(dates.join(date_mapping, "service_date", "left_semi")), "service_id")
        .select(*_SCOPE_KEYS, "trip_id", "starts", "ends")
        .distinct()
    )
    deltas_expr = "stack(2, starts, 1, double(ends - starts), ends, -1, 0D) AS (second, change, seconds)"
    deltas = (
        runs.selectExpr(*_SCOPE_KEYS, deltas_expr)
        .groupBy(*_SCOPE_KEYS, "second")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("runs"),
            F.sum("seconds").alias("seconds"),
        )
    )
    return (
        group_by_chunk_expr(deltas, _SCOPE_KEYS, ["second"])
        .with_running("under_way", col("change"), F.sum)
        .groupBy(_SCOPE_KEYS)
        .agg(
            F.sum("runs").alias("runs"),
            (F.sum("seconds") / 3600).alias("vehicle_hours"),
            F.max("under_way").alias("peak_vehicles"),
            F.min(struct(-col("under_way"), "second"))["second"].alias("peak_seconds"),
        )
        .join(date_mapping, "service_date")
        .selectExpr(
            "scope", "date AS service_date", "* EXCEPT (scope, service_date, date)"
        )
    )


def route_stop_patterns(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the distinct stop patterns per route and direction, ranked by trip count.

    Trips are compared by a fingerprint of their ordered stops. The full stop list is collected
    for only one representative trip per pattern.
    """
    stop_columns = ["stop_sequence", "stop_id"]
    trip_stops = (
        stop_times.filter("stop_sequence IS NOT NULL")
        .select("trip_id", *stop_columns)
        .distinct()
    )
    numbered_stops = pin(
        group_by_chunk_expr(trip_stops, ["trip_id"], stop_columns).with_position(
            "place"
        )
    )
    patterns = pin(
        numbered_stops.groupBy("trip_id").agg(
            fingerprint("place", "stop_id").alias("pattern")
        )
    )

    representative_trips = patterns.groupBy("pattern").agg(
        F.min("trip_id").alias("trip_id")
    )
    ordered_stop_ids = sort_array(collect_list(struct("place", "stop_id")))["stop_id"]
    stop_lists = (
        numbered_stops.join(representative_trips, "trip_id")
        .groupBy("pattern")
        .agg(
            array_join(ordered_stop_ids, ">").alias("stop_ids"),
            count("*").alias("stop_count"),
        )
    )

    route_direction = struct(
        "route_id", parse_integer(col("direction_id")).alias("direction_id")
    )
    pattern_counts = pin(
        trips.select("trip_id", route_direction.alias("line"))
        .distinct()
        .join(patterns, "trip_id")
        .groupBy("line", "pattern")
        .agg(count("*").alias("trips"), F.min("trip_id").alias("first_trip_id"))
    )
    return (
        group_by_measured_size(
            pattern_counts, ["line"], [desc("trips"), "first_trip_id"]
        )
        .with_position("pattern_no")
        .join(
            pattern_counts.groupBy("line").agg(F.sum("trips").alias("line_trips")),
            "line",
        )
        .join(stop_lists, "pattern")
        .selectExpr(
            "line.*",
            "pattern_no",
            "stop_ids",
            "stop_count",
            "trips",
            "first_trip_id",
            "trips / line_trips AS trip_share",
        )
    )
