"""Graph analysis of the timetable: connected components, shortest paths and PageRank.

Stops are linked through their trips. Pairs of stops that share a trip are never materialised,
because their number grows quadratically with trip length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    lit,
    shiftright,
    substr,
    when,
)

from kerbside.functions.clock import parse_clock_seconds
from kerbside.functions.text import fingerprint
from kerbside.functions.transport import RAIL
from kerbside.operators import graph
from kerbside.operators.frames import union_all
from kerbside.operators.ordered import group_by_measured_size
from kerbside.sources.storage import pin

# Limits join fan-out: a call joins only to boardings in its own chunk of 256 sequence numbers,
# plus one boarding propagated from earlier chunks.
_TRIP_CHUNK_BITS = 8


def network_components(calls: DataFrame) -> DataFrame:
    """Label each stop with its connected component's id (the minimum stop id) and size."""
    edges = calls.selectExpr(
        "concat('stop:', stop_id) AS a", "concat('trip:', trip_id) AS b"
    )
    stops = (
        graph.connected_components(edges)
        .filter(col("node").startswith("stop:"))
        .select(substr("node", lit(len("stop:") + 1)).alias("stop_id"), "leader")
    )
    components = stops.groupBy("leader").agg(
        F.min("stop_id").alias("component_id"), count("*").alias("component_size")
    )
    return stops.join(pin(components), "leader").drop("leader")


def _ordered_calls(
    stop_times: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return the given trips' calls that have a stop sequence, with a flag for rail trips."""
    rail_routes = routes.filter(col("route_type") == RAIL).selectExpr(
        "route_id", "true AS by_rail"
    )
    trip_modes = (
        trips.join(pin(rail_routes.distinct()), "route_id", "left")
        .groupBy("trip_id")
        .agg(bool_or("by_rail").alias("by_rail"))
    )
    calls = stop_times.filter("stop_sequence IS NOT NULL").withColumnRenamed(
        "stop_id", "node"
    )
    return calls.join(pin(trip_modes), "trip_id")


def _rail_stops(calls: DataFrame, initial_cost: int) -> DataFrame:
    return calls.filter("by_rail").select(
        "node", lit(initial_cost).cast("bigint").alias("cost")
    )


def _deduplicate_trip_patterns(calls: DataFrame) -> DataFrame:
    """Keep one trip per stop pattern. When times are ignored, most trips are duplicates."""
    pattern = fingerprint("stop_sequence", "node", "by_rail").alias("pattern")
    unique_trips = (
        calls.groupBy("trip_id").agg(pattern).groupBy("pattern").agg(F.min("trip_id"))
    )
    return pin(
        calls.join(unique_trips.toDF("pattern", "trip_id"), "trip_id", "left_semi")
    )


def rides_from_rail(
    stop_times: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Compute the minimum number of rides from any rail stop to each stop; null if unreachable."""
    calls = _ordered_calls(stop_times, trips, routes)
    calls = _deduplicate_trip_patterns(
        pin(calls.select("trip_id", "stop_sequence", "node", "by_rail"))
    )

    def expand_frontier(
        reached: DataFrame, materialise: graph.Materialiser
    ) -> DataFrame:
        boardings = (
            calls.join(reached, "node")
            .groupBy("trip_id")
            .agg(
                F.min("stop_sequence").alias("boarded"),
                (F.min("cost") + 1).alias("cost"),
            )
        )
        later_calls = calls.join(materialise(boardings), "trip_id").filter(
            "stop_sequence > boarded"
        )
        return later_calls.select("node", "cost")

    rides = graph.shortest_path_costs(_rail_stops(calls, 0), expand_frontier)
    return (
        calls.select("node")
        .distinct()
        .join(rides, "node", "left")
        .toDF("stop_id", "rides")
    )


def _propagate_boardings(boardings: DataFrame, chunks: DataFrame) -> DataFrame:
    """For each chunk of a trip, find the earliest departure among boardings in preceding chunks."""
    preceding_window = Window.partitionBy("trip_id").orderBy("stretch")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        union_all([boardings.join(chunks, ["trip_id", "stretch"], "left_semi"), chunks])
        .groupBy("trip_id", "stretch")
        .agg(F.min("since").alias("since"))
        .withColumn("since", F.min("since").over(preceding_window))
    )


def earliest_arrival_from_rail(
    stop_times: DataFrame, trips: DataFrame, routes: DataFrame, start_seconds: int
) -> DataFrame:
    """Compute the earliest arrival at each stop using one day's trips.

    Journeys start from any rail stop at ``start_seconds``.
    """
    timed_calls = _ordered_calls(stop_times, trips, routes).select(
        "trip_id",
        "stop_sequence",
        "node",
        "by_rail",
        parse_clock_seconds(col("arrival_time")).alias("arrives"),
        parse_clock_seconds(col("departure_time")).alias("departs"),
    )
    # Boarding a trip at its first feasible call reaches every stop that a later call does, unless
    # the later call has an earlier departure. Each such out-of-order call gets its own "lane" key.
    order_by = ["stop_sequence", "departs", "arrives", "node"]
    out_of_order_key = when(col("departs") < col("latest_so_far"), col("stop_sequence"))
    calls = pin(
        group_by_measured_size(timed_calls, ["trip_id"], order_by)
        .with_running("latest_so_far", col("departs"), F.max)
        .select(*timed_calls.columns, out_of_order_key.alias("lane"))
        .withColumn("stretch", shiftright("stop_sequence", _TRIP_CHUNK_BITS))
    )
    chunks = calls.select("trip_id", "stretch").distinct()
    long_trips = chunks.groupBy("trip_id").count().filter("count > 1")
    chunks = pin(chunks.join(long_trips, "trip_id", "left_semi"))

    def expand_frontier(
        reached: DataFrame, materialise: graph.Materialiser
    ) -> DataFrame:
        boardings = (
            calls.join(reached, "node")
            .filter("departs >= cost")
            .groupBy("trip_id", "stretch", "lane")
            .agg(
                F.min("stop_sequence").alias("boarded"), F.min("departs").alias("since")
            )
        )
        boardings = materialise(boardings)
        rides = union_all([boardings, _propagate_boardings(boardings, chunks)]).alias(
            "ride"
        )
        join_condition = expr(
            "stop.trip_id = ride.trip_id AND stop.stretch = ride.stretch"
            " AND (boarded IS NULL OR stop_sequence > boarded) AND arrives >= since"
        )
        reachable_calls = calls.alias("stop").join(rides, join_condition, "left_semi")
        return reachable_calls.selectExpr("node", "arrives AS cost")

    arrivals = graph.shortest_path_costs(
        _rail_stops(calls, start_seconds), expand_frontier
    )
    return arrivals.toDF("stop_id", "arrival_seconds")


def stop_importance(segments: DataFrame) -> DataFrame:
    """Compute each stop's PageRank, treating every scheduled segment as an edge."""
    edges = segments.groupBy("from_stop_id", "to_stop_id").count()
    ranks = graph.page_rank(edges.toDF("source", "target", "weight"))
    return ranks.toDF("stop_id", "links_in", "links_out", "score")
