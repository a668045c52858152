"""Forecasting of each run's final delay.

Delay accumulates at a per-stop rate that depends on the route and the time of day. The model
multiplies that rate by the number of remaining stops. It is fitted from integer sums only, so
predictions are deterministic regardless of partitioning or row order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    percentile,
    struct,
    when,
)

from kerbside.functions.clock import DAY_PARTS, time_bucket
from kerbside.operators.facts import TRIP_INSTANCE_KEY
from kerbside.operators.ordered import group_by_chunk_expr
from kerbside.sources.storage import pin

# Shrinkage prior: the route and network rates have equal weight at this many observed stops.
_PRIOR_STOPS = 15
_MICRO_SCALE = 1_000_000


def summarise_runs(arrivals: DataFrame, events: DataFrame) -> DataFrame:
    """Return first-stop features and the final delay for runs with at least two reported delays."""
    first_arrival = F.min(
        struct("stop_sequence", "delay_minutes", "scheduled_arrival_seconds")
    )
    last_arrival = F.max(struct("stop_sequence", "delay_minutes"))
    runs = (
        arrivals.groupBy(TRIP_INSTANCE_KEY)
        .agg(
            first_arrival.stop_sequence.alias("stop_sequence"),
            time_bucket(
                floor(first_arrival.scheduled_arrival_seconds / 3600) % 24
            ).alias("day_part"),
            first_arrival.delay_minutes.alias("first_delay"),
            last_arrival.delay_minutes.alias("final_delay"),
            count("*").alias("reports"),
        )
        .filter("reports >= 2")
    )
    join_keys = ["trip_id", "stop_sequence"]
    trip_stops = events.groupBy(join_keys).agg(F.min("route_id").alias("route_id"))
    ranked_from_end = group_by_chunk_expr(
        trip_stops, ["trip_id"], [desc("stop_sequence")]
    ).with_position("place")
    return runs.join(ranked_from_end, join_keys).select(
        *TRIP_INSTANCE_KEY,
        "route_id",
        "day_part",
        (col("place") - 1).alias("stops_left"),
        "first_delay",
        "final_delay",
    )


def _clipped_delay_change(training_runs: DataFrame) -> Column:
    """Return the delay change, clipped to Tukey's outer fences to limit the effect of outliers."""
    delay_change = col("final_delay") - col("first_delay")
    q1, q3 = training_runs.agg(percentile(delay_change, [0.25, 0.75])).first()[0] or (
        0,
        0,
    )
    margin = 3 * max(q3 - q1, 1)
    return least(
        greatest(delay_change, lit(round(q1 - margin))), lit(round(q3 + margin))
    )


def predict_final_delay(runs: DataFrame, cutoff_date: date) -> DataFrame:
    """Fit on ``summarise_runs`` rows before ``cutoff_date`` and predict those on or after it."""
    runs = pin(runs)
    training_runs = runs.filter(col("start_date") < cutoff_date)
    delay_change = _clipped_delay_change(training_runs)
    stops_left = col("stops_left")

    rates = dict(
        training_runs.groupBy("day_part")
        .agg(F.sum(delay_change) / F.sum(stops_left))
        .collect()
    )
    network_rate = coalesce(
        *(when(col("day_part") == p.label, rates.get(p.label, 0.0)) for p in DAY_PARTS)
    )
    residual = ((delay_change - network_rate * stops_left) * _MICRO_SCALE).cast(
        "decimal(28,0)"
    )
    route_effects = training_runs.groupBy("route_id").agg(
        (
            F.sum(residual).cast("double")
            / _MICRO_SCALE
            / (F.sum(stops_left) + _PRIOR_STOPS)
        ).alias("extra")
    )

    # Delays are whole minutes, so rounding to the nearest minute minimises absolute error.
    expected_change = F.round((network_rate + coalesce("extra", lit(0.0))) * stops_left)
    return (
        runs.filter(col("start_date") >= cutoff_date)
        .join(pin(route_effects), "route_id", "left")
        .select(
            "start_date",
            "trip_id",
            "first_delay",
            "final_delay",
            (col("first_delay") + expected_change).alias("predicted_delay"),
        )
    )
