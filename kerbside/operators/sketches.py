"""Approximate aggregations using mergeable sketches, which shuffle a fixed size per group."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of about 0.8 percent.
_REGISTER_BITS = 14
# The rank error is at most 1/2000 of a group's size.
_RANK_ACCURACY = 2000


def _build_sketches(columns: dict[str, str]) -> list[Column]:
    def build_sketch(column: str) -> Column:
        # Hash first, because the HLL sketch ignores empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)

    return [build_sketch(column).alias(name) for name, column in columns.items()]


def approx_area_service(events: DataFrame) -> DataFrame:
    """Estimate distinct stops, routes and trips per area. The null area is the network total."""
    metrics = {
        "approx_stops": "stop_id",
        "approx_routes": "route_id",
        "approx_trips": "trip_id",
    }
    return (
        events.filter("lga_name IS NOT NULL")
        .groupBy("lga_name")
        .agg(count("*").alias("visits"), *_build_sketches(metrics))
        .rollup("lga_name")
        .agg(
            F.sum("visits").alias("scheduled_stop_visits"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metrics),
        )
    )


def approx_delay_percentiles(rt_facts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile delay for each route."""
    percents = (50, 90, 99)
    percentiles = percentile_approx(
        "delay_minutes", [p / 100 for p in percents], _RANK_ACCURACY
    )
    return (
        rt_facts.filter("delay_minutes IS NOT NULL")
        .groupBy("route_id")
        .agg(
            count("*").alias("arrivals"),
            *(
                percentiles[i].alias(f"p{percent}_delay")
                for i, percent in enumerate(percents)
            ),
        )
    )


def approx_daily_activity(raw: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct vehicles, trips and stops by ingestion date.

    The updates are scanned once; cumulative estimates come from merging the daily sketches.
    """
    metrics = {
        "approx_vehicles": "vehicle_id",
        "approx_trips": "trip_id",
        "approx_stops": "stop_id",
    }
    daily = raw.groupBy("ingested_date").agg(
        count("*").alias("updates"), *_build_sketches(metrics)
    )
    # An unpartitioned window is safe here: its input has one row per calendar day.
    window = Window.orderBy("ingested_date").rowsBetween(Window.unboundedPreceding, 0)

    def build_span(
        name: str, updates: Column, get_sketch: Callable[[str], Column]
    ) -> Column:
        estimates = (
            hll_sketch_estimate(get_sketch(column)).alias(column) for column in metrics
        )
        return struct(lit(name).alias("span"), updates.alias("updates"), *estimates)

    spans = array(
        build_span("day", col("updates"), col),
        build_span(
            "to_date",
            F.sum("updates").over(window),
            lambda c: hll_union_agg(c).over(window),
        ),
    )
    return daily.withColumn("spans", spans).select("ingested_date", inline("spans"))
