"""Audits that profile the raw data and report which rows the models exclude and why."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from kerbside.functions.instants import parse_compact_date
from kerbside.functions.numbers import parse_integer
from kerbside.operators import facts, staging, updates
from kerbside.operators.checks import ReadTable
from kerbside.operators.frames import create_literal_frame, union_all
from kerbside.sources.storage import pin

_COMPACT_DATE = staging.TextType(
    "date", lambda text: parse_compact_date(parse_integer(text)).isNotNull()
)
_RAW_TYPINGS = {
    "gtfs_routes": staging.ROUTE_CAST_SPEC,
    "gtfs_stops": staging.STOP_CAST_SPEC,
    "gtfs_stop_times": staging.STOP_TIME_CAST_SPEC,
    "gtfs_calendar": replace(
        staging.CALENDAR_CAST_SPEC,
        types=staging.CALENDAR_CAST_SPEC.types
        | {"start_date": _COMPACT_DATE, "end_date": _COMPACT_DATE},
    ),
    "gtfs_shapes": staging.SHAPE_CAST_SPEC,
    "rt_trip_updates": updates.UPDATE_CAST_SPEC,
}

# The parent table of each key, and the foreign keys of each raw table.
_PARENT_TABLES = {
    "route_id": "gtfs_routes",
    "service_id": "gtfs_calendar",
    "shape_id": "gtfs_shapes",
    "trip_id": "gtfs_trips",
    "stop_id": "gtfs_stops",
}
_FOREIGN_KEYS = {
    "gtfs_trips": ["route_id", "service_id", "shape_id"],
    "gtfs_stop_times": ["trip_id", "stop_id"],
    "rt_trip_updates": ["trip_id", "route_id", "stop_id"],
}


def _with_table_name(name: str, frame: DataFrame) -> DataFrame:
    return frame.withColumn("table_name", lit(name))


def find_unparseable_values(read: ReadTable) -> DataFrame:
    """Return every raw value that would fail a strict build, with its row count."""
    invalid_values = union_all(
        _with_table_name(
            table, cast_spec.rejected(read(table)).select(inline("unreadable"))
        )
        for table, cast_spec in _RAW_TYPINGS.items()
    )
    return invalid_values.groupBy("table_name", "column_name", "raw_value").agg(
        count("*").alias("occurrences")
    )


def audit_foreign_keys(read: ReadTable) -> DataFrame:
    """Count the null and orphaned values of each foreign key in the raw tables."""
    parent_keys = union_all(
        read(table).select(lit(column).alias("column_name"), col(column).alias("id"))
        for column, table in _PARENT_TABLES.items()
    )
    child_keys = union_all(
        _with_table_name(table, read(table).unpivot([], columns, "column_name", "id"))
        for table, columns in _FOREIGN_KEYS.items()
    )
    # Reduce both sides to one row per id before the join so that hot keys don't cause skew.
    joined = (
        child_keys.groupBy("table_name", "column_name", "id")
        .count()
        .join(
            parent_keys.distinct().withColumn("known", lit(True)),
            ["column_name", "id"],
            "left",
        )
    )
    zero_counts = [
        (table, column, 0)
        for table, columns in _FOREIGN_KEYS.items()
        for column in columns
    ]
    defaults = create_literal_frame(
        child_keys.sparkSession, ["table_name", "column_name", "count"], zero_counts
    )
    row_count = col("count")
    is_orphan = isnotnull("id") & isnull("known")
    return (
        union_all([joined, defaults])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(isnull("id"), row_count)).alias("null_rows"),
            F.sum(when(is_orphan, row_count).otherwise(0)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
        )
    )


def profile_text_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Count rows, non-null and distinct values, and characters per column of all-string tables."""
    values = union_all(
        _with_table_name(name, table.unpivot([], table.columns, "column_name", "text"))
        for name, table in tables.items()
    )
    zero_counts = [
        (name, column, 0) for name, table in tables.items() for column in table.columns
    ]
    defaults = create_literal_frame(
        values.sparkSession, ["table_name", "column_name", "count"], zero_counts
    )
    row_count = col("count")
    return (
        union_all(
            [values.groupBy("table_name", "column_name", "text").count(), defaults]
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(isnull("text"), 0).otherwise(row_count)).alias("filled_count"),
            count("text").alias("distinct_count"),
            F.sum(coalesce(length("text"), lit(0)) * row_count).alias("total_chars"),
        )
    )


def count_dropped_segments(events: DataFrame) -> DataFrame:
    """Count consecutive stop pairs that produce no segment, by route and first failure reason.

    Pairs with both events at the same stop aren't counted, since dropping them loses no movement.
    """
    km = col("segment_distance_km")
    seconds = col("scheduled_travel_time_seconds")
    reason = (
        when(km.isNull(), "distance missing")
        .when(km <= 0, "distance not rising")
        .when(seconds.isNull(), "time missing")
        .when(seconds <= 0, "time not rising")
    )
    return (
        facts.pair_consecutive_stops(events)
        .filter(reason.isNotNull())
        .groupBy("route_id", reason.alias("reason"))
        .agg(count("*").alias("pairs"), count_distinct("trip_id").alias("trips"))
    )


def count_update_outcomes(staged: DataFrame, events: DataFrame) -> DataFrame:
    """Count staged updates by ingestion date and outcome: delay measured, or why it wasn't."""
    has_scheduled_time = (count("scheduled_arrival_seconds") > 0).alias("timed")
    stop_events = pin(events.groupBy(facts.STOP_EVENT_KEY).agg(has_scheduled_time))
    trips = pin(stop_events.select("trip_id", lit(True).alias("scheduled")).distinct())
    outcome = (
        when(isnull("trip_id"), "no trip id")
        .when(isnull("scheduled"), "trip not in timetable")
        .when(isnull("timed"), "call not in timetable")
        .when(~col("timed"), "no scheduled time")
        .when(isnull("start_date"), "no service date")
        .when(isnull("arrival_time"), "no arrival time")
        .otherwise("delay measured")
    )
    return (
        staged.join(stop_events, facts.STOP_EVENT_KEY, "left")
        .join(trips, "trip_id", "left")
        .groupBy("ingested_date", outcome.alias("outcome"))
        .agg(count("*").alias("updates"))
    )


def count_message_errors(decoded: DataFrame) -> DataFrame:
    """Count decoded messages with errors by topic and problem, with first and last append times."""
    return (
        decoded.filter("problem IS NOT NULL")
        .groupBy("topic", "problem")
        .agg(
            count("*").alias("messages"),
            F.min("appended_at").alias("first_at"),
            F.max("appended_at").alias("last_at"),
        )
    )
