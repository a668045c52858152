"""Data-quality checks.

A check returns rows of ``check_name, column_name, failures, passed`` and never raises; the build
decides whether a failure is fatal.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from kerbside.operators import updates
from kerbside.operators.feed_health import feed_freshness
from kerbside.operators.frames import create_literal_frame, union_all
from kerbside.settings import Mode, Settings

ReadTable = Callable[[str], DataFrame]

REALTIME_CHECKS = ("poll_fresh", "source_fresh", "demo_rows", "unique_key")


def _run_checks(frame: DataFrame, *checks: tuple[str, str, Column]) -> DataFrame:
    """Evaluate ``(check name, column name, failure count aggregate)`` checks in one pass."""
    counts = frame.agg(
        *(failures.alias(f"n{i}") for i, (*_, failures) in enumerate(checks))
    )
    rows = [
        f"'{check}' AS check_name, '{column}' AS column_name, nvl(bigint(n{i}), 0) AS failures"
        for i, (check, column, _) in enumerate(checks)
    ]
    structs_sql = ", ".join(f"struct({row})" for row in rows)
    return counts.selectExpr(f"inline(array({structs_sql}))").selectExpr(
        "*", "failures = 0 AS passed"
    )


def not_null(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null values in each column."""
    return _run_checks(frame, *(("not_null", c, count_if(isnull(c))) for c in columns))


def filled_and_unique(frame: DataFrame, column: str) -> DataFrame:
    """Count the null rows and the duplicated values in an id column."""
    row_count = col("count")
    return _run_checks(
        frame.groupBy(column).count(),
        ("not_null", column, F.sum(when(isnull(column), row_count))),
        ("unique", column, count_if(isnotnull(column) & (row_count > 1))),
    )


def unique_key(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the keys that occur more than once, treating nulls as equal."""
    duplicate_count = count_if(col("count") > 1)
    return _run_checks(
        frame.groupBy(*columns).count(),
        ("unique_key", ", ".join(columns), duplicate_count),
    )


def check_unique_stop_events(events: DataFrame) -> DataFrame:
    """Return the ``(trip_id, stop_sequence)`` keys with more than one scheduled event."""
    stop_counts = events.groupBy("trip_id", "stop_sequence", "stop_id").count()
    return (
        stop_counts.groupBy("trip_id", "stop_sequence")
        .agg(F.sum("count").alias("events"), count("*").alias("distinct_stops"))
        .filter("events > 1")
    )


def demo_rows(raw_updates: DataFrame, day: date) -> DataFrame:
    """Check that at least one raw update was ingested on the demo day."""
    demo_updates = updates.filter_ingested_on(raw_updates, day)
    return _run_checks(demo_updates, ("demo_rows", "ingested_date", count("*") == 0))


def check_main_feed_freshness(status: DataFrame, settings: Settings) -> DataFrame:
    """Check that the main feed's poll and snapshot are recent. A missing feed fails both checks."""
    feed = feed_freshness(
        status.filter(col("feed_name") == settings.main_feed), settings.now
    )
    return _run_checks(
        feed,
        ("poll_fresh", "polled_at", count_if("poll_fresh") == 0),
        ("source_fresh", "feed_timestamp", count_if("source_fresh") == 0),
    )


def realtime_checks(
    staged: DataFrame, read: ReadTable, settings: Settings
) -> DataFrame:
    """Run the realtime staging checks that apply to the current run mode."""
    results = [unique_key(staged, updates.UPDATE_KEY)]
    if settings.mode == Mode.DEMO:
        results.append(demo_rows(read("rt_trip_updates"), settings.demo_day))
    if settings.mode == Mode.LIVE:
        results.append(check_main_feed_freshness(read("rt_feed_status"), settings))
    return union_all(results)


def build_realtime_scorecard(results: DataFrame, mode: Mode) -> DataFrame:
    """Report all four realtime checks for a mode. Checks that don't apply are marked as passed."""
    zero_counts = [(check, 0) for check in REALTIME_CHECKS]
    defaults = create_literal_frame(
        results.sparkSession, ["check_name", "failures"], zero_counts
    )
    return (
        union_all([results, defaults])
        .groupBy(lit(str(mode)).alias("run_mode"), "check_name")
        .agg(
            F.sum("failures").alias("failures"),
            (F.sum("failures") == 0).alias("passed"),
        )
    )
