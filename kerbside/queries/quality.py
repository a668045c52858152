"""Data quality reports for the inputs, models and feeds."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import audits, checks, downloads, feed_health, geography
from kerbside.operators.frames import union_all
from kerbside.plans.models import REALTIME_STAGING
from kerbside.queries.context import SETTINGS, models, create_build, open_tables, raw
from kerbside.session import run_concurrently
from kerbside.settings import Mode
from kerbside.sources.storage import pin
from kerbside.streaming.consumer import DEFAULT_TOPICS, WIRE_TRIP_UPDATES

_HISTORY_START = datetime(2026, 9, 29, 14, 30, tzinfo=UTC)


def check_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each downloaded timetable file starts with its expected header."""
    return downloads.validate_headers(raw(spark, data_dir, "timetable_files"))


def check_model_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the column-level not-null and uniqueness checks on the timetable models."""
    dimensions = ("dim_routes", "dim_trips", "dim_stops", "dim_shapes")
    results = create_build(spark, data_dir).check_results(
        *dimensions, "fact_stop_events", "mart_area_service", columns_only=True
    )
    return results.select("model", "column_name", "check_name", "failures", "passed")


def check_unique_stop_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip positions with more than one scheduled stop event."""
    return checks.check_unique_stop_events(*models(spark, data_dir, "fact_stop_events"))


def check_realtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four realtime staging checks in both demo and live mode."""

    def run_checks(mode: Mode) -> DataFrame:
        results = create_build(spark, data_dir, mode).check_results(
            REALTIME_STAGING[mode]
        )
        # pin() runs the checks eagerly, with small input splits to bound the staging model's sort.
        return checks.build_realtime_scorecard(pin(results), mode)

    modes = (Mode.DEMO, Mode.LIVE)
    return union_all(
        run_concurrently(spark, *(partial(run_checks, mode) for mode in modes))
    )


def check_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each feed is polled successfully and its source snapshot is recent."""
    return feed_health.feed_freshness(
        raw(spark, data_dir, "rt_feed_status"), SETTINGS.now
    )


def check_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that cannot be parsed as their expected numeric or date type."""
    return audits.find_unparseable_values(open_tables(spark, data_dir).read)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the raw tables."""
    return audits.audit_foreign_keys(open_tables(spark, data_dir).read)


def check_dropped_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the segments excluded from the speed metrics, by route and reason."""
    return audits.count_dropped_segments(
        create_build(spark, data_dir).stored("fact_stop_events")
    )


def check_update_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day how many of the latest updates yield a delay, and why the others don't."""
    return audits.count_update_outcomes(
        *models(spark, data_dir, "rt_latest_update", "fact_stop_events")
    )


def check_unreadable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that the consumer would quarantine, by topic and error."""
    log = raw(spark, data_dir, "topic_messages")
    return union_all(
        audits.count_message_errors(
            topic.decode(log.filter(log.topic == topic.name), SETTINGS.now)
        )
        for topic in (*DEFAULT_TOPICS, WIRE_TRIP_UPDATES)
    )


def feed_freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the five-minute refreshes that would pass the freshness check, per feed and day."""
    status = raw(spark, data_dir, "rt_feed_status")
    return feed_health.compute_freshness_history(
        status, _HISTORY_START, SETTINGS.now, SETTINGS.zone
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed's outages (consecutive failed polls) and their recovery times."""
    return feed_health.find_outages(raw(spark, data_dir, "rt_feed_status"))


def shape_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shape lengths from coordinates and flag mismatches with the stated length."""
    return geography.shape_length_audit(
        *models(spark, data_dir, "stg_shapes", "dim_shapes")
    )
