"""Freshness checks and outage detection for the realtime feeds."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from kerbside.functions.instants import to_local_timestamp
from kerbside.operators.frames import union_all
from kerbside.operators.ordered import group_by_chunk_expr

# Freshness thresholds for the last successful poll and the snapshot it fetched.
POLL_MAX_AGE = timedelta(minutes=3)
SOURCE_MAX_AGE = timedelta(minutes=10)
REFRESH_INTERVAL = timedelta(minutes=5)

_MICROSECOND = timedelta(microseconds=1)


def _last_success() -> Column:
    return F.max(when(col("http_success"), struct("polled_at", "feed_timestamp")))


def feed_freshness(status: DataFrame, now: datetime) -> DataFrame:
    """Return each feed's last successful poll, with freshness flags for it and its snapshot."""
    now = now.astimezone(UTC)
    poll = _last_success()
    return status.groupBy("feed_name").agg(
        poll.polled_at.alias("last_success_at"),
        poll.feed_timestamp.alias("source_time"),
        coalesce(poll.polled_at >= now - POLL_MAX_AGE, lit(False)).alias("poll_fresh"),
        coalesce(poll.feed_timestamp >= now - SOURCE_MAX_AGE, lit(False)).alias(
            "source_fresh"
        ),
    )


def compute_freshness_history(
    status: DataFrame,
    first_tick: datetime,
    last_tick: datetime,
    zone: str,
    interval: timedelta = REFRESH_INTERVAL,
) -> DataFrame:
    """Count scheduled refreshes (ticks) that pass each freshness check, per feed and local day.

    Polls are first reduced to the latest before each tick, so a feed has at most one row per tick.
    Each row is then forward-filled until the next, which avoids joining ticks to polls.
    """
    first_tick = first_tick.astimezone(UTC)
    tick_count = (last_tick - first_tick) // interval + 1
    interval_us = interval // _MICROSECOND
    start_us = unix_micros(lit(first_tick))
    elapsed_us = greatest(unix_micros("polled_at") - start_us, lit(0))
    next_tick = call_function("div", elapsed_us + (interval_us - 1), lit(interval_us))
    feed_window = Window.partitionBy("feed_name").orderBy("since")
    validity_ranges = (
        status.filter(col("http_success") & (next_tick < tick_count))
        .groupBy("feed_name", next_tick.alias("since"))
        .agg(_last_success().alias("poll"))
        .withColumn("until", lead("since", 1, tick_count).over(feed_window) - 1)
    )
    tick_time = timestamp_micros(start_us + col("tick") * interval_us)

    def is_fresh(column: str, max_age: timedelta) -> Column:
        return unix_micros(tick_time) - unix_micros(column) <= max_age // _MICROSECOND

    check_results = validity_ranges.withColumn(
        "tick", explode(sequence("since", "until"))
    ).select(
        "feed_name",
        to_local_timestamp(tick_time, zone).cast("date").alias("local_date"),
        is_fresh("poll.polled_at", POLL_MAX_AGE).alias("poll_fresh"),
        is_fresh("poll.feed_timestamp", SOURCE_MAX_AGE).alias("source_fresh"),
    )
    tick_times = (first_tick + tick * interval for tick in range(tick_count))
    ticks_per_day = Counter(
        time.astimezone(ZoneInfo(zone)).date() for time in tick_times
    )
    days = [
        struct(lit(day).alias("local_date"), lit(ticks).alias("ticks"))
        for day, ticks in ticks_per_day.items()
    ]
    feed_days = (
        status.select("feed_name").distinct().select("feed_name", inline(array(*days)))
    )
    return (
        union_all([feed_days, check_results])
        .groupBy("feed_name", "local_date")
        .agg(
            F.sum("ticks").alias("ticks"),
            count_if("poll_fresh").alias("poll_fresh_ticks"),
            count_if("source_fresh").alias("source_fresh_ticks"),
        )
    )


def find_outages(status: DataFrame) -> DataFrame:
    """Group consecutive failed polls into outages, each with its recovery time, if any."""
    polls = status.groupBy("feed_name", "polled_at").agg(
        F.max("http_success").alias("worked")
    )
    succeeded = col("worked")
    polled_at = col("polled_at")
    hour = floor(unix_seconds(polled_at) / 3600)
    with_success_count = group_by_chunk_expr(
        polls, ["feed_name"], [polled_at], chunk=hour
    ).with_running("successes", succeeded.cast("bigint"), F.sum)
    # Gaps and islands: an outage's failures and its recovery poll share a prior success count.
    outage_id = (col("successes") - succeeded.cast("bigint")).alias("spell")
    return (
        with_success_count.groupBy("feed_name", outage_id)
        .agg(
            F.min(when(~succeeded, polled_at)).alias("started_at"),
            F.max(when(~succeeded, polled_at)).alias("last_failed_at"),
            count_if(~succeeded).alias("failed_polls"),
            F.max(when(succeeded, polled_at)).alias("recovered_at"),
        )
        .filter("failed_polls > 0")
        .drop("spell")
    )
