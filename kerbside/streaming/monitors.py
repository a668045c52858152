"""Streaming monitors for feed health and vehicles in service.

Write cost scales with batch size rather than history size. The feed monitor appends partial
aggregates of each batch's new polls, which are combined on read. The vehicle tracker is a stateful
aggregation that appends the groups updated by each batch; readers take the latest version of each.

By default there is no watermark, so late rows are never dropped. For a long-running tracker, set
``watermark_delay`` (e.g. ``"3 days"``) to evict old state and drop rows that arrive for it.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.instants import seconds_between
from kerbside.operators.ordered import first_row_per_group
from kerbside.operators.updates import fetch_time
from kerbside.sources.storage import pin
from kerbside.sources.streams import Stream
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.distinct import append_deduplicated, with_digest
from kerbside.streaming.jobs import Batch, StreamingJob, start_job, start_query

SESSION_GAP = timedelta(minutes=30)

_DISTINCT_POLLS = "distinct_polls"
_FEED_HEALTH = "feed_health_windows"
_SIGHTINGS = "vehicle_sightings"


def _start_aggregate_query(
    name: str, aggregates: Stream, warehouse: Warehouse
) -> StreamingQuery:
    def with_version(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("version", lit(batch_id).cast("bigint"))

    def write_batch(batch: Batch) -> None:
        warehouse.add_load(name, with_version(batch.rows, batch.number), batch.load_id)

    warehouse.create(name, with_version(aggregates.rows, 0).schema)
    return start_query(name, aggregates, warehouse, write_batch, output_mode="update")


def _aggregate_polls(polls: DataFrame) -> DataFrame:
    is_success = col("http_success")
    lag_seconds = unix_seconds("polled_at") - unix_seconds("feed_timestamp")
    return polls.groupBy(
        "feed_name", window("polled_at", "10 minutes", "5 minutes")
    ).agg(
        count("*").alias("polls"),
        count_if(~is_success).alias("failed_polls"),
        count_if(is_success & (col("entity_count") == 0)).alias("empty_polls"),
        F.sum("entity_count").alias("entities"),
        F.max(when(is_success, lag_seconds)).alias("max_lag_seconds"),
    )


def start_feed_health(status_stream: Stream, warehouse: Warehouse) -> StreamingJob:
    """Start or resume the feed monitor. Exact duplicate status rows are counted once."""
    hashed_df = with_digest(status_stream.rows, status_stream.rows.columns).drop(
        "error_message"
    )
    warehouse.create(_DISTINCT_POLLS, hashed_df.schema)
    warehouse.create(_FEED_HEALTH, _aggregate_polls(hashed_df).schema)

    def write_batch(batch: Batch) -> None:
        new_polls = append_deduplicated(
            warehouse, _DISTINCT_POLLS, batch, day="polled_date"
        )
        warehouse.add_load(_FEED_HEALTH, _aggregate_polls(new_polls), batch.load_id)

    return start_job(
        _FEED_HEALTH, Stream(hashed_df, status_stream.policy), warehouse, write_batch
    )


def feed_health(warehouse: Warehouse) -> DataFrame:
    """Return poll counts, failures and source lag per feed and ten-minute sliding window."""
    sums = (
        F.sum(c).alias(c) for c in ("polls", "failed_polls", "empty_polls", "entities")
    )
    return (
        warehouse.read(_FEED_HEALTH)
        .groupBy("feed_name", col("window.start").alias("window_start"))
        .agg(*sums, F.max("max_lag_seconds").alias("max_lag_seconds"))
    )


def start_vehicle_sessions(
    raw_stream: Stream, warehouse: Warehouse, watermark_delay: str | None = None
) -> StreamingQuery:
    """Start or resume the query that tracks vehicle activity.

    State is keyed by vehicle, trip and a tumbling window the length of the session gap, since rows
    in one window always share a session. Spark's ``session_window`` would have to hold a session's
    trips in a single value and, with late data allowed, rewrite all sessions after every batch.
    """
    updates = raw_stream.rows.filter("vehicle_id IS NOT NULL").withColumn(
        "seen_at", fetch_time()
    )
    if watermark_delay:
        updates = updates.withWatermark("seen_at", watermark_delay)
    tumbling_window = window("seen_at", f"{SESSION_GAP.seconds} seconds")
    activity_df = (
        updates.groupBy("vehicle_id", "trip_id", tumbling_window)
        .agg(
            F.min("seen_at").alias("since"),
            F.max("seen_at").alias("until"),
            count("*").alias("updates"),
        )
        .withColumn("slot", col("window.start"))
        .drop("window")
    )
    return _start_aggregate_query(
        _SIGHTINGS, Stream(activity_df, raw_stream.policy), warehouse
    )


def vehicle_sessions(warehouse: Warehouse) -> DataFrame:
    """Return each vehicle's sessions, split wherever inactivity exceeds ``SESSION_GAP``."""
    versions = warehouse.read(_SIGHTINGS)
    activity_df = first_row_per_group(
        versions, ["vehicle_id", "slot", "trip_id"], [desc("version")]
    )
    # One row per slot, so window partition size is bounded by elapsed time, not update volume.
    window_spec = Window.partitionBy("vehicle_id").orderBy("slot")
    gap = seconds_between(lag("until").over(window_spec), col("since"))
    session_start = when(gap.isNull() | (gap > SESSION_GAP.seconds), col("since"))
    slots = (
        activity_df.groupBy("vehicle_id", "slot")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        .withColumn("opening", session_start)
        .select(
            "vehicle_id", "slot", F.max("opening").over(window_spec).alias("first_seen")
        )
    )
    return (
        activity_df.join(pin(slots), ["vehicle_id", "slot"])
        .groupBy("vehicle_id", "first_seen")
        .agg(
            F.max("until").alias("last_seen"),
            F.sum("updates").alias("updates"),
            count_distinct("trip_id").alias("trips"),
        )
    )
