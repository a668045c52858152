"""Queries that run the streaming jobs over stored tables until all input is processed."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from kerbside.operators.facts import select_schedule_columns
from kerbside.operators.frames import union_all
from kerbside.operators.supply import known_calls
from kerbside.plans.relay import relay_polls
from kerbside.queries.context import SETTINGS, models, open_tables, raw
from kerbside.session import run_concurrently
from kerbside.sources.storage import pin
from kerbside.sources.streams import (
    DRAIN,
    MessageLog,
    TableLog,
    read_table_stream,
    replay_table,
)
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming import (
    consumer,
    delay_board,
    distinct,
    monitors,
    refresh,
    upsert,
)
from kerbside.streaming.jobs import await_jobs

_BATCHES = 3
_END_OF_POLLS = datetime.fromisoformat("2026-10-07T10:30Z")


def _end_of_log() -> datetime:
    """Return a fixed fallback for missing fetch times, so that replays are deterministic."""
    return datetime.fromisoformat("2026-10-07T09:00+10:30")


def _drain_topics(
    log: MessageLog, warehouse: Warehouse, topics: Sequence[consumer.Topic]
) -> None:
    await_jobs(*consumer.start_consumer(log, warehouse, topics, DRAIN, _end_of_log))


def _consume_topic(
    spark: SparkSession, data_dir: str, topic: consumer.Topic
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    _drain_topics(TableLog(open_tables(spark, data_dir)), warehouse, [topic])
    return warehouse.read(topic.table)


def stream_trip_updates_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume trip-update messages into one raw row per stop update."""
    return _consume_topic(spark, data_dir, consumer.TRIP_UPDATES)


def stream_wire_updates_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume binary-encoded trip-update messages into one raw row per stop update."""
    return _consume_topic(spark, data_dir, consumer.WIRE_TRIP_UPDATES)


def stream_feed_status_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume poll-status messages into typed rows."""
    return _consume_topic(spark, data_dir, consumer.FEED_STATUS)


def consume_topics_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate restarts: run the consumer on part of the log, on the rest, then with no new data.

    Returns the row count and time range of each raw partition, which must match those of an
    uninterrupted run.
    """
    messages = raw(spark, data_dir, "topic_messages")
    warehouse = Warehouse.scratch(spark)
    log = TableLog(warehouse)
    in_first_batch = col("message_id") <= lit(
        messages.agg(avg("message_id")).first()[0]
    )
    for batch_filter in (in_first_batch, ~in_first_batch):
        log.append(messages.filter(batch_filter))
        _drain_topics(log, warehouse, consumer.DEFAULT_TOPICS)
    _drain_topics(log, warehouse, consumer.DEFAULT_TOPICS)

    def summarise_partitions(topic: consumer.Topic, time_column: str) -> DataFrame:
        table_name = lit(topic.table.removeprefix("rt_")).alias("table_name")
        return (
            warehouse.read(topic.table)
            .groupBy(table_name, col(topic.partition_date).alias("partition_date"))
            .agg(
                count("*").alias("row_count"),
                F.min(time_column).alias("first_at"),
                F.max(time_column).alias("last_at"),
            )
        )

    time_columns = {
        consumer.TRIP_UPDATES: "ingested_at",
        consumer.FEED_STATUS: "polled_at",
    }
    return union_all(
        summarise_partitions(topic, column) for topic, column in time_columns.items()
    )


def stream_refresh_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the realtime tables incrementally on top of the history; return the delay mart."""
    sources = open_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    events, messages = run_concurrently(
        spark,
        lambda: pin(
            select_schedule_columns(*models(spark, data_dir, "fact_stop_events"))
        ),
        lambda: replay_table(sources, "topic_messages", _BATCHES),
    )
    history = sources.read("rt_trip_updates")
    inputs = (messages, history, lambda: events)
    await_jobs(refresh.start_refresh(*inputs, warehouse, SETTINGS.zone, _end_of_log))
    return warehouse.read(refresh.CURRENT_MART)


def relay_polls_to_delay_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed polls in binary, consume them in batches, and return the live delay mart."""
    sources = open_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    log = TableLog(warehouse, replay_batches=_BATCHES)
    settings = replace(SETTINGS, now=_END_OF_POLLS)
    return relay_polls(sources.read("feed_polls"), log, sources, warehouse, settings)


def stream_latest_update_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest-update table by upserting the raw rows in micro-batches."""
    warehouse = Warehouse.scratch(spark)
    updates = replay_table(open_tables(spark, data_dir), "rt_trip_updates", _BATCHES)
    await_jobs(upsert.start_upsert(updates, warehouse))
    return warehouse.read(upsert.LATEST_UPDATES)


def stream_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages and return message counts per topic and key."""
    warehouse = Warehouse.scratch(spark)
    messages = replay_table(open_tables(spark, data_dir), "topic_messages", _BATCHES)
    await_jobs(distinct.start_distinct_messages(messages, warehouse))
    return distinct.message_volumes(warehouse.read(distinct.DISTINCT_MESSAGES))


def stream_route_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported delay per route in five-minute windows for the delay board."""
    warehouse = Warehouse.scratch(spark)
    calls = known_calls(*models(spark, data_dir, "stg_stop_times", "stg_trips"))
    updates = read_table_stream(open_tables(spark, data_dir), "rt_trip_updates", DRAIN)
    await_jobs(
        delay_board.start_delay_board(updates, lambda: calls, warehouse, SETTINGS.zone)
    )
    return delay_board.read_route_delays(warehouse)


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vehicle's updates into in-service sessions."""
    warehouse = Warehouse.scratch(spark)
    updates = read_table_stream(open_tables(spark, data_dir), "rt_trip_updates", DRAIN)
    await_jobs(monitors.start_vehicle_sessions(updates, warehouse))
    return monitors.vehicle_sessions(warehouse)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate polls, failures and source lag per feed in ten-minute sliding windows."""
    warehouse = Warehouse.scratch(spark)
    status = read_table_stream(open_tables(spark, data_dir), "rt_feed_status", DRAIN)
    await_jobs(monitors.start_feed_health(status, warehouse))
    return monitors.feed_health(warehouse)
