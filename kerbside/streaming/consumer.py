"""Consume the message log into the raw realtime tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from kerbside.operators import messages
from kerbside.schemas import RAW_TABLES
from kerbside.session import run_concurrently
from kerbside.settings import LOCAL_ZONE
from kerbside.sources.streams import CONTINUOUS, FlushPolicy, MessageLog
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.jobs import Batch, StreamingJob, start_job

Clock = Callable[[], datetime]

# The consumer's writer name. This writer always partitions rows by their fetch date.
CONSUMER = "consumer"


def local_now(zone: str = LOCAL_ZONE) -> datetime:
    """Return the current time in the transit network's time zone."""
    return datetime.now(ZoneInfo(zone))


@dataclass(frozen=True)
class Topic:
    """Defines how a topic's messages are decoded and loaded into a raw table.

    Attributes:
        decode: Decodes messages given the local time, setting ``problem`` on malformed ones.
        rows: Converts decoded messages to table rows.
    """

    name: str
    table: str
    partition_date: str
    decode: Callable[[DataFrame, datetime], DataFrame]
    rows: Callable[[DataFrame], DataFrame]

    @property
    def rejects_table(self) -> str:
        return f"rejects/{self.name}"

    def count_rows(self, pending_df: DataFrame) -> int:
        """Count the rows that the pending messages will produce, including rejects."""
        decoded = self.decode(pending_df, local_now())
        return (
            self.rows(decoded).count() + decoded.filter("problem IS NOT NULL").count()
        )

    def open_table(self, warehouse: Warehouse) -> None:
        warehouse.open_for_loads(
            self.table, RAW_TABLES[self.table], self.partition_date
        )


TRIP_UPDATES = Topic(
    messages.TRIP_UPDATES_TOPIC,
    "rt_trip_updates",
    "ingested_date",
    messages.decode_trip_updates,
    messages.trip_update_rows,
)
WIRE_TRIP_UPDATES = Topic(
    messages.WIRE_UPDATES_TOPIC,
    "rt_trip_updates",
    "ingested_date",
    messages.decode_wire_trip_updates,
    messages.trip_update_rows,
)
FEED_STATUS = Topic(
    messages.FEED_STATUS_TOPIC,
    "rt_feed_status",
    "polled_date",
    lambda df, _now: messages.decode_feed_status(df),
    messages.feed_status_rows,
)
DEFAULT_TOPICS = (TRIP_UPDATES, FEED_STATUS)


def _get_batch_time(
    batch: Batch, topic: Topic, warehouse: Warehouse, clock: Clock
) -> datetime:
    """Return the batch's first attempt time, so a retry after midnight uses the same partitions."""
    state_key = f"attempts/{topic.name}"
    load_id, _, attempted_at = (warehouse.note(state_key) or "").partition(" ")
    if load_id != batch.load_id:
        attempted_at = clock().isoformat()
        warehouse.set_note(state_key, f"{batch.load_id} {attempted_at}")
    return datetime.fromisoformat(attempted_at)


def store_messages(
    topic: Topic,
    warehouse: Warehouse,
    clock: Clock,
    batch: Batch,
    also: Callable[[DataFrame], None] = lambda df: None,
) -> None:
    """Append a batch's rows to the topic's table and malformed messages to its rejects table.

    The ``also`` callback receives the same valid rows while the decoded messages are still cached.
    """
    decoded = topic.decode(
        batch.rows, _get_batch_time(batch, topic, warehouse, clock)
    ).persist()
    try:
        valid_df = topic.rows(decoded)
        rejected_df = decoded.filter("problem IS NOT NULL").select(
            *batch.rows.columns, "problem"
        )
        partition_by = (topic.partition_date,)
        # Write rejects first to fill the cache; otherwise concurrent readers would each decode.
        warehouse.add_load(topic.rejects_table, rejected_df, batch.load_id)
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.add_load,
                topic.table,
                valid_df,
                batch.load_id,
                partition_by,
                CONSUMER,
            ),
            partial(also, valid_df),
        )
    finally:
        decoded.unpersist()


def start_consumer(
    message_log: MessageLog,
    warehouse: Warehouse,
    topics: Sequence[Topic] = DEFAULT_TOPICS,
    policy: FlushPolicy = CONTINUOUS,
    clock: Clock = local_now,
) -> list[StreamingJob]:
    """Start or resume one job per topic, each with its own checkpoint."""
    for topic in topics:
        topic.open_table(warehouse)
    jobs = []
    for topic in topics:
        write_batch = partial(store_messages, topic, warehouse, clock)
        stream = message_log.subscribe(topic.name, policy)
        jobs.append(
            start_job(topic.name, stream, warehouse, write_batch, topic.count_rows)
        )
    return jobs
