"""Streaming sources: append-only tables and a message log backed by Parquet or Kafka."""

import math
import posixpath
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, xxhash64
from pyspark.sql.types import StructType

from kerbside.schemas import RAW_TABLES
from kerbside.sources.storage import count_input_files, is_file, create_scratch_folder
from kerbside.sources.warehouse import Warehouse

_BATCH_BYTES_PER_CORE = 128 << 20
_BATCH_MESSAGES_PER_CORE = 100_000
_REPLAY_FILES_PER_CORE = 8


@dataclass(frozen=True)
class FlushPolicy:
    """Controls when pending input is flushed as a micro-batch. Empty batches never run.

    Attributes:
        max_rows: Flush once this many rows are pending. A flush includes all pending rows.
        max_seconds: Flush this many seconds after the last flush, even below ``max_rows``.
        poll_seconds: Interval between polls for new input.
        drain: Process all available input and then stop, as in a scheduled job.
    """

    max_rows: int = 5000
    max_seconds: int = 30
    poll_seconds: int = 3
    drain: bool = False

    @property
    def seconds_between_polls(self) -> int:
        return min(self.poll_seconds, self.max_seconds)

    @property
    def trigger(self) -> dict[str, object]:
        if self.drain:
            return {"availableNow": True}
        return {"processingTime": f"{self.seconds_between_polls} seconds"}

    def is_due(self, row_count: int, elapsed_seconds: float) -> bool:
        """Return whether to flush, given the pending row count and time since the last flush."""
        return row_count > 0 and (
            row_count >= self.max_rows or elapsed_seconds >= self.max_seconds
        )


CONTINUOUS = FlushPolicy()
DRAIN = FlushPolicy(drain=True)


class Stream(NamedTuple):
    """A streaming DataFrame and its flush policy."""

    rows: DataFrame
    policy: FlushPolicy


def _read_file_stream(
    spark: SparkSession, path: str, schema: StructType, policy: FlushPolicy
) -> Stream:
    """Stream Parquet files, splitting any backlog into batches of about one task per core."""
    if is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        directory, file_name = posixpath.split(path)
        path = posixpath.join(directory, f"{{{file_name}}}")
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    return Stream(reader.parquet(path).select(schema.names), policy)


def read_table_stream(
    warehouse: Warehouse, name: str, policy: FlushPolicy = CONTINUOUS
) -> Stream:
    """Read a raw table as a stream, starting from its earliest file."""
    return _read_file_stream(
        warehouse.spark, warehouse.path(name), RAW_TABLES[name], policy
    )


def replay_table(warehouse: Warehouse, name: str, num_batches: int) -> Stream:
    """Replay a raw table as a bounded stream of about ``num_batches`` batches, for backfills.

    Tables that are large relative to the cluster use more batches. The table is read in place
    unless it has too few files to split, in which case it is rewritten to a scratch directory.
    """
    spark = warehouse.spark
    df = warehouse.read(name)
    path = warehouse.path(name)
    if count_input_files(df) < num_batches:
        path = create_scratch_folder(spark)
        rows_per_file = math.ceil(df.count() / num_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, mode="append")
        df = spark.read.schema(df.schema).parquet(path)
    max_files = _REPLAY_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    files_per_batch = min(math.ceil(count_input_files(df) / num_batches), max_files)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return Stream(reader.parquet(path).select(df.columns), DRAIN)


class MessageLog(Protocol):
    """Interface for the message transport between the publisher and the consumer."""

    def append(self, messages: DataFrame) -> None:
        """Publish each message to the topic in its ``topic`` column."""

    def subscribe(self, topic: str, policy: FlushPolicy) -> Stream:
        """Stream a topic from its earliest message, using the ``topic_messages`` schema."""


@dataclass(frozen=True)
class TableLog:
    """A message log backed by a Parquet table. Extra columns are stored with each message.

    Attributes:
        replay_batches: If set, replay existing messages to subscribers in about this many batches.
    """

    warehouse: Warehouse
    table: str = "topic_messages"
    replay_batches: int | None = None

    def append(self, messages: DataFrame) -> None:
        metadata = {
            "message_id": xxhash64(*messages.columns),
            "appended_at": current_timestamp(),
        }
        missing = {
            name: value
            for name, value in metadata.items()
            if name not in messages.columns
        }
        self.warehouse.append(self.table, messages.withColumns(missing))

    def subscribe(self, topic: str, policy: FlushPolicy) -> Stream:
        if self.replay_batches:
            stream = replay_table(self.warehouse, self.table, self.replay_batches)
        else:
            path = self.warehouse.path(self.table)
            stream = _read_file_stream(
                self.warehouse.spark, path, RAW_TABLES["topic_messages"], policy
            )
        return Stream(stream.rows.filter(col("topic") == topic), stream.policy)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    return messages.selectExpr(
        "topic", "msg_key AS key", "msg_value AS value", "headers"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages. ``message_id`` encodes the partition and offset."""
    return records.selectExpr(
        "shiftleft(bigint(partition), 48) + offset AS message_id",
        "topic",
        "key AS msg_key",
        "value AS msg_value",
        "headers",
        "timestamp AS appended_at",
    )


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by Kafka. Requires the ``spark-sql-kafka`` package on the classpath.

    Attributes:
        options: Extra options for Spark's Kafka connector, such as ``kafka.security.protocol``.
    """

    spark: SparkSession
    servers: str
    options: dict[str, str] = field(default_factory=dict)

    def append(self, messages: DataFrame) -> None:
        sink_options = {"kafka.acks": "all", "kafka.compression.type": "snappy"}
        to_kafka_records(messages).write.format("kafka").options(
            **self._with(sink_options)
        ).save()

    def subscribe(self, topic: str, policy: FlushPolicy) -> Stream:
        records = (
            self.spark.readStream.format("kafka").options(**self.reading(topic)).load()
        )
        return Stream(from_kafka_records(records), policy)

    def reading(self, topic: str) -> dict[str, str]:
        """Return the reader options for a topic, with a batch size limit scaled to the cluster."""
        max_offsets = (
            _BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        subscription = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return self._with(subscription | {"maxOffsetsPerTrigger": str(max_offsets)})

    def _with(self, defaults: dict[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | defaults | self.options
