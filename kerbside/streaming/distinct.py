"""Deduplicate redelivered rows in an at-least-once stream.

The output table is the job's only state: each row is stored with a digest, and later batches are
checked against those digests.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from kerbside.operators.frames import date_range_filter
from kerbside.operators.ordered import first_row_per_group
from kerbside.sources.streams import Stream
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.jobs import Batch, StreamingJob, start_job

DISTINCT_MESSAGES = "distinct_messages"

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def with_digest(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``digest`` column containing the SHA-256 hash of the given columns."""
    row_json = to_json(struct(*columns), _FULL_PRECISION_OPTIONS)
    return df.withColumn("digest", unhex(sha2(row_json, 256)))


def deduplicate_against(df: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per digest, excluding digests already in ``history``.

    Each task drops its own duplicates before the shuffle. The history is first filtered to the
    batch's digests, so a small batch doesn't shuffle a large history.
    """
    seen_df = history.select("digest").join(
        df.select("digest").distinct(), "digest", "left_semi"
    )
    deduplicated_df = first_row_per_group(df, ["digest"], [xxhash64(*df.columns)])
    return deduplicated_df.join(seen_df, "digest", "left_anti").select(df.columns)


def append_deduplicated(
    warehouse: Warehouse, name: str, batch: Batch, day: str | None = None
) -> DataFrame:
    """Deduplicate a batch against a table, then append and return the new rows.

    ``day`` optionally names a date column whose value must be the same across duplicates. The
    table is partitioned by it, and only partitions in the batch's date range are scanned.
    """
    history = warehouse.loads(name).filter(col("load_id") != batch.load_id)
    if day:
        history = history.filter(date_range_filter(batch.rows, day))
    warehouse.add_load(
        name,
        deduplicate_against(batch.rows, history),
        batch.load_id,
        (day,) if day else (),
    )
    return warehouse.loads(name).filter(col("load_id") == batch.load_id)


def start_distinct_messages(messages: Stream, warehouse: Warehouse) -> StreamingJob:
    """Start or resume appending each message's first delivery to ``distinct_messages``."""
    hashed_df = with_digest(messages.rows, ["topic", "msg_key", "msg_value", "headers"])
    warehouse.create(DISTINCT_MESSAGES, hashed_df.schema)

    def write_batch(batch: Batch) -> None:
        append_deduplicated(warehouse, DISTINCT_MESSAGES, batch)

    return start_job(
        DISTINCT_MESSAGES, Stream(hashed_df, messages.policy), warehouse, write_batch
    )


def message_volumes(messages: DataFrame) -> DataFrame:
    """Return the message count and total value size in bytes per topic and key."""
    return messages.groupBy("topic", F.hex("msg_key").alias("key_hex")).agg(
        count("*").alias("messages"),
        coalesce(F.sum(length("msg_value")), lit(0)).alias("value_bytes"),
    )
