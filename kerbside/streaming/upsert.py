"""Micro-batch upserts into the latest-updates table.

The table is partitioned by ingestion date, then by service date. The service date is part of the
update key, so each batch scans only the date range it covers and writes one row for each key it
contains.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbside.operators.facts import TRIP_INSTANCE_KEY
from kerbside.operators.frames import filter_by_keys, date_range_filter
from kerbside.operators.sieve import sieve
from kerbside.operators.updates import UPDATE_KEY, get_latest_updates, typed_updates
from kerbside.sources.streams import Stream
from kerbside.sources.versions import Layout
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.jobs import Batch, StreamingJob, start_job

LATEST_UPDATES = "latest_updates"
PARTITION_COLUMNS = ("ingested_date", "start_date")

_LAYOUT = Layout(partition_by=PARTITION_COLUMNS, gather=False)


def merge_updates(
    warehouse: Warehouse,
    table_name: str,
    updates_df: DataFrame,
    filter_existing: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert typed updates into a table and return the latest record for each of their keys.

    ``filter_existing`` selects the existing rows to merge with. It must keep every row matching an
    incoming key; any additional rows it keeps are rewritten and included in the result.
    """

    def upsert_latest(df: DataFrame) -> DataFrame:
        return warehouse.upsert(table_name, get_latest_updates(df), UPDATE_KEY, _LAYOUT)

    if warehouse.stamp(table_name) is None:
        return upsert_latest(updates_df)
    if filter_existing:
        return upsert_latest(
            updates_df.unionByName(filter_existing(warehouse.read(table_name)))
        )
    existing_df = warehouse.read(table_name).filter(
        date_range_filter(updates_df, "start_date")
    )
    with sieve(updates_df.select(TRIP_INSTANCE_KEY)) as prefilter:
        matched_df = filter_by_keys(
            prefilter(existing_df), updates_df.select(*UPDATE_KEY)
        )
        return upsert_latest(updates_df.unionByName(matched_df))


def start_upsert(raw_stream: Stream, warehouse: Warehouse) -> StreamingJob:
    """Start or resume merging a stream of raw updates into ``latest_updates``."""
    updates_df = typed_updates(raw_stream.rows)
    warehouse.create(LATEST_UPDATES, updates_df.schema)

    def process_batch(batch: Batch) -> None:
        merge_updates(warehouse, LATEST_UPDATES, batch.rows)

    return start_job(
        LATEST_UPDATES, Stream(updates_df, raw_stream.policy), warehouse, process_batch
    )
