"""Incremental refresh of realtime staging, the realtime fact and the delay mart from messages.

Each batch updates only the affected rows: its trip instances in the staging, fact and delay tables,
and their stop positions in the daily totals and the mart. Every step replaces rows by key, so
reprocessing a batch is idempotent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, every, lit

from kerbside.operators import facts, marts
from kerbside.operators.facts import TRIP_INSTANCE_KEY
from kerbside.operators.frames import filter_by_keys, date_range_filter
from kerbside.operators.marts import ROUTE_POSITION
from kerbside.operators.sieve import Prefilter, sieve
from kerbside.operators.updates import typed_updates
from kerbside.sources.storage import pin, release_pinned
from kerbside.sources.streams import Stream
from kerbside.sources.versions import Layout
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming import upsert
from kerbside.streaming.consumer import TRIP_UPDATES, Clock, local_now, store_messages
from kerbside.streaming.jobs import Batch, StreamingJob, start_job

CURRENT_STAGING = "current_rt_updates"
CURRENT_FACT = "current_fact_rt_updates"
CURRENT_DELAYS = "current_stop_delays"
CURRENT_TOTALS = "current_delay_totals"
CURRENT_MART = "current_delay_propagation"

_DAY_POSITION_KEY = ("start_date", *ROUTE_POSITION)
_START_DATE_LAYOUT = Layout(partition_by=("start_date",), gather=False)
_STAGING_LAYOUT = Layout(partition_by=upsert.PARTITION_COLUMNS, gather=False)
_HISTORY = "history"


def _get_affected_positions(old_delays: DataFrame, new_delays: DataFrame) -> DataFrame:
    """Return each day's positions in either input, flagged ``vacated`` if only in the old one."""
    old_keys = old_delays.select(*_DAY_POSITION_KEY, lit(True).alias("vacated"))
    new_keys = new_delays.select(*_DAY_POSITION_KEY, lit(False).alias("vacated"))
    return (
        old_keys.union(new_keys)
        .groupBy(*_DAY_POSITION_KEY)
        .agg(every("vacated").alias("vacated"))
    )


def _update_mart(
    warehouse: Warehouse,
    delays: DataFrame,
    instance_keys: DataFrame,
    date_filter: Column,
    filter_instances: Prefilter,
) -> None:
    """Replace the delays of the given trip instances and re-aggregate the affected positions."""
    revision = warehouse.versions(CURRENT_DELAYS).revision(
        delays, TRIP_INSTANCE_KEY, _START_DATE_LAYOUT, instance_keys
    )
    existing_delays = warehouse.read_or_empty(CURRENT_DELAYS, revision.rows)
    affected_keys = pin(
        _get_affected_positions(filter_instances(existing_delays), revision.rows)
    )
    # Only vacated keys can end up without a row. Clearing the others would write each key twice.
    vacated_keys = affected_keys.filter("vacated")

    positions = affected_keys.select(*ROUTE_POSITION)
    with sieve(positions) as prefilter:
        affected_delays = filter_by_keys(
            prefilter(existing_delays.filter(date_filter)),
            affected_keys.select(*_DAY_POSITION_KEY),
            repeats=False,
        )
        unchanged_delays = filter_by_keys(
            affected_delays, instance_keys, "left_anti", repeats=False
        )
        totals = marts.aggregate_delay_totals(
            unchanged_delays.union(revision.rows), "start_date"
        )
        warehouse.upsert(
            CURRENT_TOTALS, totals, _DAY_POSITION_KEY, cleared=vacated_keys
        )
        all_daily_totals = filter_by_keys(
            prefilter(warehouse.read(CURRENT_TOTALS)), positions
        )
        warehouse.upsert(
            CURRENT_MART,
            marts.compute_delay_means(all_daily_totals),
            ROUTE_POSITION,
            cleared=vacated_keys,
        )
    # Commit last, because a retry must still see the trip instances' previous positions.
    revision.commit()
    release_pinned(affected_keys)


def _update_fact(
    warehouse: Warehouse, events: DataFrame, zone: str, staged_df: DataFrame
) -> DataFrame:
    """Replace trip instances' fact rows, given all their staged updates; return their delays."""
    fact_df = facts.fact_rt_updates(staged_df.drop("fetched_at"), events, zone)
    fact_df = warehouse.upsert(
        CURRENT_FACT, fact_df, TRIP_INSTANCE_KEY, _STAGING_LAYOUT
    )
    return facts.trip_stop_delays(fact_df)


def _create_tables(
    warehouse: Warehouse, events: DataFrame, zone: str, updates_df: DataFrame
) -> None:
    """Run the initial load, which is usually the full history and has no existing rows to merge."""
    staged_df = upsert.merge_updates(warehouse, CURRENT_STAGING, updates_df)
    delays = _update_fact(warehouse, events, zone, staged_df)
    delays = warehouse.upsert(
        CURRENT_DELAYS, delays, TRIP_INSTANCE_KEY, _START_DATE_LAYOUT
    )
    totals = marts.aggregate_delay_totals(delays, "start_date")
    totals = warehouse.upsert(CURRENT_TOTALS, totals, _DAY_POSITION_KEY)
    warehouse.upsert(CURRENT_MART, marts.compute_delay_means(totals), ROUTE_POSITION)


def apply_updates(
    warehouse: Warehouse, events: DataFrame, zone: str, raw_df: DataFrame
) -> None:
    """Apply a batch of raw updates to the staging, fact and mart tables."""
    updates_df = typed_updates(raw_df)
    if not warehouse.has(CURRENT_STAGING):
        _create_tables(warehouse, events, zone, updates_df)
        return
    if warehouse.has(CURRENT_MART) and updates_df.isEmpty():
        return
    instance_keys = pin(updates_df.select(TRIP_INSTANCE_KEY).distinct())
    date_filter = date_range_filter(instance_keys, "start_date")
    with sieve(instance_keys) as instance_prefilter, sieve(
        instance_keys.select("trip_id")
    ) as trip_prefilter:

        def filter_instances(df: DataFrame) -> DataFrame:
            return filter_by_keys(
                instance_prefilter(df.filter(date_filter)), instance_keys, repeats=False
            )

        staged_df = upsert.merge_updates(
            warehouse, CURRENT_STAGING, updates_df, filter_instances
        )
        delays = _update_fact(warehouse, trip_prefilter(events), zone, staged_df)
        _update_mart(warehouse, delays, instance_keys, date_filter, filter_instances)
    release_pinned(instance_keys)


def start_refresh(
    messages: Stream,
    history: DataFrame,
    read_events: Callable[[], DataFrame],
    warehouse: Warehouse,
    zone: str,
    clock: Clock = local_now,
) -> StreamingJob:
    """Start or resume the refresh job. ``history`` is backfilled only on the first start.

    Args:
        messages: Stream of messages from any topics; only trip updates are processed.
        history: Previously loaded raw updates.
        read_events: Reads the stored ``fact_stop_events``. Called for every batch, so trip
            instances reported after a rebuild are compared with the new timetable.
    """

    def update_tables(raw_df: DataFrame) -> None:
        apply_updates(warehouse, read_events(), zone, raw_df)

    def process_batch(batch: Batch) -> None:
        store_messages(TRIP_UPDATES, warehouse, clock, batch, also=update_tables)

    TRIP_UPDATES.open_table(warehouse)
    if warehouse.note(_HISTORY) != "absorbed":
        update_tables(history)
        warehouse.set_note(_HISTORY, "absorbed")
    update_stream = Stream(
        messages.rows.filter(col("topic") == TRIP_UPDATES.name), messages.policy
    )
    return start_job(
        "refresh", update_stream, warehouse, process_batch, TRIP_UPDATES.count_rows
    )
