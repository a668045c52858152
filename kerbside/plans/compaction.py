"""Compact the raw update history by dropping legacy columns and deduplicating redelivered rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnull, pmod, xxhash64

from kerbside.operators.ordered import MAX_GROUP_ROWS
from kerbside.operators.updates import fetch_date, fetch_time
from kerbside.sources.versions import Layout
from kerbside.sources.warehouse import Warehouse

COMPACTED_UPDATES = "rt_trip_updates_compacted"


def _deduplicate_by_day(
    df: DataFrame, num_buckets: int, num_partitions: int
) -> DataFrame:
    """Deduplicate rows and repartition by fetch date and salt bucket in a single shuffle.

    Rows from the same trip and fetch share most of their values and stay in the same partition.
    """
    salt = pmod(xxhash64("trip_id", "entity_id", "fetched_at"), num_buckets)
    salted_df = df.withColumn("_share", salt).repartition(
        num_partitions, "fetched_date", "_share"
    )
    return salted_df.distinct().drop("_share")


def compact_updates(raw_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the compacted history, partitioned by fetch date, and return daily statistics.

    Only exact duplicates are removed; superseded updates and rows with unparseable dates are kept.
    """
    filled_df = raw_df.withColumns(
        {"fetched_date": fetch_date(), "fetched_at": fetch_time()}
    )
    input_stats_df = raw_df.groupBy(fetch_date().alias("fetched_date")).agg(
        F.count("*").alias("rows_before"),
        count_if(isnull("fetched_date") | isnull("fetched_at")).alias("legacy_rows"),
    )
    rows_per_task = int(raw_df.sparkSession.conf.get(*MAX_GROUP_ROWS))
    row_counts = input_stats_df.agg(F.max("rows_before"), F.sum("rows_before")).first()
    num_buckets, min_tasks = (
        math.ceil((count or 1) / rows_per_task) for count in row_counts
    )
    # Size tasks by row count, not compressed bytes. Extra partitions reduce bucket collisions.
    deduped_df = _deduplicate_by_day(
        filled_df.drop("ingested_date", "ingested_at"), num_buckets, 4 * min_tasks
    )
    layout = Layout(partition_by=("fetched_date",), gather=False)
    compacted_df = warehouse.replace(COMPACTED_UPDATES, deduped_df, layout)
    output_stats_df = compacted_df.groupBy("fetched_date").agg(
        F.count("*").alias("rows_after"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    return input_stats_df.join(output_stats_df, "fetched_date")
