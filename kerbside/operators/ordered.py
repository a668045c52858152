"""Skew-tolerant lag, lead, running aggregates and rankings.

A window function sends each group to one task. That is the fastest plan for small groups, but a
bottleneck when one trip, feed or route holds a large share of the rows. These operators give the
same results in both cases: a large group is split into consecutive chunks, the window runs on the
chunks in parallel, and only one or two rows per chunk are shuffled to combine the results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from kerbside.operators.frames import repartition_by_range, union_all
from kerbside.sources.storage import pin, release_pinned

Order = Sequence[Column | str]
# A column, or the names of columns to combine into a struct.
Value = Column | Sequence[str]
Aggregate = Callable[[Column], Column]

# Spark config key and default for the maximum rows of one group that a task should sort.
MAX_GROUP_ROWS = ("spark.kerbside.maxGroupRows", "250000")

# Range-partitioned tasks get this fraction of the row limit: they sort the rows again, with the
# lag/lead columns added, while still holding the first sort's buffer.
_MAX_RANGE_FRACTION = 1 / 4

_CHUNK_COLUMN = "_chunk"
_COPY_COLUMN = "_copy"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows that are grouped by ``keys`` and ordered within each group.

    Attributes:
        whole: Groups that each fit in a single task.
        chunked: The remaining groups, with a chunk id that is non-decreasing in sort order and a
            tie-breaker id for duplicate rows.
        ranged_by: Columns by which results are range-partitioned. They are constant within each
            group of ``whole``, which is already partitioned this way.
    """

    keys: Sequence[str]
    order: Order
    whole: DataFrame | None = None
    chunked: DataFrame | None = None
    ranged_by: Sequence[str] = ()

    def with_previous(self, name: str, value: Value) -> DataFrame:
        """Add the previous row's ``value``; it or its fields are null in a group's first row."""
        return self._with_neighbour(name, value, 1)

    def with_next(self, name: str, value: Value) -> DataFrame:
        """Add the next row's ``value``; it or its fields are null in a group's last row."""
        return self._with_neighbour(name, value, -1)

    def with_position(self, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.with_running(name, lit(1).cast("bigint"), F.sum)

    def with_running(self, name: str, value: Column, agg_func: Aggregate) -> DataFrame:
        """Add a running aggregate of ``value`` from a group's first row to the current row.

        ``agg_func`` must be able to merge its own partial results, as sum, min and max can.
        """
        parts = []
        if self.whole is not None:
            window = self._window(*self.ranged_by)
            parts.append(
                self.whole.withColumn(
                    name, agg_func(value).over(_cumulative_window(window))
                )
            )
        if self.chunked is not None:
            parts.append(
                self._ranged(self._running_across_chunks(name, value, agg_func))
            )
        return union_all(parts)

    def _with_neighbour(self, name: str, value: Value, offset: int) -> DataFrame:
        parts = []
        if self.whole is not None:
            window = self._window(*self.ranged_by)
            parts.append(self.whole.withColumn(name, _lag_value(value, offset, window)))
        if self.chunked is not None:
            parts.append(
                self._ranged(self._neighbour_across_chunks(name, value, offset))
            )
        return union_all(parts)

    def _ranged(self, df: DataFrame) -> DataFrame:
        return repartition_by_range(df, self.ranged_by) if self.ranged_by else df

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def _strict_window(self, *extra_keys: str) -> WindowSpec:
        return self._window(*extra_keys).orderBy(*self.order, _COPY_COLUMN)

    def _running_across_chunks(
        self, name: str, value: Column, agg_func: Aggregate
    ) -> DataFrame:
        """Compute a running aggregate, seeding each chunk with the aggregate of earlier chunks."""
        df = self.chunked.withColumn(name, value)
        agg_expr = agg_func(col(name))
        group_window = Window.partitionBy(*self.keys).orderBy(_CHUNK_COLUMN)
        seed_rows = (
            df.groupBy(*self.keys, _CHUNK_COLUMN)
            .agg(agg_expr.alias(name))
            .withColumn(
                name,
                agg_expr.over(group_window.rowsBetween(Window.unboundedPreceding, -1)),
            )
            .withColumn("_carried", lit(True))
        )
        seed_first_window = self._window(_CHUNK_COLUMN).orderBy(
            desc("_carried"), *self.order
        )
        return (
            union_all([df, seed_rows])
            .withColumn(name, agg_expr.over(_cumulative_window(seed_first_window)))
            .filter("_carried IS NULL")
            .drop(_CHUNK_COLUMN, _COPY_COLUMN, "_carried")
        )

    def _neighbour_across_chunks(
        self, name: str, value: Value, offset: int
    ) -> DataFrame:
        """Compute lag/lead per chunk, then fill the gaps using the boundary rows of all chunks."""
        chunk_window = self._strict_window(_CHUNK_COLUMN)
        flagged = self.chunked.withColumns(
            {
                name: _lag_value(value, offset, chunk_window),
                "_seeks": lag(lit(1), offset).over(chunk_window).isNull(),
                "_offers": lag(lit(1), -offset).over(chunk_window).isNull(),
            }
        )
        boundary_rows = (
            flagged.filter("_seeks OR _offers")
            .withColumn(name, _lag_value(value, offset, self._strict_window()))
            .filter("_seeks")
        )
        result = flagged.filter("NOT _seeks").unionByName(boundary_rows)
        return result.drop(_CHUNK_COLUMN, _COPY_COLUMN, "_seeks", "_offers")


def _lag_value(value: Value, offset: int, window: WindowSpec) -> Column:
    if isinstance(value, Column):
        return lag(value, offset).over(window)
    # Lag each field separately: a struct would be built first and shuffled with its source columns.
    return struct(*(lag(column, offset).over(window).alias(column) for column in value))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _group_sizes(
    labelled: DataFrame, max_task_rows: int, ranged_by: Sequence[str]
) -> DataFrame:
    """Count each group's rows and flag whether it fits in one task and one range partition."""
    sizes = labelled.groupBy("_group", *ranged_by).count()
    fits_in_task = col("count") <= max_task_rows
    if ranged_by:
        sizes = sizes.groupBy("_group").agg(
            F.sum("count").alias("count"), count("*").alias("places")
        )
        fits_in_task &= col("places") == 1
    return sizes.withColumn("fits", fits_in_task)


def group_by_measured_size(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    thin: Callable[[DataFrame], DataFrame] | None = None,
    ranged_by: Sequence[str] = (),
) -> OrderedGroups:
    """Prepare ``df`` for window operations by counting group sizes and chunking oversized groups.

    ``df`` should be materialised or cheap to recompute. Only exact duplicates may tie in
    ``order``; all of them are kept. ``thin`` first filters rows within groups, as
    ``first_row_per_group`` does on a finer key. For groups that fit in a task, it shares the
    window's shuffle.

    With ``ranged_by``, results are range-partitioned by those columns, ready for a clustered write.
    This also shares the window's shuffle, except for groups that are large or vary in those columns.
    """
    spark = df.sparkSession
    max_task_rows = int(spark.conf.get(*MAX_GROUP_ROWS))
    if ranged_by:
        max_task_rows = math.ceil(max_task_rows * _MAX_RANGE_FRACTION)
    labelled = df.withColumn("_group", xxhash64(lit(0), *keys))
    sizes = _group_sizes(labelled, max_task_rows, ranged_by)
    whole_count, large_count = sizes.selectExpr(
        "sum(if(fits, count, 0))", "sum(if(fits, 0, count))"
    ).first()
    whole_df, chunked_df = df, None
    if large_count:
        oversized_groups = pin(sizes.filter("NOT fits").select("_group"))
        whole_df, large_df = (
            labelled.join(oversized_groups, "_group", how).drop("_group")
            for how in ("anti", "semi")
        )
        large_df = thin(large_df) if thin else large_df
        large_df = pin(large_df.withColumn(_COPY_COLUMN, monotonically_increasing_id()))
        partitioned_df = large_df.repartitionByRange(
            math.ceil(large_count / max_task_rows), *keys, *order, _COPY_COLUMN
        )
        # Range bounds are sampled, so materialise the rows to give every reader the same chunks.
        chunked_df = pin(partitioned_df.withColumn(_CHUNK_COLUMN, spark_partition_id()))
        release_pinned(large_df)
    if thin:
        whole_df = thin(whole_df.repartition(*keys))
    if ranged_by and whole_count:
        num_partitions = max(
            math.ceil(whole_count / max_task_rows),
            spark.sparkContext.defaultParallelism,
        )
        whole_df = whole_df.repartitionByRange(num_partitions, *ranged_by, *keys)
    return OrderedGroups(keys, order, whole_df, chunked_df, ranged_by)


def group_by_chunk_expr(
    df: DataFrame, keys: Sequence[str], order: Order, chunk: Column | None = None
) -> OrderedGroups:
    """Prepare any DataFrame for window operations, optionally chunked by an expression.

    ``chunk``, such as the hour of a timestamp, must be non-decreasing in sort order and have a
    bounded number of rows per value; ``order`` must then have no ties within a group. Without
    ``chunk``, the DataFrame is materialised and chunked by group size.
    """
    if chunk is None:
        return group_by_measured_size(pin(df), keys, order)
    return OrderedGroups(
        keys,
        order,
        chunked=df.withColumns({_CHUNK_COLUMN: chunk, _COPY_COLUMN: lit(0)}),
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each group to ``n`` rows per task before the shuffle, so skew is not a problem.
    """
    if not keys:
        df = df.orderBy(*order).limit(n)
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )


def first_row_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order, 1, "_rank").drop("_rank")
