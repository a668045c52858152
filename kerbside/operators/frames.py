"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    inline,
    isnull,
    lit,
    struct,
    unix_date,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, how: str = "left_semi", repeats: bool = True
) -> DataFrame:
    """Filter ``df`` with a null-safe join (a semi join by default) on all columns of ``keys``.

    ``repeats`` deduplicates the keys first. This is an optimisation; the result is the same.
    """
    join_key = struct(*keys.columns)
    lookup = keys.select(join_key.alias("_key"))
    lookup = lookup.distinct() if repeats else lookup
    return df.withColumn("_key", join_key).join(lookup, "_key", how).drop("_key")


def repartition_by_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``columns``, using a row hash as a tie-breaker."""
    # The hash lets a hot key be split across partitions.
    return df.repartitionByRange(*columns, F.hash(*df.columns))


def get_date_range(df: DataFrame, column: str) -> tuple[Column, Column, bool]:
    """Return a column's min and max dates as literals, and whether it contains nulls."""
    bound_exprs = F.min(unix_date(column)), F.max(unix_date(column))
    *bounds, has_nulls = df.agg(*bound_exprs, F.max(isnull(column))).first()
    min_date, max_date = (
        date_from_unix_date(lit(bound).cast("int")) for bound in bounds
    )
    return min_date, max_date, bool(has_nulls)


def date_range_filter(df: DataFrame, column: str) -> Column:
    """Build a partition-pruning predicate covering the column's date range and any nulls."""
    min_date, max_date, has_nulls = get_date_range(df, column)
    return col(column).between(min_date, max_date) | (isnull(column) & has_nulls)


def create_literal_frame(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from literal rows, such as those a report must always include."""
    structs = [struct(*map(lit, row)) for row in rows]
    return spark.range(0, 1, 1, 1).select(inline(array(*structs))).toDF(*columns)
