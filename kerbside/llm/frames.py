"""DataFrame helpers for memory-bounded Arrow processing and materializing intermediate results."""

import math
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, octet_length

from kerbside.llm.arrays import lengths_to_offsets
from kerbside.sources.storage import pin

MEGABYTE = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def iter_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Yield slices of consecutive strings or lists whose total length is at most ``size``.

    A value longer than ``size`` gets its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``size`` bytes of ``column``."""
    for batch in batches:
        for row_slice in iter_slices(batch[column], size):
            yield batch[row_slice]


def return_freed_memory() -> None:
    """Release unused Arrow and NumPy memory to the operating system.

    Their allocators retain freed memory and Spark keeps idle Python workers alive, so each worker
    would otherwise stay at its peak memory usage for the rest of the application.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def frugal(compute: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """Wrap a grouped map function to release unused memory after each large group."""

    def compute_and_free(group: pa.Table) -> pa.Table:
        result = compute(group)
        if group.get_total_buffer_size() >= MEGABYTE:
            return_freed_memory()
        return result

    return compute_and_free


def batched_arrow_udf(
    compute: Callable[..., pa.Array], return_type: str, size: int = MEGABYTE
) -> Callable[..., Column]:
    """Wrap ``compute`` in an Arrow UDF, batched to about ``size`` bytes of its first argument."""

    def compute_batches(*columns: pa.Array) -> pa.Array:
        slices = iter_slices(columns[0], size)
        return pa.concat_arrays(
            [compute(*(c[row_slice] for c in columns)) for row_slice in slices]
        )

    return arrow_udf(compute_batches, return_type)


class _PickleByValue:
    """Serializes a value and its classes with cloudpickle, which Spark does only for functions."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(df: DataFrame, value: object) -> Broadcast:
    """Broadcast a value of bounded size using the DataFrame's Spark session."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(value))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and delete its shuffle files as soon as it is written.

    Spark would otherwise keep them until its next garbage collection, so large shuffles from
    successive steps would accumulate on the executors' disks.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return pin(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def estimate_bucket_count(docs: DataFrame, bucket_bytes: int) -> int:
    """Estimate the buckets needed to use every core, with at most ``bucket_bytes`` of text each."""
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(total_bytes / bucket_bytes),
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )


def filter_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Filter on ``count`` with the lowest power-of-two threshold that keeps at most ``limit`` rows.

    Unlike a top-N query, this avoids moving rows to a single partition.
    """
    bit_length = length(F.bin("count"))
    histogram = sorted(counts.groupBy(bit_length).count().collect(), reverse=True)
    for num_bits, num_rows in histogram:
        limit -= num_rows
        if limit < 0:
            return counts.filter(bit_length > num_bits)
    return counts
