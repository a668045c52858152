"""Prefilter a large table to the rows that may match a batch's keys, before it is shuffled."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from kerbside.sources.storage import pin, release_pinned

Prefilter = Callable[[DataFrame], DataFrame]

# Hashing keys into a fixed number of buckets bounds the broadcast size regardless of key count.
_NUM_BUCKETS = 1 << 22


@contextmanager
def sieve(keys: DataFrame) -> Iterator[Prefilter]:
    """Yield a shuffle-free filter that keeps every row matching a row of ``keys``.

    False positives are possible, so an exact join must follow. Rows with equal keys are kept or
    dropped together, and matching is null-safe. Filtered DataFrames are only readable inside the
    ``with`` block.
    """
    bucket = pmod(xxhash64(*keys.columns), _NUM_BUCKETS)
    key_buckets = pin(keys.select(bucket.alias("_cell")).distinct())
    try:
        yield lambda df: df.join(
            broadcast(key_buckets), bucket == col("_cell"), "left_semi"
        )
    finally:
        release_pinned(key_buckets)
