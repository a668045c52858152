"""Limit the input split size of file scans.

Parquet compresses repetitive rows, such as realtime updates, to a few bytes each. Spark's default
128 MB split then expands to gigabytes, which a sort before the first shuffle must hold in memory
or spill to disk.
"""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_SIZE = "16m"

# Per-session reference count of the contexts using the reduced split size.
_ACTIVE_CONTEXTS: Counter[str] = Counter()
_LOCK = Lock()


@contextmanager
def short_scans(spark: SparkSession) -> Iterator[None]:
    """Reduce the input split size for actions that run inside this context.

    An explicitly configured split size is never overridden. Contexts may overlap, including across
    threads; the last one to exit restores the session configuration.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _LOCK:
        if (
            acquired := session_id in _ACTIVE_CONTEXTS
            or spark.conf.get(_SPLIT_SIZE_KEY, None) is None
        ):
            spark.conf.set(_SPLIT_SIZE_KEY, _SMALL_SPLIT_SIZE)
            _ACTIVE_CONTEXTS[session_id] += 1
    try:
        yield
    finally:
        if acquired:
            with _LOCK:
                _ACTIVE_CONTEXTS[session_id] -= 1
                if not _ACTIVE_CONTEXTS[session_id]:
                    del _ACTIVE_CONTEXTS[session_id]
                    spark.conf.unset(_SPLIT_SIZE_KEY)
