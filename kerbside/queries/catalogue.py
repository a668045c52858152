"""Registry of built-in queries, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.queries import analytics, dashboard, ingestion, live, quality, warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingestion, warehouse, dashboard, quality, analytics, live)
    for name, function in vars(module).items()
    if getattr(function, "__module__", None) == module.__name__
    and not name.startswith("_")
}
