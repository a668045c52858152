"""Realtime staging: deduplicate the stop update history to the latest update per call."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit

from kerbside.operators.ordered import first_row_per_group
from kerbside.operators.staging import ISO_DATE, CastSpec
from kerbside.settings import Mode, Settings

# trip_id comes first because Spark sorts fastest on a high-cardinality leading column.
UPDATE_KEY = ("trip_id", "start_date", "stop_sequence", "stop_id")
_RECENCY_COLUMNS = (
    "trip_update_timestamp",
    "feed_timestamp",
    "fetched_at",
    "arrival_time",
)

UPDATE_CAST_SPEC = CastSpec((), {"start_date": ISO_DATE})


def fetch_date() -> Column:
    """Return a raw row's local fetch date. The older loader populated only the legacy columns."""
    return coalesce("fetched_date", "ingested_date")


def fetch_time() -> Column:
    """Return a raw row's fetch timestamp."""
    return coalesce("fetched_at", "ingested_at")


def filter_ingested_on(raw: DataFrame, day: date) -> DataFrame:
    """Return the raw rows ingested on the given date."""
    return raw.filter(col("ingested_date") == day)


def filter_fetched_since(raw: DataFrame, day: date) -> DataFrame:
    """Return the raw rows fetched on or after the given local date."""
    fetched = col("fetched_date")
    # Avoid coalesce so that Parquet predicate pushdown can skip older row groups.
    return raw.filter(
        (fetched >= day) | (fetched.isNull() & (col("ingested_date") >= day))
    )


def filter_by_mode(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return the raw rows in scope for the run mode."""
    if settings.mode == Mode.DEMO:
        return filter_ingested_on(raw, settings.demo_day)
    if settings.mode == Mode.LIVE:
        if settings.ingested_on_fetch:
            raw = raw.filter(col("ingested_date") >= settings.local_yesterday)
        return filter_fetched_since(raw, settings.local_yesterday)
    return raw


def typed_updates(raw: DataFrame) -> DataFrame:
    """Validate and cast service dates, and fill in missing fetch times. Supports streaming."""
    fetch_columns = {"fetched_date": fetch_date(), "fetched_at": fetch_time()}
    return UPDATE_CAST_SPEC.typed(raw.withColumns(fetch_columns)).selectExpr(
        "ingested_date",
        "fetched_date",
        "entity_id",
        "trip_id",
        "route_id",
        "direction_id",
        "feed_timestamp",
        "start_date",
        "schedule_relationship",
        "vehicle_id",
        "vehicle_label",
        "trip_update_timestamp",
        "stop_sequence",
        "stop_id",
        "arrival_time",
        "fetched_at",
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per service date, trip, stop sequence and stop.

    Rows are ordered by vehicle time, feed time, fetch time and arrival time, descending with nulls
    last. The remaining columns break ties, so the result is deterministic and can be computed
    incrementally: deduplicating the per-batch results gives the latest update overall.
    """
    tiebreakers = sorted(set(updates.columns) - {*UPDATE_KEY, *_RECENCY_COLUMNS})
    return first_row_per_group(
        updates,
        UPDATE_KEY,
        [desc(column) for column in (*_RECENCY_COLUMNS, *tiebreakers)],
    )


def staged_updates(
    raw: DataFrame, settings: Settings, times_only: bool = False
) -> DataFrame:
    """Build the realtime staging table from the latest updates in the run's scope.

    ``times_only`` keeps the key and timestamps and sets the other columns to null. Those columns
    are used as tiebreakers, so Spark can't prune them even when the caller doesn't read them.
    """
    updates = typed_updates(filter_by_mode(raw, settings))
    selected_columns = (
        (*UPDATE_KEY, *_RECENCY_COLUMNS) if times_only else updates.columns
    )
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in updates.dtypes
        if name not in selected_columns
    }
    return (
        get_latest_updates(updates.drop(*null_columns))
        .withColumns(null_columns)
        .drop("fetched_at")
    )


def rejected_updates(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return the rows in the run's scope whose service date is invalid."""
    return UPDATE_CAST_SPEC.rejected(filter_by_mode(raw, settings))
