"""Live delay board: reported delay per route in five-minute windows.

All metrics are mergeable, so each batch appends partial aggregates that are combined on read. No
streaming state is needed, however late the data arrives. Joining within the batch also keeps
adaptive query execution enabled (stateful streams disable it), so reports for a skewed stop event
key are split across tasks.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from kerbside.functions.clock import parse_clock_seconds, delay_minutes
from kerbside.operators.facts import STOP_EVENT_KEY
from kerbside.operators.punctuality import LATE_AFTER_MINUTES
from kerbside.operators.updates import typed_updates
from kerbside.sources.storage import pin, release_pinned
from kerbside.sources.streams import Stream
from kerbside.sources.warehouse import Warehouse
from kerbside.streaming.jobs import Batch, StreamingJob, start_job

_TOTALS_TABLE = "route_delay_totals"


def _scheduled_arrivals(stop_times: DataFrame) -> DataFrame:
    earliest_arrival = F.min(parse_clock_seconds(col("arrival_time"))).alias("due")
    return (
        stop_times.groupBy(STOP_EVENT_KEY)
        .agg(earliest_arrival)
        .filter("due IS NOT NULL")
    )


def _window_totals(reports: DataFrame, schedule: DataFrame, zone: str) -> DataFrame:
    delay = delay_minutes(col("arrival_time"), col("start_date"), col("due"), zone)
    return (
        reports.join(schedule, STOP_EVENT_KEY)
        .withColumn("delay", delay)
        .groupBy("route_id", window("fetched_at", "5 minutes"))
        .agg(
            count("*").alias("reports"),
            count_if(col("delay") > LATE_AFTER_MINUTES).alias("late_reports"),
            F.sum(col("delay").cast("double")).alias("total_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def start_delay_board(
    raw_stream: Stream,
    read_stop_times: Callable[[], DataFrame],
    warehouse: Warehouse,
    zone: str,
) -> StreamingJob:
    """Start or resume the job that joins raw updates to the timetable's ``known_calls``.

    ``read_stop_times`` is called for every batch, so each batch uses the current timetable.
    """
    reports = (
        typed_updates(raw_stream.rows)
        .filter("arrival_time IS NOT NULL AND start_date IS NOT NULL")
        .select(*STOP_EVENT_KEY, "route_id", "start_date", "arrival_time", "fetched_at")
    )
    warehouse.create(
        _TOTALS_TABLE,
        _window_totals(reports, _scheduled_arrivals(read_stop_times()), zone).schema,
    )

    def write_batch(batch: Batch) -> None:
        stop_times = read_stop_times().join(
            batch.rows.select("trip_id").distinct(), "trip_id", "left_semi"
        )
        schedule = pin(_scheduled_arrivals(stop_times))
        warehouse.add_load(
            _TOTALS_TABLE, _window_totals(batch.rows, schedule, zone), batch.load_id
        )
        release_pinned(schedule)

    return start_job(
        _TOTALS_TABLE, Stream(reports, raw_stream.policy), warehouse, write_batch
    )


def read_route_delays(warehouse: Warehouse) -> DataFrame:
    """Return the current delay metrics, with one row per route and fetch-time window."""
    return (
        warehouse.read(_TOTALS_TABLE)
        .groupBy("route_id", col("window.start").alias("window_start"))
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("late_reports").alias("late_reports"),
            (F.sum("total_delay") / F.sum("reports")).alias("mean_delay_mins"),
            F.max("max_delay").alias("max_delay_mins"),
        )
    )
