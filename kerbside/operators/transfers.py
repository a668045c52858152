"""Transfer reliability: how often delays cause missed connections between routes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lag,
    pmod,
    shiftright,
    sort_array,
    struct,
    try_divide,
    unix_date,
)

from kerbside.functions.documents import evaluate_once
from kerbside.functions.instants import seconds_between
from kerbside.operators.facts import STOP_EVENT_KEY
from kerbside.operators.ordered import top_n_per_group
from kerbside.operators.supply import service_dates
from kerbside.sources.storage import pin

# A connection must be scheduled 2 to 30 minutes (inclusive) after the feeder arrival.
MIN_TRANSFER_SECONDS = 120
MAX_WAIT_SECONDS = 1800

# Dates are bucketed into 64-day periods so that a service's active days fit in one bitmask.
_PERIOD_BITS = 6
# Must be at least the maximum wait, so that a call is reachable from at most two time slots.
_SLOT_SECONDS = 2 * MAX_WAIT_SECONDS

_CALL_PERIOD_KEY = [*STOP_EVENT_KEY, "period"]
_SLOT_KEY = ["stop_id", "period", "slot"]


def _bucket_by_period(df: DataFrame, date_column: str) -> DataFrame:
    """Replace a date column with its ``period`` and its ``day`` offset within that period."""
    epoch_day = unix_date(date_column)
    period_columns = {
        "period": shiftright(epoch_day, _PERIOD_BITS),
        "day": pmod(epoch_day, 1 << _PERIOD_BITS),
    }
    return df.withColumns(period_columns).drop(date_column)


def _calls_by_period(
    events: DataFrame, dates: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Return one row per call and period, with its active ``days`` bitmask and ``reports``."""
    service_day_masks = (
        _bucket_by_period(dates, "service_date")
        .groupBy("service_id", "period")
        .agg(expr("bit_or(shiftleft(1L, day))").alias("days"))
    )
    reports = (
        arrivals.repartition(*_CALL_PERIOD_KEY)
        .groupBy(_CALL_PERIOD_KEY)
        .agg(collect_list(struct("day", "actual_arrival_time")).alias("reports"))
    )
    return (
        events.filter("route_id IS NOT NULL AND stop_sequence IS NOT NULL")
        .selectExpr(
            *STOP_EVENT_KEY,
            "service_id",
            "route_id AS to_route_id",
            "scheduled_arrival_seconds AS due",
        )
        .filter("due IS NOT NULL")
        .join(pin(service_day_masks), "service_id")
        .join(reports, _CALL_PERIOD_KEY, "left")
    )


def _build_departure_boards(calls: DataFrame) -> DataFrame:
    """Collect a sorted array of reachable calls per stop, period, time slot and route.

    A feeder excludes only its own trip, so two trips per scheduled second and day bitmask are
    enough. This bounds the array size.
    """
    wait_bounds = (MAX_WAIT_SECONDS, MIN_TRANSFER_SECONDS)
    slots = array(
        *(expr(f"(due - {wait}) div {_SLOT_SECONDS}") for wait in wait_bounds)
    )
    group_key = [*_SLOT_KEY, "to_route_id", "due", "days"]
    order = ["trip_id", "stop_sequence"]
    distinct_trips = (
        calls.withColumn("slot", explode(array_distinct(slots)))
        .repartition(*_SLOT_KEY)
        .withColumn(
            "before", lag("trip_id").over(Window.partitionBy(group_key).orderBy(order))
        )
        .filter("before IS DISTINCT FROM trip_id")
    )
    sorted_calls = sort_array(collect_list(struct("due", *order, "days", "reports")))
    top_trips = top_n_per_group(distinct_trips, group_key, order, 2, "rank")
    return top_trips.groupBy(*_SLOT_KEY, "to_route_id").agg(sorted_calls.alias("calls"))


def transfer_reliability(
    arrivals: DataFrame, events: DataFrame, services: DataFrame
) -> DataFrame:
    """Count scheduled, observed and missed connections per stop and route pair.

    Each reported arrival (one per run and stop position) connects with the first eligible call of
    every other route at its stop. It joins to one array per route rather than to individual calls.
    A connection is missed if the gap between the reported arrivals is below the minimum transfer
    time. The arrays include those reports, so connections are counted without being shuffled.
    """
    time_columns = ("scheduled_arrival_seconds", "actual_arrival_time")
    arrivals = pin(
        arrivals.select("start_date", *STOP_EVENT_KEY, "route_id", *time_columns)
    )
    dates = service_dates(services, arrivals.selectExpr("start_date AS service_date"))
    arrivals = _bucket_by_period(arrivals, "start_date")
    is_eligible = (
        f"c.due - scheduled_arrival_seconds BETWEEN {MIN_TRANSFER_SECONDS} AND {MAX_WAIT_SECONDS}"
        " AND getbit(c.days, day) = 1 AND c.trip_id != trip_id"
    )
    onward_arrival = expr(
        "get(filter(onward.reports, r -> r.day = day), 0).actual_arrival_time"
    )
    margin = seconds_between(col("actual_arrival_time"), onward_arrival)
    return (
        arrivals.withColumn(
            "slot", expr(f"scheduled_arrival_seconds div {_SLOT_SECONDS}")
        )
        .join(
            _build_departure_boards(_calls_by_period(events, dates, arrivals)),
            _SLOT_KEY,
        )
        .filter("route_id != to_route_id")
        .withColumn(
            "onward", explode(expr(f"slice(filter(calls, c -> {is_eligible}), 1, 1)"))
        )
        .withColumn("margin", evaluate_once(margin))
        .groupBy("stop_id", col("route_id").alias("from_route_id"), "to_route_id")
        .agg(
            count("*").alias("connections"),
            count("margin").alias("observed"),
            count_if(col("margin") < MIN_TRANSFER_SECONDS).alias("missed"),
        )
        .withColumn("missed_share", try_divide("missed", "observed"))
    )
