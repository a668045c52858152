"""Fact tables: scheduled stop events, route segments and realtime delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, shiftright, try_divide

from kerbside.functions import clock
from kerbside.operators import ordered
from kerbside.operators.dimensions import ROUTE_DETAIL_COLUMNS
from kerbside.operators.frames import repartition_by_range

STOP_EVENT_KEY = ["trip_id", "stop_sequence", "stop_id"]
TRIP_INSTANCE_KEY = ["trip_id", "start_date"]

_TRIP_DETAIL_COLUMNS = (
    "route_id",
    "service_id",
    "shape_id",
    "direction_id",
    *ROUTE_DETAIL_COLUMNS,
)
_STOP_DETAIL_COLUMNS = ("stop_name", "stop_lat", "stop_lon", "lga_name")
_SCHEDULE_DETAIL_COLUMNS = (
    "route_short_name",
    "route_type",
    "route_type_name",
    "stop_name",
    "scheduled_arrival_seconds",
)
SCHEDULE_COLUMNS = (*STOP_EVENT_KEY, *_SCHEDULE_DETAIL_COLUMNS)
_ARRIVAL_COLUMNS = (
    "start_date",
    *STOP_EVENT_KEY,
    "stop_name",
    "route_id",
    "route_short_name",
    "direction_id",
    "scheduled_arrival_seconds",
    "actual_arrival_time",
    "trip_update_timestamp",
    "delay_minutes",
)


def fact_stop_events(
    stop_times: DataFrame,
    trips: DataFrame,
    stops: DataFrame,
    day_parts: tuple[clock.DayPart, ...] = clock.DAY_PARTS,
    ranged_by: Sequence[str] = (),
) -> DataFrame:
    """Build the scheduled stop events of known trips, with stop details where available.

    If ``ranged_by`` is given, the output is range-partitioned by those columns. Times are then
    parsed after that final shuffle, so no shuffle carries both the raw and the parsed values.
    """
    departure = col("departure_time")
    seconds_columns = {
        "scheduled_arrival_seconds": clock.parse_clock_seconds(col("arrival_time")),
        "scheduled_departure_seconds": clock.parse_clock_seconds(departure),
    }
    hour = clock.parse_clock_hour(departure, col("scheduled_departure_seconds"))

    def join_dimensions(df: DataFrame) -> DataFrame:
        # Trips scale with stop times, so use a sort-merge join. Do it last so that per-trip work
        # reuses its partitioning and range bounds are sampled from the shuffle without a rescan.
        joined = df.join(stops, "stop_id", "left").join(trips.hint("merge"), "trip_id")
        return joined.select(*df.columns, *_TRIP_DETAIL_COLUMNS, *_STOP_DETAIL_COLUMNS)

    if ranged_by:
        events = repartition_by_range(
            join_dimensions(stop_times), ranged_by
        ).withColumns(seconds_columns)
    else:
        events = join_dimensions(stop_times.withColumns(seconds_columns))
    return (
        events.withColumn("departure_hour", hour)
        .withColumn(
            "departure_time_bucket", clock.time_bucket(col("departure_hour"), day_parts)
        )
        .selectExpr(
            "trip_id",
            "stop_id",
            "stop_sequence",
            *_TRIP_DETAIL_COLUMNS,
            *_STOP_DETAIL_COLUMNS,
            "arrival_time",
            "departure_time",
            "scheduled_arrival_seconds",
            "scheduled_departure_seconds",
            "departure_hour",
            "departure_time_bucket",
            "shape_dist_traveled",
        )
    )


def speed_kmh(distance_km: Column, seconds: Column) -> Column:
    """Return the speed in kilometres per hour, or null if the duration is zero."""
    return try_divide(distance_km, seconds) * 3600


def _order_events_by_trip(
    events: DataFrame, ranged_by: Sequence[str]
) -> ordered.OrderedGroups:
    leading_columns = ["stop_sequence", "scheduled_departure_seconds"]
    sort_columns = leading_columns + sorted(
        set(events.columns) - {"trip_id", *leading_columns}
    )
    # Duplicate rows share a stop, so they never form a segment with each other.
    return ordered.group_by_measured_size(
        events, ["trip_id"], sort_columns, ranged_by=ranged_by
    )


def pair_consecutive_stops(
    events: DataFrame, ranged_by: Sequence[str] = ()
) -> DataFrame:
    """Pair each materialised stop event with the next in its trip, dropping same-stop pairs."""
    stop_columns = ("stop_id", *_STOP_DETAIL_COLUMNS)
    event_columns = (
        *stop_columns,
        "stop_sequence",
        "shape_dist_traveled",
        "scheduled_arrival_seconds",
    )
    return (
        _order_events_by_trip(events, ranged_by)
        .with_next("next", event_columns)
        .selectExpr(
            "trip_id",
            *_TRIP_DETAIL_COLUMNS,
            "stop_sequence AS from_stop_sequence",
            "next.stop_sequence AS to_stop_sequence",
            *(f"{column} AS from_{column}" for column in stop_columns),
            *(f"next.{column} AS to_{column}" for column in stop_columns),
            "scheduled_departure_seconds",
            "next.scheduled_arrival_seconds",
            "departure_hour",
            "departure_time_bucket",
            "shape_dist_traveled AS from_shape_dist_traveled",
            "next.shape_dist_traveled AS to_shape_dist_traveled",
            "next.shape_dist_traveled - shape_dist_traveled AS segment_distance_km",
            "next.scheduled_arrival_seconds - scheduled_departure_seconds"
            " AS scheduled_travel_time_seconds",
        )
        .filter("from_stop_id != to_stop_id")
    )


def fact_route_segments(events: DataFrame, ranged_by: Sequence[str] = ()) -> DataFrame:
    """Build segments from consecutive stop events with positive distance and travel time.

    Events are paired before filtering, so an invalid segment is dropped rather than bridged.
    ``ranged_by`` lists trip-level columns, such as the route, to range-partition the output by.
    """
    distance_km = col("segment_distance_km")
    seconds = col("scheduled_travel_time_seconds")
    valid_segments = pair_consecutive_stops(events, ranged_by).filter(
        (distance_km > 0) & (seconds > 0)
    )
    return valid_segments.withColumn(
        "scheduled_speed_kmh", speed_kmh(distance_km, seconds)
    )


def select_schedule_columns(events: DataFrame) -> DataFrame:
    """Select the stop event columns needed to compare realtime updates with the schedule."""
    return events.selectExpr(*SCHEDULE_COLUMNS)


def fact_rt_updates(updates: DataFrame, events: DataFrame, zone: str) -> DataFrame:
    """Join staged updates to the schedule and compute delays, keeping unmatched updates."""
    renamed_updates = updates.withColumnRenamed("arrival_time", "actual_arrival_time")
    scheduled_arrival = (col("start_date"), col("scheduled_arrival_seconds"))
    return (
        renamed_updates.filter("trip_id IS NOT NULL AND stop_id IS NOT NULL")
        .join(select_schedule_columns(events), STOP_EVENT_KEY, "left")
        .selectExpr(*renamed_updates.columns, *_SCHEDULE_DETAIL_COLUMNS)
        .withColumns(
            {
                "scheduled_arrival_datetime": clock.scheduled_datetime(
                    *scheduled_arrival
                ),
                "delay_minutes": clock.delay_minutes(
                    col("actual_arrival_time"), *scheduled_arrival, zone
                ),
            }
        )
    )


def group_arrivals_by_run(arrivals: DataFrame) -> ordered.OrderedGroups:
    """Group arrivals by run in stop order. Rows must be unique per run and stop sequence."""
    sequence_bucket = shiftright("stop_sequence", 12)
    return ordered.group_by_chunk_expr(
        arrivals, TRIP_INSTANCE_KEY, ["stop_sequence"], chunk=sequence_bucket
    )


def measured_arrivals(rt_facts: DataFrame) -> DataFrame:
    """Filter to updates with a known delay and select the columns ``run_arrivals`` needs."""
    measured = rt_facts.filter(
        "actual_arrival_time IS NOT NULL AND delay_minutes IS NOT NULL"
    )
    return measured.selectExpr(*_ARRIVAL_COLUMNS, "feed_timestamp")


def run_arrivals(rt_facts: DataFrame) -> DataFrame:
    """Return the latest reported delay for each run and stop sequence."""
    dedup_order = [
        desc("trip_update_timestamp"),
        desc("feed_timestamp"),
        "stop_id",
        "scheduled_arrival_seconds",
        "route_short_name",
        "stop_name",
    ]
    measured = measured_arrivals(rt_facts)
    return ordered.first_row_per_group(
        measured, [*TRIP_INSTANCE_KEY, "stop_sequence"], dedup_order
    ).select(*_ARRIVAL_COLUMNS)


def trip_stop_delays(rt_facts: DataFrame) -> DataFrame:
    """Return run arrivals from materialised facts, with the previous reported stop's delay."""
    measured = measured_arrivals(rt_facts)
    runs = ordered.group_by_measured_size(
        measured, TRIP_INSTANCE_KEY, ["stop_sequence"], thin=run_arrivals
    )
    return runs.with_previous("previous_delay_minutes", col("delay_minutes"))


def added_delay() -> Column:
    """Return minutes of delay added since the previous reported stop (0 at a run's first stop)."""
    return coalesce(col("delay_minutes") - col("previous_delay_minutes"), lit(0))
