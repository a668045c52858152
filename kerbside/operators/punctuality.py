"""Punctuality metrics that compare reported arrivals with the timetable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    struct,
    when,
)

from kerbside.functions.instants import seconds_between
from kerbside.operators.dimensions import DEFAULT_AREA_NAME
from kerbside.operators.facts import (
    TRIP_INSTANCE_KEY,
    added_delay,
    group_arrivals_by_run,
    speed_kmh,
)
from kerbside.operators.ordered import first_row_per_group, group_by_chunk_expr
from kerbside.operators.updates import UPDATE_KEY, get_latest_updates
from kerbside.sources.storage import pin

# An arrival is on time from one minute early to five minutes late.
EARLY_BEFORE_MINUTES = -1
LATE_AFTER_MINUTES = 5

HORIZON_MINUTES = (0, 5, 10, 20, 30, 60)


def on_time_performance(arrivals: DataFrame) -> DataFrame:
    """Count early, on-time and late arrivals per day and route, with exact delay percentiles.

    Delays are whole minutes, so percentiles are computed from a histogram without sorting the
    arrivals.
    """
    group_keys = ["start_date", "route_short_name"]
    delay = col("delay_minutes")
    count = col("count")
    histogram = pin(arrivals.groupBy(*group_keys, delay).count())

    def count_arrivals(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    def delay_at_decile(decile: int) -> Column:
        return F.min(when(col("so_far") * 10 >= col("arrivals") * decile, delay))

    on_time_count = count_arrivals(
        delay.between(EARLY_BEFORE_MINUTES, LATE_AFTER_MINUTES)
    )
    totals = histogram.groupBy(struct(*group_keys).alias("group")).agg(
        F.sum(count).alias("arrivals")
    )
    return (
        group_by_chunk_expr(histogram, group_keys, [delay])
        .with_running("so_far", count, F.sum)
        .withColumn("group", struct(*group_keys))
        .join(totals, "group")
        .groupBy(*group_keys, "arrivals")
        .agg(
            count_arrivals(delay < EARLY_BEFORE_MINUTES).alias("early"),
            on_time_count.alias("on_time"),
            count_arrivals(delay > LATE_AFTER_MINUTES).alias("late"),
            (on_time_count / F.sum(count)).alias("on_time_share"),
            delay_at_decile(5).alias("median_delay"),
            delay_at_decile(9).alias("p90_delay"),
        )
    )


def area_delay_by_hour(delays: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute mean delay and mean added delay per council area and scheduled hour."""
    hour = call_function("div", col("scheduled_arrival_seconds"), lit(3600)) % 24
    return (
        delays.join(
            pin(stops.select("stop_id", "lga_name").distinct()), "stop_id", "left"
        )
        .fillna({"lga_name": DEFAULT_AREA_NAME})
        .groupBy("lga_name", hour.alias("scheduled_hour"))
        .agg(
            F.count("*").alias("arrivals"),
            count_distinct(*TRIP_INSTANCE_KEY).alias("runs"),
            avg("delay_minutes").alias("mean_delay_mins"),
            avg(added_delay()).alias("mean_added_mins"),
        )
    )


def link_reported_speed(segments: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute scheduled and reported speed between consecutive stops, for runs reported at both.

    No scheduled call lies between a segment's endpoints, so they are also adjacent in a run's
    arrivals. Pairing adjacent arrivals first means only one join is needed.
    """
    link_keys = [
        "trip_id",
        "from_stop_sequence",
        "from_stop_id",
        "to_stop_sequence",
        "to_stop_id",
    ]
    # Links are mostly unique, so an aggregation would hold nearly every segment in two hash tables.
    distances = segments.select(*link_keys, col("segment_distance_km").alias("km"))
    link_distances = first_row_per_group(distances, link_keys, [desc("km")])
    scheduled = col("scheduled_arrival_seconds")
    actual = col("actual_arrival_time")
    call_columns = (
        "stop_sequence",
        "stop_id",
        "scheduled_arrival_seconds",
        "actual_arrival_time",
    )
    prev_call = col("before")
    traversals = (
        group_arrivals_by_run(arrivals)
        .with_previous("before", call_columns)
        .select(
            "trip_id",
            prev_call.stop_sequence.alias("from_stop_sequence"),
            prev_call.stop_id.alias("from_stop_id"),
            col("stop_sequence").alias("to_stop_sequence"),
            col("stop_id").alias("to_stop_id"),
            (scheduled - prev_call.scheduled_arrival_seconds)
            .cast("double")
            .alias("scheduled"),
            seconds_between(prev_call.actual_arrival_time, actual).alias("reported"),
        )
        .filter("scheduled > 0 AND reported > 0")
    )
    return (
        traversals.join(link_distances, link_keys)
        .groupBy("from_stop_id", "to_stop_id")
        .agg(
            F.count("*").alias("passes"),
            speed_kmh(F.sum("km"), F.sum("scheduled")).alias("scheduled_kmh"),
            speed_kmh(F.sum("km"), F.sum("reported")).alias("reported_kmh"),
            avg(col("reported") - col("scheduled")).alias("mean_lost_seconds"),
        )
    )


def prediction_error_by_horizon(updates: DataFrame) -> DataFrame:
    """Compute prediction error against each call's last reported arrival, by route and horizon."""
    keys = list(UPDATE_KEY)
    valid_updates = updates.dropna(subset=keys)
    # The dropped columns only break ties after route_id, so they cannot affect the result.
    final_arrivals = get_latest_updates(
        valid_updates.drop("schedule_relationship", "vehicle_id", "vehicle_label")
    ).selectExpr(
        *keys, "route_id", "arrival_time AS final_arrival", "fetched_at AS final_fetch"
    )
    predictions = valid_updates.filter("arrival_time IS NOT NULL").select(
        *keys, "fetched_at", "arrival_time"
    )
    lead_seconds = seconds_between(col("fetched_at"), col("final_arrival"))
    horizon = greatest(
        *(when(lead_seconds >= minutes * 60, minutes) for minutes in HORIZON_MINUTES)
    )
    error = seconds_between(col("final_arrival"), col("arrival_time"))
    return (
        predictions.distinct()
        .join(pin(final_arrivals.filter("final_arrival IS NOT NULL")), keys)
        .filter("fetched_at < final_fetch AND fetched_at <= final_arrival")
        .groupBy("route_id", horizon.cast("bigint").alias("horizon_from_mins"))
        .agg(
            F.count("*").alias("predictions"),
            avg(error).alias("mean_error_seconds"),
            avg(F.abs(error)).alias("mean_abs_error_seconds"),
        )
    )


def vehicle_bunching(arrivals: DataFrame) -> DataFrame:
    """Count how often consecutive vehicles reach a stop at under half their scheduled headway."""
    group_keys = ["start_date", "route_id", "direction_id"]
    scheduled = col("scheduled_arrival_seconds")
    actual = col("actual_arrival_time")
    route_arrivals = arrivals.filter(
        "route_id IS NOT NULL AND direction_id IS NOT NULL"
    ).select(*group_keys, "stop_id", "trip_id", "stop_sequence", scheduled, actual)
    next_arrival = col("follower")
    scheduled_headway = next_arrival.scheduled_arrival_seconds - scheduled
    reported_headway = seconds_between(actual, next_arrival.actual_arrival_time)
    return (
        group_by_chunk_expr(
            route_arrivals,
            ["stop_id", *group_keys],
            [scheduled, "trip_id", "stop_sequence"],
        )
        .with_next("follower", struct("trip_id", scheduled, actual))
        .filter((next_arrival.trip_id != col("trip_id")) & (scheduled_headway > 0))
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("pairs"),
            count_if(reported_headway * 2 < scheduled_headway).alias("bunched"),
            count_if(reported_headway < 0).alias("overtaken"),
        )
    )
