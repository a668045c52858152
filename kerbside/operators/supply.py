"""Scheduled service metrics: daily supply, headways and flows between areas."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    struct,
    weekday,
)

from kerbside.functions.clock import parse_clock_seconds
from kerbside.functions.numbers import parse_integer
from kerbside.operators.facts import speed_kmh
from kerbside.operators.frames import get_date_range, filter_by_keys, union_all
from kerbside.schemas import WEEKDAYS, WEEKEND
from kerbside.sources.storage import pin

_ROUTE_DAY_KEY = ["service_date", "route_id"]


def known_calls(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the staged stop times whose trip is in the timetable."""
    return stop_times.join(trips, "trip_id", "left_semi")


def service_dates(
    services: DataFrame, target_dates: DataFrame | None = None
) -> DataFrame:
    """Return one row per service and active date, optionally limited to ``target_dates``."""
    if target_dates is not None:
        min_date, max_date, _ = get_date_range(target_dates, "service_date")
        start = greatest("start_date", min_date)
        end = least("end_date", max_date)
        clipped_range = {"start_date": start, "end_date": end}
        dates = service_dates(
            services.filter("start_date <= end_date").withColumns(clipped_range)
        )
        return filter_by_keys(dates, target_dates.select("service_date"))
    weekday_flag = array(*WEEKDAYS, *WEEKEND)[weekday("service_date")]
    return (
        services.filter("start_date <= end_date")
        .withColumn(
            "day", explode(sequence(lit(0), datediff("end_date", "start_date")))
        )
        .withColumn("service_date", date_add("start_date", "day"))
        .filter(weekday_flag == 1)
        .select("service_id", "service_date")
        .distinct()
    )


def trips_running_on(trips: DataFrame, services: DataFrame, day: date) -> DataFrame:
    """Return the trips whose service runs on the given date."""
    weekday_flag = col((*WEEKDAYS, *WEEKEND)[day.weekday()])
    in_date_range = lit(day).between(col("start_date"), col("end_date"))
    return trips.join(
        services.filter(in_date_range & (weekday_flag == 1)), "service_id", "left_semi"
    )


def _daily_runs(trips: DataFrame, dates: DataFrame, *measures: str) -> DataFrame:
    """Count distinct trips and sum their ``measures`` per date and route.

    Nearly every trip has one service. These are pre-aggregated per service before the calendar join
    fans them out. Only multi-service trips, whose dates may overlap, are expanded individually.
    """
    trip_services = pin(
        trips.select("route_id", "trip_id", "service_id", *measures).distinct()
    )
    per_trip = trip_services.groupBy("route_id", "trip_id", *measures).agg(
        F.min("service_id").alias("service_id"), count("service_id").alias("services")
    )
    sums = [F.sum(measure).alias(measure) for measure in ("trips", *measures)]
    single_service_runs = (
        per_trip.filter("services = 1")
        .withColumn("trips", lit(1))
        .groupBy("route_id", "service_id")
        .agg(*sums)
        .join(dates, "service_id")
    )
    multi_service_keys = per_trip.filter("services > 1").select(
        struct("route_id", "trip_id").alias("trip")
    )
    multi_service_runs = (
        trip_services.withColumn("trip", struct("route_id", "trip_id"))
        .join(multi_service_keys, "trip", "left_semi")
        .join(dates, "service_id")
        .select(*_ROUTE_DAY_KEY, "trip_id", *measures, lit(1).alias("trips"))
        .distinct()
    )
    return (
        union_all([single_service_runs, multi_service_runs])
        .groupBy(_ROUTE_DAY_KEY)
        .agg(*sums)
    )


def service_day_supply(
    services: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Count scheduled trips and stop visits per route and service date."""
    visits = stop_times.groupBy("trip_id").agg(
        count_distinct("stop_sequence").alias("stop_visits")
    )
    trip_services = trips.select("route_id", "trip_id", "service_id").distinct()
    trips_with_visits = trip_services.join(visits, "trip_id", "left").fillna(
        {"stop_visits": 0}
    )
    return _daily_runs(trips_with_visits, pin(service_dates(services)), "stop_visits")


def realtime_coverage(
    services: DataFrame, trips: DataFrame, updates: DataFrame
) -> DataFrame:
    """Count the scheduled runs that the feed tracked or cancelled, per reported date and route."""
    cancelled = bool_or(col("schedule_relationship") == "CANCELED").alias("cancelled")
    reported = pin(
        updates.groupBy(col("start_date").alias("service_date"), "trip_id").agg(
            cancelled
        )
    )
    dates = pin(service_dates(services, reported))
    tracked = (
        reported.join(
            trips.select("route_id", "trip_id", "service_id").distinct(), "trip_id"
        )
        .join(dates, ["service_id", "service_date"], "left_semi")
        .select(*_ROUTE_DAY_KEY, "trip_id", "cancelled")
        .distinct()
    )
    return (
        union_all([_daily_runs(trips, dates), tracked])
        .groupBy(_ROUTE_DAY_KEY)
        .agg(
            F.sum("trips").alias("scheduled_runs"),
            count("trip_id").alias("tracked_runs"),
            count_if("cancelled").alias("cancelled_runs"),
            (count("trip_id") / F.sum("trips")).alias("coverage"),
        )
    )


def stop_headways(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute headway statistics and the mean wait for a passenger arriving at a random time."""
    line_key = ["route_id", "direction_id", "service_id"]
    typed_trips = trips.withColumn("direction_id", parse_integer(col("direction_id")))
    departures = (
        stop_times.withColumn("seconds", parse_clock_seconds(col("departure_time")))
        .join(pin(typed_trips.select("trip_id", *line_key).distinct()), "trip_id")
        .select(*line_key, "stop_id", "seconds")
        .distinct()
    )
    # A partition has at most one row per second of the service day, regardless of trip count.
    window = Window.partitionBy("stop_id", *line_key).orderBy("seconds")
    gap = col("gap")
    return (
        departures.withColumn("gap", col("seconds") - lag("seconds").over(window))
        .filter(gap.isNotNull())
        .groupBy(*line_key, "stop_id")
        .agg(
            (count("*") + 1).alias("departures"),
            F.min(gap).alias("min_gap_seconds"),
            avg(gap).alias("mean_gap_seconds"),
            F.max(gap).alias("max_gap_seconds"),
            (F.sum(F.pow(gap, 2)) / F.sum(gap) / 2).alias("mean_wait_seconds"),
        )
    )


def area_flows(segments: DataFrame) -> DataFrame:
    """Aggregate scheduled segments by origin and destination council area and time of day."""
    flow_key = ["from_lga_name", "to_lga_name", "departure_time_bucket"]
    # Pre-aggregate per trip so that the two distinct counts expand far fewer rows.
    per_trip = segments.groupBy(*flow_key, "trip_id", "route_id").agg(
        count("*").alias("segments"),
        F.sum("segment_distance_km").alias("km"),
        F.sum(col("scheduled_travel_time_seconds").cast("double")).alias("seconds"),
    )
    return per_trip.groupBy(flow_key).agg(
        F.sum("segments").alias("segments"),
        count_distinct("trip_id").alias("trips"),
        count_distinct("route_id").alias("routes"),
        F.sum("km").alias("total_km"),
        speed_kmh(F.sum("km"), F.sum("seconds")).alias("speed_kmh"),
    )
