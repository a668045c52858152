"""Unit tests for models and views, using small inputs and hand-computed expected results."""

from datetime import date, timedelta

import pytest

from kerbside.operators import (
    facts,
    feed_health,
    marts,
    profiles,
    punctuality,
    updates,
    views,
)
from kerbside.queries import analytics
from kerbside.queries.context import models
from kerbside.settings import TOWN_CORRIDORS
from tests.support import assert_rows, create_df, write_raw_tables, collect_rows, utc

NOON = utc("2026-10-05 12:00")
DELAY_MART_SCHEMA = (
    "route_short_name string, stop_sequence long, stop_name string, total_trips_analyzed long,"
    " avg_delay_mins double, delay_added_mins double"
)


def minutes_after_noon(minutes: float):
    return NOON + timedelta(minutes=minutes)


def test_invalid_segments_are_dropped_without_bridging_gaps(spark, tmp_path):
    stop_events = [
        ("1", "a", "23:50:00", "0"),
        ("2", "b", "24:05:00", "5"),
        ("10", "c", "bad", "6"),
        ("11", "d", "25:00:00", "7"),
        ("12", "d", "25:01:00", "8"),
        ("13", "e", "25:02:00", "8"),
        ("14", "f", "25:03:00", "9"),
    ]
    stop_times = [
        (trip, time, time, stop, sequence, None, None, None, km, None, None, None)
        for sequence, stop, time, km in stop_events
        for trip in ("t", "unknown")
    ]
    folder = write_raw_tables(
        tmp_path, gtfs_trips=[{"trip_id": "t"}], gtfs_stop_times=stop_times
    )
    [segments_df] = models(spark, folder, "fact_route_segments")
    result_df = segments_df.select(
        "from_stop_id", "to_stop_id", "departure_hour", "scheduled_speed_kmh"
    )
    assert_rows(result_df, [("a", "b", 23, 20.0), ("e", "f", 1, 60.0)])


def test_latest_update_is_selected_by_vehicle_then_feed_then_ingestion_time(spark):
    columns = (
        "trip_id",
        "entity_id",
        "trip_update_timestamp",
        "feed_timestamp",
        "ingested_at",
    )
    rows = [
        (
            "by vehicle",
            "wins",
            minutes_after_noon(1),
            minutes_after_noon(0),
            minutes_after_noon(0),
        ),
        (
            "by vehicle",
            "loses",
            minutes_after_noon(0),
            minutes_after_noon(9),
            minutes_after_noon(9),
        ),
        (
            "by feed",
            "wins",
            minutes_after_noon(0),
            minutes_after_noon(1),
            minutes_after_noon(0),
        ),
        (
            "by feed",
            "loses",
            minutes_after_noon(0),
            minutes_after_noon(0),
            minutes_after_noon(9),
        ),
        ("null loses", "wins", minutes_after_noon(0), None, minutes_after_noon(0)),
        ("null loses", "loses", None, minutes_after_noon(9), minutes_after_noon(9)),
        (None, "wins", None, None, minutes_after_noon(1)),
        (None, "wins", None, None, minutes_after_noon(1)),
        (None, "zero chance", None, None, minutes_after_noon(0)),
    ]
    raw_df = create_df(
        spark, "rt_trip_updates", [dict(zip(columns, row, strict=True)) for row in rows]
    )
    assert (
        collect_rows(
            updates.get_latest_updates(updates.typed_updates(raw_df)), "entity_id"
        )
        == [("wins",)] * 4
    )


def test_added_delay_skips_unreported_stops_and_starts_at_zero(spark):
    schema = (
        "start_date date, trip_id string, stop_sequence long, delay_minutes long,"
        " actual_arrival_time timestamp, route_short_name string, stop_name string,"
        " trip_update_timestamp timestamp, feed_timestamp timestamp, stop_id string,"
        " scheduled_arrival_seconds long, route_id string, direction_id long"
    )
    delays = [(5, 1, 2), (5, 2, 3), (5, 9, 7), (6, 1, 5), (6, 9, 4), (7, 9, 9)]
    rows = [
        (date(2026, 10, day), "t", *delay, NOON, "1", *[None] * 7)
        for day, *delay in delays
    ]
    mart_df = marts.mart_delay_propagation(
        facts.trip_stop_delays(create_df(spark, schema, rows))
    )
    assert collect_rows(
        mart_df.drop("route_short_name", "stop_name", "data_as_of")
    ) == [
        (1, 2, 3.5, 0.0),
        (2, 1, 3.0, 1.0),
        (9, 3, 6.67, 1.0),
    ]


def test_segment_is_assigned_to_first_corridor_matching_either_stop(spark):
    schema = (
        "from_stop_name string, to_stop_name string, segment_distance_km double,"
        " scheduled_travel_time_seconds long, scheduled_speed_kmh double,"
        " trip_id string, departure_time_bucket string"
    )
    segments = [
        ("Currie St", "Grenfell St", 1.0, 600, 6.0),
        (None, "Grenfell St", 2.0, 90, 80.0),
        ("Grenfell St", "too fast", 9.0, 1, 80.1),
        ("currie st", None, 1.0, 60, 60.0),
    ]
    segments_df = create_df(
        spark, schema, [(*segment, "t", "Off Peak") for segment in segments]
    )
    expected = ("Grenfell St", "Off Peak", 1, 2, 3.0, 11.5, 15.65)
    assert_rows(
        marts.mart_corridor_speed(segments_df, TOWN_CORRIDORS, 80.0), [expected]
    )


def test_freshness_uses_inclusive_thresholds_and_latest_successful_poll(spark):
    polls = [
        ("on the limit", minutes_after_noon(-3), minutes_after_noon(-10), True),
        ("just past it", minutes_after_noon(-3.01), minutes_after_noon(-10.01), True),
        ("lost its time", minutes_after_noon(-2), minutes_after_noon(-2), True),
        ("lost its time", minutes_after_noon(-1), None, True),
        ("never worked", minutes_after_noon(0), minutes_after_noon(0), False),
    ]
    schema = "feed_name string, polled_at timestamp, feed_timestamp timestamp, http_success boolean"
    freshness_df = feed_health.feed_freshness(create_df(spark, schema, polls), NOON)
    assert collect_rows(freshness_df, "feed_name", "poll_fresh", "source_fresh") == [
        ("just past it", False, False),
        ("lost its time", True, False),
        ("never worked", False, False),
        ("on the limit", True, True),
    ]


def test_route_search_is_literal_and_ignores_case(spark):
    schema = "route_id string, route_short_name string, route_long_name string, route_type long"
    rows = [("1", "A.B", None, 3), ("2", None, "to a.b", 99), ("3", "axb", None, 3)]
    routes_df = create_df(spark, schema, rows)
    assert collect_rows(views.search_routes(routes_df, text=" a.B "), "route_id") == [
        ("1",),
        ("2",),
    ]
    assert collect_rows(views.search_routes(routes_df, "Unknown"), "route_id") == [
        ("2",)
    ]


def test_delay_views_for_route_with_no_delay_increase(spark):
    rows = [
        ("1", 5, "late", 2, -1.0, 0.0),
        ("1", 2, None, 4, -1.0, -2.0),
        ("2", 1, "x", 9, 9.0, 9.0),
    ]
    mart_df = create_df(spark, DELAY_MART_SCHEMA, rows)
    assert_rows(views.delay_kpis(mart_df, "1"), [("1", 4, None, -1.0, "late", 0.0)])
    profile = collect_rows(
        views.delay_profile(mart_df, "1"), "profile_no", "stop_label", "worse"
    )
    assert profile == [(1, None, False), (2, "5. late", False)]
    assert views.top_delay_increases(mart_df, "1").isEmpty()


def timetable(folder, trips: dict[tuple, list[tuple]], **tables) -> str:
    """Write raw GTFS tables for a single service day and return their folder.

    ``trips`` maps ``(trip, route)`` to stop times ``(sequence, stop, arrival[, departure])``.
    """
    stop_times = [
        dict(trip_id=trip, stop_sequence=str(sequence), stop_id=stop)
        | dict(arrival_time=times[0], departure_time=times[-1])
        for (trip, _), trip_stops in trips.items()
        for sequence, stop, *times in trip_stops
    ]
    return write_raw_tables(
        folder,
        gtfs_trips=[
            dict(trip_id=trip, route_id=route, service_id="d") for trip, route in trips
        ],
        gtfs_calendar=[("d", *"1111111", "20261005", "20261005")],
        gtfs_stop_times=stop_times,
        **tables,
    )


def test_route_lengths_round_half_up_count_duplicates_and_handle_large_values(spark):
    lengths = {
        "half": [1.005, 1.004, 1.006, 0.0],
        "huge": [10.0, 1e18],
        "vast": [1.5e308] * 2,
    }
    shapes = [
        (f"{r}{i}", km, r)
        for r, values in lengths.items()
        for i, km in enumerate(values)
    ]
    schema = "shape_id string, max_shape_dist_traveled double, route_id string"
    shapes = create_df(spark, schema, shapes)
    schema = "route_id string, route_short_name string, route_long_name string, route_type long"
    routes_df = create_df(
        spark, schema, [{"route_id": route} for route in [*lengths, "half"]]
    )
    mart_df = marts.mart_route_lengths(
        shapes.union(shapes), shapes.drop("route_id"), routes_df
    )
    assert collect_rows(
        mart_df.drop("route_short_name", "route_long_name", "route_type")
    ) == [
        ("half", 1.01, 1.0, 1.01, 6),
        ("huge", 5e17, 10.0, 1e18, 2),
        ("vast", 1.5e308, 1.5e308, 1.5e308, 2),
    ]


def test_network_kpi_breaks_ties_by_lowest_stop_id_route_name_and_hour(spark, tmp_path):
    trips = {
        ("t1", "r1"): [(1, "b", "9:00:00"), (2, "a", "6:00:00")],
        ("t2", "r1"): [(1, "b", "bad"), (2, "a", "9:00:00")],
        ("t3", "r2"): [(10, "a", "9:30:00"), (9, "b", "31:00:00")],
        ("t4", "r2"): [(1, "nowhere", None)],
    }
    routes = [
        dict(route_id="r1", route_short_name="9"),
        dict(route_id="r2", route_short_name="10"),
    ]
    stops = [
        dict(stop_id=s, stop_name=n, stop_lat="1", stop_lon="1")
        for s, n in ("aZ", "bA")
    ]
    folder = timetable(tmp_path, trips, gtfs_routes=routes, gtfs_stops=stops)
    assert_rows(
        *models(spark, folder, "mart_network_kpi"), [(2, 7, 2, "Z", "10", 2, 7)]
    )


def test_outage_ends_only_on_successful_poll(spark):
    polls = [
        (0, False),
        (0, False),
        (600, False),
        (601, False),
        (601, True),
        (602, False),
    ]
    schema = "feed_name string, polled_at timestamp, http_success boolean"
    status_df = create_df(
        spark,
        schema,
        [("f", minutes_after_noon(minute), success) for minute, success in polls],
    )
    assert collect_rows(feed_health.find_outages(status_df)) == [
        (
            "f",
            minutes_after_noon(0),
            minutes_after_noon(600),
            2,
            minutes_after_noon(601),
        ),
        ("f", minutes_after_noon(602), minutes_after_noon(602), 1, None),
    ]


def test_bunching_counts_consecutive_trips_below_half_scheduled_headway(spark):
    schema = (
        "trip_id string, scheduled_arrival_seconds long, actual_arrival_time timestamp,"
        " stop_sequence long, start_date date, route_id string, direction_id long, stop_id string"
    )
    # Cases: exactly half the headway, under half, overtaken, same scheduled time, repeated trip.
    arrivals = [
        ("a", 0, 0),
        ("b", 10, 5),
        ("c", 20, 9),
        ("d", 30, 8),
        ("e", 30, 0),
        ("e", 40, 0),
    ]
    rows = [
        (
            trip,
            scheduled * 60,
            minutes_after_noon(actual),
            scheduled,
            NOON.date(),
            "r",
            0,
            "s",
        )
        for trip, scheduled, actual in arrivals
    ]
    result_df = punctuality.vehicle_bunching(create_df(spark, schema, rows))
    assert collect_rows(result_df, "pairs", "bunched", "overtaken") == [(3, 2, 1)]


def test_headways_deduplicate_times_and_span_midnight(spark, tmp_path):
    times = ["23:50:00", "24:00:00", "024:00:00", "24:30:00", "bad"]
    trips = {
        (f"t{i}", "r"): [(1, "s", time), (2, f"lone{i}", time)]
        for i, time in enumerate(times)
    }
    result_df = analytics.stop_headways(spark, timetable(tmp_path, trips))
    assert_rows(result_df, [("r", None, "d", "s", 3, 600, 1200.0, 1800, 750.0)])


def test_earliest_arrival_allows_zero_wait_and_excludes_arrivals_before_departure(
    spark, tmp_path
):
    trips = {
        ("train", "rail"): [(1, "start", None)],
        ("gone", "bus"): [(1, "start", "7:59:59"), (2, "missed", "8:10:00")],
        ("long", "bus"): [
            (1, "behind", "9:00:00"),
            (5, "start", None, "8:00:00"),
            (5, "beside", "8:01:00"),
            (6, "too early", "7:00:00"),
            (900, "also too early", "7:59:59"),
            (100_000, "change", "8:20:00", None),
        ],
        ("onward", "bus"): [(1, "change", "8:20:00"), (2, "end", "25:00:00")],
    }
    folder = timetable(
        tmp_path, trips, gtfs_routes=[dict(route_id="rail", route_type="2")]
    )
    expected = [("start", 28_800), ("change", 30_000), ("end", 90_000)]
    assert_rows(analytics.earliest_arrival_from_rail(spark, folder), expected)


def test_peak_vehicles_treats_trip_end_time_as_exclusive(spark, tmp_path):
    spans = {
        ("a", "r"): (8, 9),
        ("b", "r"): (9, 11),
        ("c", "q"): (10, 11),
        ("d", "q"): (10, 10),
    }
    trips = {
        trip: [(1, "s", f"{hour}:00:00") for hour in hours]
        for trip, hours in spans.items()
    }
    result_df = analytics.peak_vehicles(
        spark, timetable(tmp_path, trips | {("c", None): []})
    )
    assert collect_rows(result_df.drop("service_date")) == [
        ("network", None, 3, 4.0, 2, 36_000),
        ("route", "q", 1, 1.0, 1, 36_000),
        ("route", "r", 2, 3.0, 1, 28_800),
        ("route", None, 1, 1.0, 1, 36_000),
    ]


def test_clustering_raises_when_not_converged(spark):
    rows = [(f"{i}", [i / 20, 1 - i / 20, *[0.0] * 22]) for i in range(20)]
    stops_df = create_df(spark, "stop_id string, profile array<double>", rows)
    with pytest.raises(RuntimeError, match="not settled"):
        profiles.cluster_stops(stops_df, max_passes=1)
