"""Test warehouse builds, data quality checks and refreshes through the Python API and CLI."""

import csv
import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from kerbside import Build, BuildError, Mode, Settings, Warehouse
from kerbside.cli import main
from kerbside.plans import export
from kerbside.plans.build import build_warehouse, refresh_live
from tests.support import (
    append_parquet_file,
    assert_rows,
    create_df,
    write_raw_tables,
    collect_rows,
    utc,
)

SETTINGS = Settings(now=utc("2026-10-05 22:30"))
STRICT_SETTINGS = replace(SETTINGS, strict=True)


def update(day: int, stop_sequence: int, delay_minutes: int) -> dict:
    """Build a trip update for the 12:00 trip, whose stops are ten minutes apart."""
    arrival = utc(f"2026-10-{day:02} 01:{20 + stop_sequence * 10 + delay_minutes}")
    return {
        "ingested_date": date(2026, 10, day),
        "ingested_at": arrival,
        "start_date": f"2026-10-{day:02}",
        "trip_id": "t",
        "stop_sequence": stop_sequence,
        "stop_id": f"s{stop_sequence}",
        "arrival_time": arrival,
    }


@pytest.fixture
def town(spark, tmp_path) -> Warehouse:
    """Write valid raw tables for a single bus trip with two stops."""
    boundary = {
        "type": "Polygon",
        "coordinates": [[[0, 0], [3, 0], [3, 3], [0, 3], [0, 0]]],
    }
    polled_at = utc("2026-10-05 22:27")
    folder = write_raw_tables(
        tmp_path / "raw",
        gtfs_routes=[{"route_id": "r", "route_short_name": "1", "route_type": "3"}],
        gtfs_trips=[
            {"trip_id": "t", "route_id": "r", "service_id": "d", "shape_id": "p"}
        ],
        gtfs_calendar=[("d", *"1111111", "20260101", "20261231")],
        gtfs_shapes=[("p", "1", "1", "1", "0"), ("p", "2", "2", "2", "2.675")],
        gtfs_stops=[
            {
                "stop_id": f"s{n}",
                "stop_name": f'Currie, "{n}"',
                "stop_lat": f"{n}",
                "stop_lon": "1",
            }
            for n in (1, 2)
        ],
        gtfs_stop_times=[
            {
                "trip_id": "t",
                "stop_id": f"s{n}",
                "stop_sequence": f"{n}",
                "arrival_time": time,
                "departure_time": time,
                "shape_dist_traveled": f"{n * 5}",
            }
            for n, time in ((1, "12:00:00"), (2, "12:10:00"))
        ],
        area_features=[(1, "TOWN", None, json.dumps(boundary))],
        rt_trip_updates=[
            update(4, 1, 9),
            update(5, 1, 1),
            update(5, 2, 4),
            update(6, 1, 2),
        ],
        rt_feed_status=[
            (
                polled_at.date(),
                polled_at,
                "trip_updates",
                utc("2026-10-05 22:20"),
                0,
                True,
                None,
            )
        ],
    )
    return Warehouse(spark, folder)


def list_partitions(warehouse: Warehouse, table: str) -> list[str]:
    return sorted(
        path.name[-5:] for path in Path(warehouse.path(table)).glob("ingested_date=*")
    )


def test_strict_build_of_clean_data_is_idempotent(town, warehouse):
    row_counts = collect_rows(build_warehouse(town, warehouse, STRICT_SETTINGS))
    assert len(row_counts) == 23 and all(count for _, count in row_counts)
    assert collect_rows(build_warehouse(town, warehouse, STRICT_SETTINGS)) == row_counts

    for table in ("stg_rt_demo_day", "fact_rt_updates"):
        assert list_partitions(warehouse, table) == ["10-05"]
    assert_rows(
        warehouse.read("mart_network_kpi"), [(2, 2, 1, 'Currie, "1"', "1", 1, 12)]
    )
    assert_rows(warehouse.read("mart_area_service"), [("Town", 2, 1, 2)])
    assert_rows(
        warehouse.read("mart_route_lengths"), [("r", "1", None, 3, 2.68, 2.68, 2.68, 1)]
    )
    expected_corridor = ("Currie St", "Mid Day (10-15h)", 1, 1, 5.0, 10.0, 30.0)
    assert_rows(warehouse.read("mart_corridor_speed"), [expected_corridor])
    expected_delays = [
        ("1", 1, 'Currie, "1"', 1, 1.0, 0.0, None),
        ("1", 2, 'Currie, "2"', 1, 4.0, 3.0, None),
    ]
    assert_rows(warehouse.read("mart_delay_propagation"), expected_delays)


def test_empty_sources_produce_empty_tables_and_fail_demo_check(
    spark, tmp_path, warehouse
):
    row_counts_df = build_warehouse(
        Warehouse(spark, write_raw_tables(tmp_path / "raw")), warehouse, SETTINGS
    )
    assert collect_rows(row_counts_df.filter("row_count > 0")) == [
        ("mart_network_kpi", 1)
    ]
    assert row_counts_df.count() == 23
    assert_rows(warehouse.read("mart_network_kpi"), [(0, 0, 0, None, None, None, None)])
    results = collect_rows(
        warehouse.read("checks/stg_rt_demo_day"), "check_name", "passed"
    )
    assert results == [("demo_rows", False), ("unique_key", True)]


def test_malformed_row_is_quarantined_and_blocks_only_downstream_models_in_strict_mode(
    town, warehouse
):
    append_parquet_file(
        Path(town.root), "gtfs_routes", [{"route_id": "x", "route_type": "bus"}]
    )
    targets = ("stg_routes", "dim_routes", "stg_stops")
    with pytest.raises(BuildError) as exc_info:
        Build(town, warehouse, STRICT_SETTINGS).write(*targets)
    assert list(exc_info.value.reasons) == ["stg_routes"]
    assert [warehouse.has(name) for name in targets] == [False, False, True]

    Build(town, warehouse, SETTINGS).write(*targets)
    assert collect_rows(warehouse.read("dim_routes"), "route_id") == [("r",)]
    parse_error = {"column_name": "route_type", "raw_value": "bus"}
    rejects_df = warehouse.read("rejects/stg_routes")
    assert collect_rows(rejects_df, "route_id", "unreadable") == [("x", [parse_error])]


def test_strict_mode_validates_unmaterialised_models(town, warehouse):
    append_parquet_file(
        Path(town.root), "gtfs_routes", [{"route_id": "x", "route_type": "bus"}]
    )
    append_parquet_file(
        Path(town.root),
        "rt_trip_updates",
        [update(5, 1, 0) | {"start_date": "2026-02-30"}],
    )
    with pytest.raises(BuildError, match="stg_routes"):
        Build(town, warehouse, STRICT_SETTINGS).write("dim_routes")
    with pytest.raises(BuildError, match="1 unreadable"):
        Build(town, warehouse, STRICT_SETTINGS).screened("rt_typed_updates")


def test_failed_check_is_recorded_and_blocks_downstream_models_in_strict_mode(
    town, warehouse
):
    append_parquet_file(Path(town.root), "gtfs_routes", [{"route_id": "r"}])
    with pytest.raises(BuildError, match=r"unique\(route_id\)"):
        Build(town, warehouse, STRICT_SETTINGS).write("dim_routes", "dim_trips")
    assert not warehouse.has("dim_trips")
    results = collect_rows(
        warehouse.read("checks/dim_routes"), "check_name", "failures"
    )
    assert results == [("not_null", 0), ("unique", 1)]


def test_live_refresh_advances_window_and_checks_freshness(town, warehouse):
    Build(town, warehouse, SETTINGS).write("fact_stop_events")
    mart_df = refresh_live(
        town, warehouse, replace(STRICT_SETTINGS, ingested_on_fetch=True)
    )
    assert collect_rows(mart_df, "stop_sequence", "avg_delay_mins") == [
        (1, 1.5),
        (2, 4.0),
    ]
    assert list_partitions(warehouse, "fact_rt_updates") == ["10-05", "10-06"]

    with pytest.raises(BuildError, match="poll_fresh.*source_fresh"):
        refresh_live(
            town, warehouse, replace(STRICT_SETTINGS, now=utc("2026-10-05 22:30:01"))
        )
    assert warehouse.read("mart_delay_propagation").count() == 2

    refresh_live(town, warehouse, replace(SETTINGS, now=utc("2026-10-06 13:30")))
    for table in ("stg_rt_live_window", "fact_rt_updates"):
        assert list_partitions(warehouse, table) == ["10-06"]


@pytest.mark.parametrize(
    ("change", "delays"),
    [
        ({"mode": Mode.HISTORY}, [(1, 4.0), (2, 4.0)]),
        ({"demo_day": date(2026, 10, 4)}, [(1, 9.0)]),
        ({"zone": "Australia/Sydney"}, [(1, 31.0), (2, 34.0)]),
    ],
    ids=["mode", "day", "zone"],
)
def test_partial_build_does_not_reuse_tables_after_settings_change(
    town, warehouse, change, delays
):
    Build(town, warehouse, SETTINGS).write(
        "fact_stop_events", "stg_rt_demo_day", "fact_rt_updates"
    )
    Build(town, warehouse, replace(SETTINGS, **change)).write("mart_delay_propagation")
    mart_df = warehouse.read("mart_delay_propagation")
    assert collect_rows(mart_df, "stop_sequence", "avg_delay_mins") == delays


def test_boundary_revision_reassigns_stops_and_quarantines_invalid_features(
    town, warehouse
):
    def make_square_geojson(side: float, crs_name: str) -> str:
        ring = [[0, 0], [side, 0], [side, side], [0, side], [0, 0]]
        crs = {"type": "name", "properties": {"name": crs_name}}
        return json.dumps({"type": "Polygon", "coordinates": [ring], "crs": crs})

    revisions = [
        (7, "CITY", None, make_square_geojson(170_000, "EPSG:3857")),
        (8, "TOWN", None, make_square_geojson(3, "?")),
    ]
    append_parquet_file(
        Path(town.root), "area_revisions", [*revisions, (9, "CUT", None, '{"type":')]
    )
    assert (
        main(["revise-boundaries", "--raw", town.root, "--warehouse", warehouse.root])
        == 0
    )
    assert collect_rows(warehouse.read("reports/council_changes")) == [
        ("City", 0, 1, 1, 0, 0, 1),
        ("Other", 0, 1, 1, 0, 0, 1),
        ("Town", 2, 0, 0, 2, 2, 0),
    ]
    assert collect_rows(warehouse.read("dim_stops"), "lga_name") == [
        ("City",),
        ("Other",),
    ]
    assert collect_rows(warehouse.read("rejects/stg_areas"), "feature_id") == [
        (8,),
        (9,),
    ]


def test_export_round_trip_preserves_stop_names(spark, tmp_path):
    names = ["a\rb", "c\r\nd\n", ' "e", ', "#f\\", "\U0001f68f", " ", "", None]
    schema = (
        "stop_id string, stop_name string, total_departures long, route_type long,"
        " transport_type string"
    )
    stops_df = create_df(
        spark, schema, [("s", name, 99 - i, 3, "Bus") for i, name in enumerate(names)]
    )
    exported_df = export.read_busiest_stops(
        spark, export.write_busiest_stops(stops_df, str(tmp_path), 3)
    )
    assert_rows(
        exported_df,
        [(i + 1, name or None, 99 - i, "Bus") for i, name in enumerate(names)],
    )


def test_settings_are_validated():
    with pytest.raises(ValueError, match="mode"):
        Settings(mode="later")
    with pytest.raises(ValueError, match="offset"):
        Settings(mode=Mode.LIVE, now=SETTINGS.now.replace(tzinfo=None))


def test_cli_end_to_end_from_polls_to_export(town, tmp_path):
    stop_update = {
        "stop_sequence": 2,
        "stop_id": "s2",
        "arrival": {"time": int(utc("2026-10-07 01:47").timestamp())},
    }
    trip = {"trip_id": "t", "start_date": "20261007"}
    entities = [
        {"id": "e", "trip_update": {"trip": trip, "stop_time_update": [stop_update]}}
    ]
    append_parquet_file(
        Path(town.root),
        "feed_polls",
        [(1, "f", "2026-10-07T12:20+10:30", 0, None, entities)],
    )
    path_args = ["--raw", town.root, "--warehouse", str(tmp_path / "built")]
    assert main(["publish", *path_args]) == 0
    assert main(["build", *path_args, "--only", "fact_stop_events"]) == 0
    assert main(["follow", "delay-mart", "feed-health", *path_args, "--drain"]) == 0
    mart_df = Warehouse(town.spark, str(tmp_path / "built")).read(
        "current_delay_propagation"
    )
    assert collect_rows(mart_df, "stop_sequence", "avg_delay_mins") == [
        (1, 4.0),
        (2, 5.5),
    ]

    for _ in range(2):
        assert (
            main(["export", str(tmp_path / "out"), *path_args, "--area", "Town"]) == 0
        )
    [csv_path] = (tmp_path / "out" / "busiest_stops").glob("*.csv")
    assert list(csv.reader(csv_path.read_text().splitlines())) == [
        ["Stop Name", "Scheduled Stop Visits", "Transport Type"],
        ['Currie, "1"', "1", "Bus"],
        ['Currie, "2"', "1", "Bus"],
    ]
    assert main(["refresh", *path_args, "--strict"]) == 1

    warehouse = Warehouse(town.spark, str(tmp_path / "built"))
    assert main(["relay", *path_args, "--now", "2026-10-07T02:00Z"]) == 0
    assert collect_rows(warehouse.read("mart_delay_propagation"), "avg_delay_mins") == [
        (7.0,)
    ]
    assert main(["compact", *path_args]) == 0
    assert warehouse.read("rt_trip_updates_compacted").count() == 4
