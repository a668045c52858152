"""Loading timetables and boundaries. The files are made up for the tests."""

import json
import os
import zipfile
from pathlib import Path

import pytest
from kerbside.plans.downloads import load_downloads, read_stored_versions
from kerbside.queries import sql
from kerbside.schemas import SHAPES, TIMETABLE_FILES
from kerbside.sources.fetched import read_timetable_archives
from kerbside.sources.timetable import inspect_snapshot
from kerbside.sources.versions import VersionedTable
from kerbside.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, configured, collect_rows, utc


@pytest.fixture
def snapshot(tmp_path) -> Path:
    (tmp_path / "snapshot").mkdir()
    return tmp_path / "snapshot"


def test_file_hash_is_independent_of_input_splits(spark, snapshot):
    (snapshot / "shapes.txt").write_text(
        "\n".join([SHAPES.header, *(f"{i},,,," for i in range(500))])
    )
    expected = inspect_snapshot(spark, str(snapshot))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert inspect_snapshot(spark, str(snapshot)) == expected


def test_downloaded_archives_are_loaded_skipped_or_rejected(
    spark, tmp_path, warehouse: Warehouse
):
    valid_files = {file.name: file.header for file in TIMETABLE_FILES[1:]}
    valid_files["shapes.txt"] += "\nfirst,,,,"
    invalid_files = valid_files | {
        "trips.txt": "trip_id",
        "stops.txt": valid_files["stops.txt"] + "\nnew" + "," * 11,
    }
    (tmp_path / "zips" / "coast").mkdir(parents=True)
    for day, files in enumerate([valid_files, invalid_files, valid_files]):
        path = tmp_path / "zips" / "coast" / f"{day}.zip"
        with zipfile.ZipFile(path, "w") as archive:
            for name, content in files.items():
                archive.writestr(name, content)
        os.utime(path, (0, 86400 * (day + 1)))

    log_df = load_downloads(
        read_timetable_archives(spark, str(tmp_path / "zips")), warehouse
    )
    log_rows = collect_rows(log_df, "downloaded_at", "file_name", "outcome")
    outcomes = {(ts.day, name): outcome for ts, name, outcome in log_rows}
    assert [
        [outcomes[day, file.name] for file in TIMETABLE_FILES] for day in (2, 3, 4)
    ] == [
        ["missing", *["loaded"] * 5],
        ["missing", "loaded", "failed", *["not_reached"] * 3],
        ["unchanged"] * 6,
    ]
    assert collect_rows(warehouse.read("feed_gtfs_shapes"), "shape_id") == [("first",)]
    assert collect_rows(warehouse.read("feed_gtfs_stops"), "feed_name", "stop_id") == [
        ("coast", "new")
    ]
    assert [
        ts.day for (ts,) in collect_rows(warehouse.read("feed_hashes"), "downloaded_at")
    ] == [4]


def test_corrupt_archive_or_member_does_not_affect_other_downloads(
    spark, tmp_path, warehouse
):
    # Synthetic archives, deliberately corrupted for this test.
    for feed, extra_member in (
        ("stray", "logo.png"),
        ("binary", "calendar.txt"),
        ("cut", "a.txt"),
    ):
        (tmp_path / feed).mkdir()
        with zipfile.ZipFile(tmp_path / feed / "1.zip", "w") as archive:
            archive.writestr(SHAPES.name, SHAPES.header)
            archive.writestr(extra_member, b"\xff\xfe")
    os.truncate(tmp_path / "cut" / "1.zip", 50)
    log_df = load_downloads(read_timetable_archives(spark, str(tmp_path)), warehouse)
    attempted_df = log_df.filter("outcome IN ('loaded', 'failed')")
    assert collect_rows(attempted_df, "feed_name", "file_name", "outcome") == [
        ("binary", "calendar.txt", "failed"),
        ("cut", "routes.txt", "failed"),
        ("stray", "shapes.txt", "loaded"),
    ]


def test_out_of_order_loads_with_retry_match_single_batch_load(
    spark, warehouse, awkward_folder, monkeypatch
):
    def collect_tables(target):
        tables = (
            "download_log",
            "feed_hashes",
            *(f"feed_{f.table}" for f in TIMETABLE_FILES),
        )
        return {table: collect_rows(target.read(table)) for table in tables}

    def fail_after_writing_hashes(
        table, *args, original_revision=VersionedTable.revision
    ):
        revision = original_revision(table, *args)
        if table.root.endswith("feed_hashes"):
            raise ConnectionError("failure made up for the test")
        return revision

    files_df = Warehouse(spark, awkward_folder).read("timetable_files")
    reference_warehouse = Warehouse.scratch(spark)
    load_downloads(files_df, reference_warehouse)

    is_late = (files_df.file_id % 5 == 0) | (
        files_df.downloaded_at < utc("2026-10-01 08:00")
    )
    load_downloads(files_df.filter(~is_late | (files_df.feed_name == "c")), warehouse)
    after_first_run = collect_tables(warehouse)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedTable, "revision", fail_after_writing_hashes)
        load_downloads(files_df.filter(is_late), warehouse)
    assert collect_tables(warehouse) == after_first_run
    load_downloads(files_df.filter(is_late), warehouse)
    assert (
        collect_tables(warehouse)
        == collect_tables(reference_warehouse)
        != after_first_run
    )
    statement = sql.load_statement("stored_timetable_versions")
    assert_matches_sql(read_stored_versions(warehouse), statement, awkward_folder)

    paths_before_rerun = set(Path(warehouse.root).rglob("*"))
    load_downloads(files_df, warehouse)
    assert set(Path(warehouse.root).rglob("*")) == paths_before_rerun
