"""Tests for query plan and storage properties that affect scalability on a large cluster."""

import re
from datetime import date
from itertools import pairwise, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from kerbside import Build, Layout, Mode, Settings, Warehouse
from kerbside.operators import facts, graph, punctuality, updates, views
from kerbside.operators.sieve import sieve
from kerbside.queries import analytics
from kerbside.queries.catalogue import QUERIES
from kerbside.sources import storage
from tests.support import (
    assert_rows,
    configured,
    data_folder,
    create_df,
    get_physical_plan,
    collect_rows,
    utc,
)


@pytest.fixture
def sources(spark):
    return Warehouse(spark, data_folder("sf0.001"))


def test_model_plans_have_no_broadcast_cartesian_product_or_python_udf(
    spark, sources, warehouse
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        build = Build(sources, warehouse, Settings(mode=Mode.HISTORY))
        for model in build.models.values():
            plan = get_physical_plan(model.transform(*build.frames(*model.inputs)))
            assert not re.search("Broadcast|Cartesian|Python", plan), model.name


def test_superseded_updates_are_dropped_before_the_only_shuffle(sources):
    plan = get_physical_plan(
        updates.get_latest_updates(
            updates.typed_updates(sources.read("rt_trip_updates"))
        )
    )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    ("model", "shuffles"), [("fact_route_segments", 1), ("mart_delay_propagation", 2)]
)
def test_ordered_models_read_materialized_input_and_sort_once(
    sources, warehouse, model, shuffles
):
    plan = get_physical_plan(Build(sources, warehouse, Settings())[model])
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert "Join" not in plan


def test_ad_hoc_delay_mart_materializes_only_required_rows_and_columns(
    spark, sources, warehouse
):
    mart_df = Build(sources, warehouse, Settings(mode=Mode.HISTORY))[
        "mart_delay_propagation"
    ]
    input_df = spark.read.parquet(*mart_df.inputFiles())
    assert (
        "vehicle_id" not in input_df.columns
        and input_df.filter("delay_minutes IS NULL").isEmpty()
    )


def test_stop_events_parse_times_before_final_shuffle(sources, warehouse):
    plan = get_physical_plan(Build(sources, warehouse, Settings())["fact_stop_events"])
    assert plan.rindex("RLIKE") < plan.rindex(") Exchange")


def test_clustered_write_range_partitions_files_and_splits_skewed_key(spark, warehouse):
    df = spark.range(8000).selectExpr("id", "if(id % 2 = 0, 500, id % 1000) AS route")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.replace("table", df, Layout(cluster_by=("route",)))
    by_file = spark.read.parquet(warehouse.path("table")).groupBy("_metadata.file_name")
    stats_df = by_file.agg(F.min("route"), F.max("route"), count("*"))
    file_stats = sorted(row[1:] for row in stats_df.collect())
    assert all(previous[1] <= current[0] for previous, current in pairwise(file_stats))
    assert max(row_count for _, _, row_count in file_stats) < 2000


def test_graph_search_cleans_up_intermediate_checkpoints(spark):
    def expand_frontier(frontier_df, checkpoint):
        return checkpoint(frontier_df.filter("node < 4")).selectExpr(
            "node + 1 AS node", "cost + 1 AS cost"
        )

    folder = Path(storage.checkpoint_folder(spark).split(":")[-1])
    existing_paths = set(folder.iterdir())
    costs_df = graph.shortest_path_costs(
        spark.sql("SELECT 0 AS node, 0L AS cost"), expand_frontier
    )
    assert costs_df.count() == 5 and len(set(folder.iterdir()) - existing_paths) == 1


def test_date_filters_are_pushed_down_to_parquet(spark, sources):
    raw_df = sources.read("rt_trip_updates")
    day = date(2026, 10, 5)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(ingested_date,2026-10-05)" in get_physical_plan(
            updates.filter_ingested_on(raw_df, day)
        )
        assert "GreaterThanOrEqual(fetched_date," in get_physical_plan(
            updates.filter_fetched_since(raw_df, day)
        )


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file] = storage.pin(spark.range(1).coalesce(1)).inputFiles()
    assert spark.sparkContext.getCheckpointDir().split(":")[-1] in file


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle in the physical plan."""
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_transfers_do_not_shuffle_dated_stop_events_or_individual_connections(
    spark, awkward_folder
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = get_shuffle_columns(
            QUERIES["transfer_reliability"](spark, awkward_folder)
        )
    transfer_shuffles = [columns for columns in shuffles if "to_route_id" in columns]
    assert len(transfer_shuffles) == 4 and not any(
        {"start_date", "day"} & columns for columns in transfer_shuffles
    )


def test_key_prefilter_avoids_shuffle_and_keeps_null_keys(spark):
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    with sieve(create_df(spark, "key long", [(7,), (7,), (None,)])) as prefilter:
        assert not get_shuffle_columns(prefilter(df))
        assert_rows(prefilter(df), [(7,), (None,)])


def test_stops_are_not_exploded_before_joining_shape_arcs(spark, awkward_folder):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        snapped_df = QUERIES["snap_stops_to_shapes"](spark, awkward_folder)
        assert "Generate" not in get_physical_plan(snapped_df)
        assert not any(
            {"a", "b"} & columns for columns in get_shuffle_columns(snapped_df)
        )


@pytest.fixture
def speeds(spark, awkward_folder, monkeypatch):
    """Return link speeds without materializing them, so tests can inspect the query plan."""
    monkeypatch.setattr(analytics, "pin", lambda df: df)
    return QUERIES["link_reported_speed"](spark, awkward_folder)


def test_link_speeds_reuse_stop_events_and_do_not_shuffle_duplicate_columns(speeds):
    assert not any("gtfs_stop_times" in file for file in speeds.inputFiles())
    assert not any("_w0" in columns for columns in get_shuffle_columns(speeds))


def test_link_speeds_prune_update_columns_and_avoid_hash_aggregating_segments(speeds):
    plan = get_physical_plan(speeds)
    assert not re.search("entity_id|vehicle_label|schedule_relationship", plan)
    assert not re.search(r"^Keys \[\d+\]: .*trip_id", plan, re.MULTILINE)


def test_materialized_link_speeds_do_not_rescan_update_history(spark, awkward_folder):
    speeds_df = QUERIES["link_reported_speed"](spark, awkward_folder)
    assert not any("rt_trip_updates" in file for file in speeds_df.inputFiles())


def test_times_only_staging_matches_full_staging_with_ties_nulls_and_duplicates(spark):
    time_columns = ["trip_update_timestamp", "feed_timestamp", "arrival_time"]
    timestamps = [None, utc("2026-10-05 08:00"), utc("2026-10-05 09:00")]
    # Synthetic updates with tied timestamps and null keys.
    update_rows = [
        {"trip_id": trip, "vehicle_id": vehicle, "stop_id": column, column: ts}
        for trip, vehicle, column, ts in product(
            ["t", None], ["a", "b", None], time_columns, timestamps
        )
    ]
    settings = Settings(mode=Mode.HISTORY)
    columns = [*updates.UPDATE_KEY, *time_columns]
    for rows in (update_rows * 2, []):
        raw_df = create_df(spark, "rt_trip_updates", rows)
        times_only_df = updates.staged_updates(raw_df, settings, times_only=True)
        assert collect_rows(times_only_df, *columns) == collect_rows(
            updates.staged_updates(raw_df, settings), *columns
        )


def test_links_are_deduplicated_keeping_max_distance(spark):
    segments_df = create_df(
        spark,
        "trip_id string, from_stop_sequence long, from_stop_id string, to_stop_sequence long,"
        " to_stop_id string, segment_distance_km double",
        [
            (trip, 1, "a", 2, "b", km)
            for trip, km in product(["t", None], [1.0, None, 2.0, 2.0])
        ],
    )
    stop_events = [
        (1, "a", 0, utc("2026-10-05 08:00")),
        (2, "b", 120, utc("2026-10-05 08:04")),
    ]
    arrivals_df = create_df(
        spark,
        "trip_id string, start_date date, stop_sequence long, stop_id string,"
        " scheduled_arrival_seconds long, actual_arrival_time timestamp",
        [
            (trip, date(2026, 10, 5), *event)
            for trip, event in product(["t", None], stop_events)
        ],
    )
    expected = [("a", "b", 1, 60.0, 30.0, 120.0)]
    assert_rows(punctuality.link_reported_speed(segments_df, arrivals_df), expected)


def test_choice_lists_reuse_stop_events(spark, awkward_folder, monkeypatch):
    monkeypatch.setattr(views, "choice_lists", lambda *dfs: dfs)
    input_dfs = QUERIES["view_choice_lists"](spark, awkward_folder)
    assert not any(
        "gtfs_stop_times" in file for df in input_dfs for file in df.inputFiles()
    )


def test_reading_upserted_table_does_not_shuffle_redundant_key_column(spark, warehouse):
    for rows in ([(1, 1), (None, 1), (2, 1)], [(1, 2), (None, 2)]):
        warehouse.upsert(
            "table", create_df(spark, "key long, value long", rows), ["key"]
        )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table_df = warehouse.read("table")
        assert not any(
            {"_key", "value"} <= columns for columns in get_shuffle_columns(table_df)
        )
        assert_rows(table_df, [(1, 2), (None, 2), (2, 1)])


def test_tables_are_written_with_zstd(spark, warehouse):
    files = warehouse.replace("table", spark.range(3)).inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_writes_limit_input_files_per_task(spark, warehouse, tmp_path):
    spark.range(0, 100, 1, 1).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "many")
    )
    tasks_df = spark.read.parquet(str(tmp_path / "many")).selectExpr(
        "spark_partition_id() AS task"
    )
    split_size_key = "spark.sql.files.maxPartitionBytes"
    with configured(spark, {"spark.sql.files.minPartitionNum": "1"}):
        for written_df in (warehouse.replace("table", tasks_df), storage.pin(tasks_df)):
            assert (
                written_df.groupBy("task").count().agg(F.max("count")).first()[0] <= 4
            )
        assert spark.conf.get(split_size_key, None) is None
        with configured(spark, {split_size_key: "1g"}):
            assert storage.pin(tasks_df).distinct().count() == 1


def test_segments_read_zstd_stop_events_and_shuffle_only_event_columns(
    spark, awkward_folder
):
    build = Build(
        Warehouse(spark, awkward_folder), Warehouse.scratch(spark), Settings()
    )
    segments_df = build["fact_route_segments"]
    assert all(file.endswith(".zstd.parquet") for file in segments_df.inputFiles())
    assert get_shuffle_columns(segments_df) == [set(build["fact_stop_events"].columns)]


def test_scheduled_facts_are_written_without_shuffling_derived_columns(
    sources, warehouse, monkeypatch
):
    def spy_writer(layout, df, original_writer=Layout.writer):
        writer = original_writer(layout, df)
        shuffles[layout.cluster_by] = get_shuffle_columns(writer._df)
        return writer

    shuffles = {}
    monkeypatch.setattr(Layout, "writer", spy_writer)
    build = Build(sources, warehouse, Settings())
    build.write("fact_stop_events", "fact_route_segments")
    derived = {
        "scheduled_arrival_seconds",
        "scheduled_departure_seconds",
        "departure_time_bucket",
    }
    assert not any(derived & columns for columns in shuffles["route_id", "stop_id"])
    assert shuffles["route_id", "from_stop_id"] == [
        set(build["fact_stop_events"].columns)
    ]


def test_segment_write_preserves_malformed_trips_and_splits_skewed_route(
    spark, sources, warehouse
):
    def write_segments(events_df):
        stored_events_df = warehouse.replace("fact_stop_events", events_df)
        Build(sources, warehouse, Settings()).write("fact_route_segments")
        return stored_events_df, spark.read.parquet(
            warehouse.path("fact_route_segments")
        )

    empty_df = Build(sources, warehouse, Settings())["fact_stop_events"].limit(0)
    assert write_segments(empty_df)[1].isEmpty()

    skewed_df = spark.range(4000).selectExpr(
        "string(id div 10) AS trip_id",
        "string(if(id < 2000, 50, id div 40)) AS route_id",
        "string(id % 10) AS stop_id",
        "double(id) AS shape_dist_traveled",
        "id AS stop_sequence",
        "id AS scheduled_arrival_seconds",
        "id AS scheduled_departure_seconds",
    )
    events_df, segments_df = write_segments(
        empty_df.unionByName(skewed_df, allowMissingColumns=True)
    )
    by_file = segments_df.groupBy("_metadata.file_name")
    stats_df = by_file.agg(F.min("route_id"), F.max("route_id"), count("*"))
    file_stats = sorted(row[1:] for row in stats_df.collect())
    assert all(previous[1] <= current[0] for previous, current in pairwise(file_stats))
    assert (
        max(row_count for *_, row_count in file_stats)
        <= 2 * 3600 / spark.sparkContext.defaultParallelism
    )

    # Synthetic data quality issues: a long trip spanning many routes, null trip or route IDs,
    # a trip listed under a second route, and a trip with duplicate stop events.
    malformed_df = events_df.withColumns(
        {
            "trip_id": expr("if(stop_sequence >= 3500, 'long', nullif(trip_id, '0'))"),
            "route_id": expr("nullif(route_id, '60')"),
        }
    )
    malformed_df = malformed_df.union(
        malformed_df.filter("trip_id = '1'").withColumn(
            "route_id", lit(None).cast("string")
        )
    )
    with configured(spark, {"spark.kerbside.maxGroupRows": "1600"}):
        events_df, segments_df = write_segments(
            malformed_df.union(malformed_df.filter("trip_id = '2'"))
        )
    assert_rows(segments_df, collect_rows(facts.fact_route_segments(events_df)))


def test_realtime_scorecard_does_not_rescan_update_history(spark, awkward_folder):
    scorecard_df = QUERIES["check_realtime_model"](spark, awkward_folder)
    assert not any("rt_trip_updates" in file for file in scorecard_df.inputFiles())
    assert scorecard_df.count() == 8
