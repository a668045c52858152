"""Streaming jobs recover from restarts and failures and match batch results for any input order."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, expr
from pyspark.sql.streaming import StreamingQuery

from kerbside import Build, Layout, Mode
from kerbside.functions.clock import parse_clock_seconds
from kerbside.operators.supply import known_calls
from kerbside.queries import sql
from kerbside.queries.context import SETTINGS, models
from kerbside.sources import storage
from kerbside.sources.storage import pin
from kerbside.sources.streams import (
    DRAIN,
    FlushPolicy,
    KafkaLog,
    TableLog,
    read_table_stream,
    replay_table,
)
from kerbside.sources.warehouse import LayoutError, Warehouse
from kerbside.streaming import (
    consumer,
    delay_board,
    distinct,
    monitors,
    refresh,
    upsert,
)
from kerbside.streaming.jobs import Batch, await_jobs, start_job
from tests.awkward import ZONE, generate_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows,
    create_df,
    get_physical_plan,
    write_raw_tables,
    collect_rows,
    utc,
)

TABLES = generate_edge_case_tables(2)


def clock():
    return utc("2026-10-06 22:30").astimezone(ZONE)


@contextmanager
def failing_after(method: str) -> Iterator[None]:
    """Patch a warehouse method to raise after a successful write, simulating a process crash."""
    original_write = getattr(Warehouse, method)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise ConnectionError("failure made up for the test")

    with (
        pytest.MonkeyPatch.context() as patch,
        pytest.raises(StreamingQueryException, match="made up"),
    ):
        patch.setattr(Warehouse, method, write_then_fail)
        yield


class RecoveryHarness:
    """Run a job on half of a table, then inject a failure on the other half and retry."""

    def __init__(self, spark, folder: Path, table: str) -> None:
        self.folder, self.table = folder, table
        self.sources = Warehouse(
            spark, write_raw_tables(folder, **TABLES | {table: TABLES[table][::2]})
        )

    def stream(self):
        return read_table_stream(self.sources, self.table, DRAIN)

    def run(
        self, start_query: Callable[[], StreamingQuery], failing_write: str = "add_load"
    ) -> None:
        await_jobs(start_query())
        append_parquet_file(self.folder, self.table, TABLES[self.table][1::2])
        with failing_after(failing_write):
            await_jobs(start_query())
        await_jobs(start_query())

    def expect(self, result_df, query_name: str) -> None:
        assert_matches_sql(result_df, sql.load_statement(query_name), str(self.folder))


@pytest.mark.parametrize(
    ("topic", "query"),
    [
        (consumer.TRIP_UPDATES, "stream_trip_updates_to_raw"),
        (consumer.FEED_STATUS, "stream_feed_status_to_raw"),
    ],
)
def test_consumer_writes_exactly_once(spark, tmp_path, warehouse, topic, query):
    harness = RecoveryHarness(spark, tmp_path, "topic_messages")
    log = TableLog(harness.sources)
    # The retry runs a day after the failed attempt.
    times = [clock() + timedelta(days=1), clock(), clock()]
    harness.run(
        lambda: consumer.start_consumer(log, warehouse, [topic], DRAIN, times.pop)[0]
    )
    harness.expect(warehouse.read(topic.table), query)
    assert any(
        Path(warehouse.path(topic.table)).glob(f"{topic.partition_date}=2026-10-06")
    )
    rejected_ids = collect_rows(warehouse.read(topic.rejects_table), "message_id")
    assert rejected_ids and len(set(rejected_ids)) == len(rejected_ids)


def test_messages_are_deduplicated_across_restarts(spark, tmp_path, warehouse):
    harness = RecoveryHarness(spark, tmp_path, "topic_messages")
    harness.run(lambda: distinct.start_distinct_messages(harness.stream(), warehouse))
    deduplicated_df = warehouse.read(distinct.DISTINCT_MESSAGES)
    harness.expect(
        distinct.message_volumes(deduplicated_df), "stream_distinct_messages"
    )


def test_upsert_resumes(spark, tmp_path, warehouse):
    harness = RecoveryHarness(spark, tmp_path, "rt_trip_updates")
    harness.run(lambda: upsert.start_upsert(harness.stream(), warehouse), "upsert")
    harness.expect(warehouse.read(upsert.LATEST_UPDATES), "stream_latest_update_upsert")


def test_refresh_resumes(spark, tmp_path, warehouse):
    harness = RecoveryHarness(spark, tmp_path, "topic_messages")
    events_df = pin(*models(spark, str(tmp_path), "fact_stop_events"))
    inputs = (harness.sources.read("rt_trip_updates"), lambda: events_df)
    harness.run(
        lambda: refresh.start_refresh(
            harness.stream(), *inputs, warehouse, SETTINGS.zone, clock
        ),
        "upsert",
    )
    harness.expect(warehouse.read(refresh.CURRENT_MART), "stream_refresh_realtime")


def test_refresh_deletes_mart_row_without_delays_and_handles_empty_batches(
    spark, tmp_path, warehouse
):
    stop_time = {
        "trip_id": "t",
        "stop_id": "s",
        "stop_sequence": "1",
        "arrival_time": "9:30:00",
    }
    initial_update = report("t", 1) | {
        "stop_id": "s",
        "stop_sequence": 1,
        "arrival_time": utc("2026-10-01"),
    }
    tables = {
        "gtfs_trips": [{"trip_id": "t"}],
        "gtfs_stop_times": [stop_time],
        "rt_trip_updates": [initial_update],
    }
    sources = Warehouse(spark, write_raw_tables(tmp_path, **tables))
    events_df = pin(*models(spark, sources.root, "fact_stop_events"))
    inputs = (sources.read("rt_trip_updates"), lambda: events_df)

    def refresh_and_collect_delays():
        message_stream = read_table_stream(sources, "topic_messages", DRAIN)
        await_jobs(
            refresh.start_refresh(
                message_stream, *inputs, warehouse, SETTINGS.zone, clock
            )
        )
        return collect_rows(warehouse.read(refresh.CURRENT_MART), "avg_delay_mins")

    assert refresh_and_collect_delays() == [(0.0,)]
    update_without_arrival = {
        "trip": {"trip_id": "t", "start_date": "20261001"},
        "stop_time_update": [{"stop_id": "s", "stop_sequence": 1}],
    }
    payload = json.dumps({"trip_update": update_without_arrival}).encode()
    append_parquet_file(
        tmp_path,
        "topic_messages",
        [{"topic": consumer.TRIP_UPDATES.name, "msg_value": payload}],
    )
    assert refresh_and_collect_delays() == []


def test_delay_board_resumes(spark, tmp_path, warehouse):
    harness = RecoveryHarness(spark, tmp_path, "rt_trip_updates")
    stop_times_df = known_calls(
        *models(spark, str(tmp_path), "stg_stop_times", "stg_trips")
    )
    job_args = (lambda: stop_times_df, warehouse, SETTINGS.zone)
    harness.run(lambda: delay_board.start_delay_board(harness.stream(), *job_args))
    harness.expect(
        delay_board.read_route_delays(warehouse), "stream_route_delay_windows"
    )


def test_feed_health_resumes(spark, tmp_path, warehouse):
    harness = RecoveryHarness(spark, tmp_path, "rt_feed_status")
    harness.run(lambda: monitors.start_feed_health(harness.stream(), warehouse))
    harness.expect(monitors.feed_health(warehouse), "stream_feed_health")


def test_vehicle_sessions_resume(spark, tmp_path, warehouse):
    harness = RecoveryHarness(spark, tmp_path, "rt_trip_updates")
    harness.run(lambda: monitors.start_vehicle_sessions(harness.stream(), warehouse))
    harness.expect(monitors.vehicle_sessions(warehouse), "stream_vehicle_sessions")


@pytest.mark.parametrize(
    ("lateness", "sessions"), [(None, [3]), ("10 minutes", [1, 1])]
)
def test_late_row_merges_sessions_unless_lateness_is_limited(
    spark, tmp_path, warehouse, lateness, sessions
):
    for minutes in ([15, 75], [45]):
        times = [utc("2026-10-05") + timedelta(minutes=minute) for minute in minutes]
        append_parquet_file(
            tmp_path,
            "rt_trip_updates",
            [{"vehicle_id": "v", "ingested_at": t} for t in times],
        )
        update_stream = read_table_stream(
            Warehouse(spark, str(tmp_path)), "rt_trip_updates", DRAIN
        )
        await_jobs(monitors.start_vehicle_sessions(update_stream, warehouse, lateness))
    assert [
        n for (n,) in collect_rows(monitors.vehicle_sessions(warehouse), "updates")
    ] == sessions


def test_feed_monitor_uses_no_state_operators_or_python_udfs(
    spark, tmp_path, warehouse
):
    times = [utc("2026-10-05") + timedelta(hours=hour) for hour in range(6)]
    append_parquet_file(
        tmp_path,
        "rt_feed_status",
        [(t.date(), t, "f", t, 1, True, None) for t in times],
    )
    status_stream = read_table_stream(
        Warehouse(spark, str(tmp_path)), "rt_feed_status", DRAIN
    )
    job = monitors.start_feed_health(status_stream, warehouse)
    await_jobs(job)
    assert monitors.feed_health(warehouse).count() == 12
    assert not job.lastProgress.stateOperators
    polls_df = warehouse.read("distinct_polls")
    plan = get_physical_plan(distinct.deduplicate_against(polls_df, polls_df))
    assert "WindowGroupLimit" in plan and "Python" not in plan and "Arrow" not in plan


def report(
    trip_id: str, ingested_day: int, service_day: str | None = "2026-10-01"
) -> dict:
    ingested_at = utc(f"2026-10-{ingested_day:02}")
    return {
        "trip_id": trip_id,
        "start_date": service_day,
        "ingested_date": ingested_at.date(),
        "ingested_at": ingested_at,
    }


def upsert_reports(spark, folder, warehouse, *updates):
    if updates:
        append_parquet_file(folder, "rt_trip_updates", updates)
    update_stream = read_table_stream(
        Warehouse(spark, str(folder)), "rt_trip_updates", DRAIN
    )
    await_jobs(upsert.start_upsert(update_stream, warehouse))
    return warehouse.read(upsert.LATEST_UPDATES).select("trip_id", "ingested_date")


def test_upsert_removes_moved_key_from_old_date_partition(spark, tmp_path, warehouse):
    upsert_reports(
        spark,
        tmp_path,
        warehouse,
        report("a", 2),
        report("b", 2, None),
        report("c", 5, "2026-10-05"),
    )
    unaffected_files = set(
        Path(warehouse.root).rglob("ingested_date=*/start_date=2026-10-05/*")
    )
    result_df = upsert_reports(
        spark, tmp_path, warehouse, report("a", 3), report("a", 1), report("b", 4, None)
    )
    assert_rows(
        result_df,
        [("a", date(2026, 10, 3)), ("b", date(2026, 10, 4)), ("c", date(2026, 10, 5))],
    )
    assert unaffected_files and all(path.exists() for path in unaffected_files)


def test_uncommitted_write_leaves_table_unchanged(
    spark, tmp_path, warehouse, monkeypatch
):
    upsert_reports(spark, tmp_path, warehouse, report("old", 1))

    def fail_publish(*_):
        raise ConnectionError("failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(storage, "publish_text", fail_publish)
        upsert_reports(spark, tmp_path, warehouse, report("new", 1))
    assert collect_rows(warehouse.read(upsert.LATEST_UPDATES), "trip_id") == [("old",)]
    assert collect_rows(upsert_reports(spark, tmp_path, warehouse), "trip_id") == [
        ("new",),
        ("old",),
    ]


def create_stop_events(spark, num_trips: int, arrival_time: str):
    """Create one stop event per trip (IDs 0, 1, ...), all at the same stop and local time."""
    return (
        spark.range(num_trips)
        .selectExpr(
            "string(id) AS trip_id",
            "1L AS stop_sequence",
            "3L AS route_type",
            *(
                f"'s' AS {c}"
                for c in ("stop_id", "stop_name", "route_short_name", "route_type_name")
            ),
            f"'{arrival_time}' AS arrival_time",
        )
        .withColumn(
            "scheduled_arrival_seconds", parse_clock_seconds(col("arrival_time"))
        )
    )


def make_arrival_update(
    trip_id: int,
    ingested_day: int,
    service_day: str | None = "2026-10-01",
    late: int = 0,
) -> dict:
    """Build a trip update with an arrival `late` minutes after 9:30 local time."""
    arrival_time = utc("2026-10-01") + timedelta(minutes=late)
    return report(str(trip_id), ingested_day, service_day) | dict(
        stop_id="s", stop_sequence=1, arrival_time=arrival_time
    )


def test_small_batch_does_not_rewrite_whole_service_day(spark, warehouse):
    def apply_and_count_written_rows(*updates):
        existing_files = set(Path(warehouse.root).rglob("part-*"))
        raw_df = create_df(spark, "rt_trip_updates", updates)
        refresh.apply_updates(
            warehouse, create_stop_events(spark, 1000, "9:30:00"), SETTINGS.zone, raw_df
        )
        new_files = set(Path(warehouse.root).rglob("part-*")) - existing_files
        return sum(pq.read_metadata(file).num_rows for file in new_files)

    apply_and_count_written_rows(
        *(
            make_arrival_update(n, 1 + n % 5, day)
            for n in range(1000)
            for day in ("2026-10-01", None)
        )
    )
    assert (
        apply_and_count_written_rows(
            make_arrival_update(7, 9, late=500), make_arrival_update(8, 9, None)
        )
        < 15
    )
    mart_df = warehouse.read(refresh.CURRENT_MART)
    assert collect_rows(mart_df, "total_trips_analyzed", "avg_delay_mins") == [
        (1000, 0.5)
    ]


def test_batch_joins_only_stop_events_for_updated_trips(spark, warehouse, monkeypatch):
    def apply_batch(*updates):
        raw_df = create_df(spark, "rt_trip_updates", updates)
        refresh.apply_updates(
            warehouse, create_stop_events(spark, 1000, "9:30:00"), SETTINGS.zone, raw_df
        )

    def join_spy(
        updates_df, events_df, zone, original_join=refresh.facts.fact_rt_updates
    ):
        event_counts.append(events_df.count())
        return original_join(updates_df, events_df, zone)

    event_counts = []
    monkeypatch.setattr(refresh.facts, "fact_rt_updates", join_spy)
    apply_batch(make_arrival_update(0, 1))
    apply_batch(make_arrival_update(7, 9))
    assert event_counts == [1000, 1]


def test_batch_scans_staging_once_and_writes_each_stop_position_once(
    spark, warehouse, monkeypatch
):
    def apply_batch(*updates):
        raw_df = create_df(spark, "rt_trip_updates", updates)
        refresh.apply_updates(
            warehouse, create_stop_events(spark, 2, "9:30:00"), SETTINGS.zone, raw_df
        )

    def writer_spy(layout, df, original_writer=Layout.writer):
        scanned_files.extend(
            file for file in df.inputFiles() if f"/{refresh.CURRENT_STAGING}/" in file
        )
        return original_writer(layout, df)

    apply_batch(make_arrival_update(0, 1), make_arrival_update(1, 1))
    scanned_files = []
    monkeypatch.setattr(Layout, "writer", writer_spy)
    apply_batch(make_arrival_update(1, 2, late=4))
    assert scanned_files and len(scanned_files) == len(set(scanned_files))
    for table_name in (refresh.CURRENT_TOTALS, refresh.CURRENT_MART):
        table = warehouse.versions(table_name)
        assert (
            spark.read.parquet(
                f"{table.root}/{table.current().parts[-1].folder}"
            ).count()
            == 1
        )


def test_incremental_edge_case_batches_match_single_load(spark, warehouse):
    first_stop_df = create_stop_events(spark, 2, "9:30:00")
    events_df = first_stop_df.withColumn(
        "stop_sequence", explode(expr("array(1L, 2L, 3L)"))
    )
    # Synthetic updates with null keys and retracted arrivals.
    null_key_updates = [
        make_arrival_update(0, 1) | {column: None} for column in upsert.UPDATE_KEY
    ]
    history = [
        make_arrival_update(0, 2, late=n) | {"stop_sequence": n} for n in (1, 2, 3)
    ]
    next_day_update = make_arrival_update(0, 2, "2026-10-02") | {"stop_sequence": 2}
    retractions = [
        make_arrival_update(0, 4) | {"stop_sequence": n, "arrival_time": None}
        for n in (2, 3)
    ]
    batches = [
        [*history, next_day_update, make_arrival_update(1, 2), *null_key_updates],
        [],
        [
            *retractions,
            *retractions,
            make_arrival_update(1, 1, late=50),
            *null_key_updates,
        ],
    ]
    single_load_warehouse = Warehouse.scratch(spark)
    for target, loads in (
        (warehouse, batches),
        (single_load_warehouse, [sum(batches, [])]),
    ):
        for updates in loads:
            refresh.apply_updates(
                target,
                events_df,
                SETTINGS.zone,
                create_df(spark, "rt_trip_updates", updates),
            )
    for table_name in (
        refresh.CURRENT_STAGING,
        refresh.CURRENT_FACT,
        refresh.CURRENT_MART,
    ):
        assert_rows(
            warehouse.read(table_name),
            collect_rows(single_load_warehouse.read(table_name)),
        )
    mart_df = warehouse.read(refresh.CURRENT_MART)
    assert collect_rows(mart_df, "stop_sequence", "total_trips_analyzed") == [
        (1, 2),
        (2, 1),
    ]


def test_messages_are_decoded_before_downstream_readers_start(spark, warehouse):
    def record_rejects_table_exists(_df):
        rejects_table_exists.append(warehouse.has(topic.rejects_table))

    topic = consumer.TRIP_UPDATES
    rejects_table_exists = []
    # Synthetic message with malformed JSON.
    messages_df = create_df(
        spark, "topic_messages", [{"topic": topic.name, "msg_value": b"{"}]
    )
    consumer.store_messages(
        topic,
        warehouse,
        consumer.local_now,
        Batch(messages_df, 0, "load"),
        record_rejects_table_exists,
    )
    assert (
        rejects_table_exists == [True]
        and warehouse.read(topic.rejects_table).count() == 1
    )


@pytest.mark.parametrize("table", [refresh.CURRENT_FACT, refresh.CURRENT_MART])
def test_initial_load_can_be_retried_after_partial_failure(
    spark, warehouse, monkeypatch, table
):
    def fail_publish_for_table(
        session, path, text, original_publish=storage.publish_text
    ):
        if f"/{table}/" in path:
            raise ConnectionError("failure made up for the test")
        original_publish(session, path, text)

    raw_df = create_df(
        spark,
        "rt_trip_updates",
        [make_arrival_update(0, 1, late=2), make_arrival_update(1, 1, late=5)],
    )
    update_args = (
        warehouse,
        create_stop_events(spark, 2, "9:30:00"),
        SETTINGS.zone,
        raw_df,
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "publish_text", fail_publish_for_table)
        refresh.apply_updates(*update_args)
    refresh.apply_updates(*update_args)
    mart_df = warehouse.read(refresh.CURRENT_MART)
    assert collect_rows(mart_df, "total_trips_analyzed", "avg_delay_mins") == [(2, 3.5)]


def test_both_delay_streams_reload_timetable_between_batches(
    spark, tmp_path, warehouse
):
    def make_message(trip_id):
        stop_update = {
            "stop_id": "s",
            "stop_sequence": 1,
            "arrival": {"time": 1_790_812_800},
        }
        update = {
            "trip": {"trip_id": trip_id, "start_date": "20261001"},
            "stop_time_update": [stop_update],
        }
        payload = json.dumps({"trip_update": update}).encode()
        return {"topic": consumer.TRIP_UPDATES.name, "msg_value": payload}

    def make_job_args(*arrival_times):
        def rebuild_timetable(remaining_times=iter(arrival_times)):
            return warehouse.replace(
                "fact_stop_events", create_stop_events(spark, 2, next(remaining_times))
            )

        return rebuild_timetable, warehouse, SETTINGS.zone

    tables = dict(
        topic_messages=map(make_message, "01"),
        rt_trip_updates=[make_arrival_update(0, 1), make_arrival_update(1, 1)],
    )
    sources = Warehouse(spark, write_raw_tables(tmp_path, **tables))
    message_stream, update_stream = (
        replay_table(sources, table, 2) for table in tables
    )
    history_df = create_df(spark, "rt_trip_updates", [])
    arrival_times = ("9:30:00", "9:30:00", "9:20:00")
    await_jobs(
        refresh.start_refresh(
            message_stream, history_df, *make_job_args(*arrival_times)
        )
    )
    assert collect_rows(warehouse.read(refresh.CURRENT_MART), "avg_delay_mins") == [
        (5.0,)
    ]
    await_jobs(
        delay_board.start_delay_board(update_stream, *make_job_args(*arrival_times))
    )
    assert collect_rows(
        delay_board.read_route_delays(warehouse), "mean_delay_mins"
    ) == [(5.0,)]


@contextmanager
def consuming(spark, folder, warehouse, policy) -> Iterator[Callable[[Callable], None]]:
    """Run the trip update consumer and yield a function that polls until a condition is true."""
    log = TableLog(Warehouse(spark, str(folder)))
    [job] = consumer.start_consumer(
        log, warehouse, [consumer.TRIP_UPDATES], policy, clock
    )

    def wait_until(condition):
        assert any(
            condition() or job.awaitTermination(0.25) for _ in range(400)
        ), "timed out"

    try:
        yield wait_until
    finally:
        job.stop()


def test_running_consumer_flushes_by_parsed_row_count_or_age(
    spark, tmp_path, warehouse
):
    def send_message(num_stop_updates):
        payload = json.dumps(
            {"trip_update": {"stop_time_update": [{}] * num_stop_updates}}
        ).encode()
        message = {"topic": consumer.TRIP_UPDATES.name, "msg_value": payload}
        append_parquet_file(tmp_path, "topic_messages", [message])

    def count_stored_rows():
        return warehouse.read("rt_trip_updates").count()

    def make_commit_check(query_name, batch_id):
        return Path(
            warehouse.root, "_progress", query_name, "commits", str(batch_id)
        ).exists

    topic = consumer.TRIP_UPDATES.name
    send_message(4999)
    with consuming(
        spark, tmp_path, warehouse, FlushPolicy(5000, 3600, 1)
    ) as wait_until:
        wait_until(make_commit_check(f"{topic}.count", 0))
        send_message(0)
        wait_until(make_commit_check(f"{topic}.count", 1))
        assert count_stored_rows() == 0
        send_message(1)
        wait_until(make_commit_check(topic, 0))
    assert count_stored_rows() == 5000
    with consuming(spark, tmp_path, warehouse, FlushPolicy(5000, 1, 1)) as wait_until:
        send_message(0)
        wait_until(make_commit_check(f"{topic}.count", 3))
        send_message(1)
        wait_until(make_commit_check(f"{topic}.count", 4))
    assert count_stored_rows() == 5001


def test_live_build_prunes_partitions_when_consumer_is_sole_writer(
    spark, tmp_path, warehouse
):
    def has_partition_filters():
        live_build = Build(warehouse, warehouse, replace(SETTINGS, mode=Mode.LIVE))
        return "PartitionFilters" in get_physical_plan(
            live_build["stg_rt_live_window"]
        ).replace("Filters: []", "")

    append_parquet_file(tmp_path, "topic_messages", TABLES["topic_messages"])
    log = TableLog(Warehouse(spark, str(tmp_path)))
    await_jobs(*consumer.start_consumer(log, warehouse, policy=DRAIN))
    assert has_partition_filters()
    history_df = create_df(spark, "rt_trip_updates", [report("old", 1)])
    warehouse.add_load("rt_trip_updates", history_df, "history", ("ingested_date",))
    assert not has_partition_filters()

    status_stream = read_table_stream(warehouse, "rt_feed_status", DRAIN)
    await_jobs(monitors.start_feed_health(status_stream, warehouse))
    assert not monitors.feed_health(warehouse).isEmpty()


def test_consumer_requires_history_to_be_imported_with_add_load(
    spark, tmp_path, warehouse
):
    payload = json.dumps(
        {"trip_update": {"trip": {"trip_id": "new"}, "stop_time_update": [{}]}}
    )
    messages = [{"topic": consumer.TRIP_UPDATES.name, "msg_value": payload.encode()}]
    folder = write_raw_tables(
        tmp_path, rt_trip_updates=[report("old", 1)], topic_messages=messages
    )
    external_warehouse = Warehouse(spark, folder)
    with pytest.raises(LayoutError, match="rt_trip_updates"):
        consumer.start_consumer(
            TableLog(external_warehouse), external_warehouse, policy=DRAIN
        )

    history_df = external_warehouse.read("rt_trip_updates")
    warehouse.add_load("rt_trip_updates", history_df, "history", ("ingested_date",))
    await_jobs(
        *consumer.start_consumer(TableLog(external_warehouse), warehouse, policy=DRAIN)
    )
    assert collect_rows(warehouse.read("rt_trip_updates"), "trip_id") == [
        ("new",),
        ("old",),
    ]


@pytest.mark.parametrize(
    ("rows", "seconds", "due"),
    [(0, 999, False), (5000, 0, True), (1, 30, True), (4999, 29.9, False)],
)
def test_default_flush_limits(rows, seconds, due):
    assert FlushPolicy().is_due(rows, seconds) == due


def test_kafka_max_offsets_per_trigger_scales_with_parallelism(spark):
    options = KafkaLog(spark, "made.up:9092").reading("topic")
    assert (
        int(options["maxOffsetsPerTrigger"])
        == 100_000 * spark.sparkContext.defaultParallelism
    )


def test_replay_splits_single_file_into_micro_batches(spark, tmp_path, warehouse):
    append_parquet_file(tmp_path, "rt_trip_updates", [report("a", 1)] * 10)
    batch_sizes = []
    stream = replay_table(Warehouse(spark, str(tmp_path)), "rt_trip_updates", 3)
    await_jobs(
        start_job(
            "count",
            stream,
            warehouse,
            lambda batch: batch_sizes.append(batch.rows.count()),
        )
    )
    assert sorted(batch_sizes) == [2, 4, 4]
