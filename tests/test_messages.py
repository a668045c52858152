"""Tests for message publishing and decoding. Entities are synthetic, some deliberately corrupt."""

import json
import os
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import settings
from kerbside.operators import messages
from kerbside.queries import quality, sql
from kerbside.schemas import RAW_TABLES
from kerbside.sources import streams
from kerbside.sources.fetched import read_feed_snapshots
from tests.support import assert_rows, create_df, write_raw_tables, collect_rows, utc

NOW = datetime.fromisoformat("2026-10-07T09:00+10:30")
SINGLE_STOP_ENTITY = {
    "id": "e",
    "trip_update": {"stop_time_update": [{"stop_id": "s"}]},
}


def create_messages_df(spark, values_and_headers):
    rows = [
        {
            "message_id": message_id,
            "msg_value": (
                value if isinstance(value, bytes | None) else json.dumps(value).encode()
            ),
            "headers": [
                {"key": key, "value": header_value} for key, header_value in headers
            ],
        }
        for message_id, (value, headers) in enumerate(values_and_headers)
    ]
    return create_df(spark, "topic_messages", rows)


def test_entity_explodes_to_one_raw_row_per_stop_update(spark):
    update = {
        "trip": {
            "trip_id": "t",
            "route_id": "",
            "direction_id": 0,
            "start_date": "20261006",
        },
        "vehicle": {"id": "v", "colour": "red"},
        "timestamp": 0,
        "stop_time_update": [
            {"stop_sequence": 0, "stop_id": "a", "arrival": {"time": 86400}},
            {},
        ],
    }
    headers = [("fetched_at", b"2026-10-07T00:15:00+10:30"), ("feed_timestamp", b"60")]
    decoded_df = messages.decode_trip_updates(
        create_messages_df(spark, [({"id": "", "trip_update": update}, headers)]), NOW
    )
    updates_df = messages.trip_update_rows(decoded_df)
    fetch_fields = (date(2026, 10, 7), utc("2026-10-06 13:45"))
    trip_fields = (
        utc("1970-01-01 00:01"),
        "kafka_stream",
        "",
        "t",
        None,
        0,
        "2026-10-06",
        None,
        "v",
        None,
        None,
    )
    stops = [(0, "a", utc("1970-01-02")), (None, None, None)]
    assert_rows(
        updates_df,
        [(*fetch_fields, *trip_fields, *stop, *fetch_fields) for stop in stops],
    )
    assert (
        updates_df.schema.simpleString() == RAW_TABLES["rt_trip_updates"].simpleString()
    )


def test_fetch_time_falls_back_to_the_legacy_header_and_then_to_now(spark):
    new = ("fetched_at", b"2026-01-01T00:00Z")
    legacy = ("fetch_time_local", b"2026-01-02T00:00Z")
    header_lists = [[legacy, new], [legacy], [new, legacy, ("fetched_at", b"")], []]
    header_lists += [
        [legacy, ("fetched_at", b"\xff")],
        [new, ("feed_timestamp", b"soon")],
    ]
    decoded_df = messages.decode_trip_updates(
        create_messages_df(spark, [(SINGLE_STOP_ENTITY, h) for h in header_lists]), NOW
    )
    assert collect_rows(
        decoded_df.filter("problem IS NULL"), "message_id", "fetched_at"
    ) == [
        (0, utc("2026-01-01")),
        (1, utc("2026-01-02")),
        (2, utc("2026-01-02")),
        (3, NOW),
    ]


def test_flags_malformed_payloads_and_type_mismatches(spark):
    payload = json.dumps(SINGLE_STOP_ENTITY).encode()
    values = [
        None,
        b"",
        b"null",
        b"7",
        payload[:-1],
        payload + b" x",
        payload * 2,
        b"[" + payload + b"]",
    ]
    values += [
        payload + b"," + payload,
        payload.replace(b'"', b"'"),
        payload.replace(b'"s"', b'"\xff"'),
    ]
    values += [payload + b'],"closed":true} junk', payload + b',{"_seal":""}]} junk']
    values += [b'{}],"documents":[{},' + payload]
    values += [
        {"id": 7},
        {"id": {}},
        {"trip_update": []},
        {"trip_update": {"timestamp": "1"}},
    ]
    values += [
        {"trip_update": {"stop_time_update": [invalid_update]}}
        for invalid_update in ({"stop_id": 1}, {"stop_sequence": 1.0}, 3)
    ]
    decoded_df = messages.decode_trip_updates(
        create_messages_df(spark, [(value, []) for value in values]), NOW
    )
    assert collect_rows(decoded_df, "problem") == [
        ("the value is not a well-formed entity",)
    ] * len(values)


def test_feed_status_validates_required_fields_and_utc_offset(spark):
    valid_status = {
        "feed_name": "",
        "polled_at": "2026-10-07T00:15:00+10:30",
        "entity_count": 0,
        "http_success": True,
    }
    values = [
        valid_status,
        valid_status | {"polled_at": "2026-10-07T00:15:00"},
        valid_status | {"entity_count": None},
    ]
    decoded_df = messages.decode_feed_status(
        create_messages_df(spark, [(value, []) for value in values])
    )
    assert collect_rows(decoded_df, "message_id", "problem") == [
        (0, None),
        (1, "the poll time has no offset"),
        (2, "entity_count is missing"),
    ]
    expected = (date(2026, 10, 7), utc("2026-10-06 13:45"), "", None, 0, True, None)
    assert_rows(messages.feed_status_rows(decoded_df), [expected])


def test_unreadable_messages_are_counted_for_known_topics(spark, tmp_path):
    topics = [
        messages.TRIP_UPDATES_TOPIC,
        messages.WIRE_UPDATES_TOPIC,
        "gtfs.vehicle_positions",
    ]
    rows = [
        {"topic": topic, "msg_value": value}
        for topic in topics
        for value in (b"", None)
    ]
    rows += [{"topic": messages.FEED_STATUS_TOPIC, "msg_value": b"{}"}]
    report_df = quality.check_unreadable_messages(
        spark, write_raw_tables(tmp_path, topic_messages=rows)
    )
    assert collect_rows(report_df, "topic", "problem", "messages") == [
        (messages.FEED_STATUS_TOPIC, "feed_name is missing", 1),
        (messages.TRIP_UPDATES_TOPIC, "the value is not a well-formed entity", 2),
        (messages.WIRE_UPDATES_TOPIC, "the value is not a well-formed entity", 1),
    ]


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            key: drop_nulls(item) for key, item in value.items() if item is not None
        }
    return [drop_nulls(item) for item in value] if isinstance(value, list) else value


def test_message_round_trips_through_kafka_records(spark):
    sent_df = create_messages_df(spark, [(b"\xff", [("name", b"value")])])
    records_df = streams.to_kafka_records(sent_df).selectExpr(
        "*", "2 AS partition", "5L AS offset", "current_timestamp() AS timestamp"
    )
    received_df = streams.from_kafka_records(records_df)
    assert received_df.schema.simpleString() == sent_df.schema.simpleString()
    assert received_df.first()[:-1] == ((2 << 48) + 5, *sent_df.first()[1:-1])


def encode_varint(value: int) -> bytes:
    value %= 1 << 64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )
