"""Encode feed polls as Kafka messages and decode messages into raw table rows.

A message has the columns ``topic``, ``msg_key``, ``msg_value`` and ``headers``. Decoders keep
every message and add a ``problem`` column with the decoding error, or null for valid messages.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    posexplode,
    struct,
    to_json,
    try_element_at,
    try_validate_utf8,
    when,
)

from kerbside.functions import instants
from kerbside.functions.documents import evaluate_once, with_parsed_json
from kerbside.functions.numbers import parse_integer
from kerbside.functions.realtime_wire import WIRE_ENTITY, as_entity, to_wire_entity
from kerbside.functions.text import empty_as_null
from kerbside.functions.wire import from_wire, to_wire
from kerbside.schemas import ENTITY, HEADERS, POLL_STATUS

TRIP_UPDATES_TOPIC = "gtfs.trip_updates"
WIRE_UPDATES_TOPIC = "gtfs.trip_updates.pb"
FEED_STATUS_TOPIC = "gtfs.feed_status"

FETCH_HEADER = "fetched_at"
LEGACY_FETCH_HEADER = "fetch_time_local"
FEED_TIME_HEADER = "feed_timestamp"

# Source identifier recorded in the raw table for streamed rows.
STREAM_ORIGIN = "kafka_stream"


def message_key(entity: Column) -> Column:
    """Build the key that preserves per-trip order: ``trip_<id>``, falling back to the entity id."""
    trip_key = concat(lit("trip_"), empty_as_null(entity.trip_update.trip.trip_id))
    return coalesce(trip_key, entity.id, lit(""))


def _build_headers(headers: dict[str, Column]) -> Column:
    pairs = (struct(lit(name), value.cast("string")) for name, value in headers.items())
    return array(*pairs).cast(HEADERS)


def build_trip_update_messages(
    polls: DataFrame, use_protobuf: bool = False
) -> DataFrame:
    """Build one message per entity of each successful poll, with fetch and feed time headers.

    Values are JSON by default. With ``use_protobuf``, they are encoded as GTFS Realtime protobuf
    and assigned to the protobuf topic.
    """
    entity = col("entity")
    value = (
        to_wire("numbered", WIRE_ENTITY)
        if use_protobuf
        else to_json(entity).cast("binary")
    )
    headers = {
        FETCH_HEADER: col("fetched_at"),
        LEGACY_FETCH_HEADER: col("fetched_at"),
        FEED_TIME_HEADER: coalesce("feed_timestamp", lit(0)),
    }
    return (
        polls.filter("error_message IS NULL")
        .select(
            "poll_id",
            _build_headers(headers).alias("headers"),
            posexplode("entities").alias("place", "entity"),
        )
        .filter(entity.isNotNull())
        .withColumn(
            "numbered",
            evaluate_once(to_wire_entity(entity)) if use_protobuf else entity,
        )
        .select(
            "poll_id",
            (col("place") + 1).cast("bigint").alias("entity_no"),
            lit(WIRE_UPDATES_TOPIC if use_protobuf else TRIP_UPDATES_TOPIC).alias(
                "topic"
            ),
            message_key(entity).cast("binary").alias("msg_key"),
            value.alias("msg_value"),
            "headers",
        )
    )


def build_poll_status_messages(polls: DataFrame) -> DataFrame:
    """Build one status message per poll, to distinguish an empty feed from a failing one."""
    succeeded = isnull("error_message")
    entity_count = array_size(array_compact("entities"))
    status = struct(
        "feed_name",
        col("fetched_at").alias("polled_at"),
        when(succeeded, coalesce("feed_timestamp", lit(0))).alias("feed_timestamp"),
        coalesce(when(succeeded, entity_count), lit(0)).alias("entity_count"),
        succeeded.alias("http_success"),
        "error_message",
    )
    return polls.select(
        "poll_id",
        lit(None).cast("bigint").alias("entity_no"),
        lit(FEED_STATUS_TOPIC).alias("topic"),
        col("feed_name").cast("binary").alias("msg_key"),
        to_json(status, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
        lit(None).cast(HEADERS).alias("headers"),
    )


def header_value(name: Column | str) -> Column:
    """Return the last ``name`` header as text, without UTF-8 validation; null if absent or empty."""
    matching_headers = F.filter("headers", lambda header: header.key == name)
    return empty_as_null(try_element_at(matching_headers, lit(-1)).value).cast("string")


def decode_headers(messages: DataFrame) -> DataFrame:
    """Return one row per message and header name, using the last value of a repeated header."""
    header_names = array_distinct(array_compact("headers.key"))
    return messages.withColumn("header_name", explode(header_names)).select(
        "message_id",
        "header_name",
        "topic",
        try_validate_utf8(header_value(col("header_name"))).alias("header_value"),
    )


def _with_fetch_metadata(messages: DataFrame, now: datetime) -> DataFrame:
    """Parse the headers of messages with a decoded ``entity`` and record errors in ``problem``."""
    fetch_text = coalesce(
        header_value(FETCH_HEADER),
        header_value(LEGACY_FETCH_HEADER),
        lit(now.isoformat()),
    )
    feed_epoch = parse_integer(coalesce(header_value(FEED_TIME_HEADER), lit("0")))
    with_headers = messages.withColumns(
        {"fetch_text": fetch_text, "feed_epoch": feed_epoch}
    )
    fetch_text = col("fetch_text")
    feed_epoch = col("feed_epoch")
    error_reason = (
        when(isnull("entity"), "the value is not a well-formed entity")
        .when(isnull("fetched_at"), "the fetch time is unreadable")
        .when(
            feed_epoch.isNull() | ~instants.is_valid_epoch(feed_epoch),
            "the feed time is unreadable",
        )
    )
    return with_headers.withColumns(
        {
            "fetched_at": instants.parse_iso_timestamp(fetch_text),
            "fetched_date": instants.extract_local_date(fetch_text),
        }
    ).withColumn("problem", error_reason)


def decode_trip_updates(messages: DataFrame, now: datetime) -> DataFrame:
    """Decode JSON trip updates. A missing fetch time defaults to ``now``, given in local time."""
    return _with_fetch_metadata(
        with_parsed_json(messages, "entity", "msg_value", ENTITY), now
    )


def with_wire_entity(messages: DataFrame) -> DataFrame:
    """Add ``entity``, decoded from GTFS Realtime protobuf; null if the payload is malformed."""
    decoded = evaluate_once(from_wire(col("msg_value"), WIRE_ENTITY))
    return messages.withColumn("entity", decoded).withColumn(
        "entity", as_entity(col("entity"))
    )


def decode_wire_trip_updates(messages: DataFrame, now: datetime) -> DataFrame:
    """Decode protobuf trip updates. Otherwise behaves like ``decode_trip_updates``."""
    return _with_fetch_metadata(with_wire_entity(messages), now)


def explode_stop_updates(decoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each ``entity`` into one row per stop update, numbered from 1, keeping raw values."""
    trips = decoded.selectExpr(
        *extra_columns, "entity.id AS entity_id", "entity.trip_update.*"
    )
    return trips.selectExpr(
        "*", "posexplode(stop_time_update) AS (place, stop)"
    ).selectExpr(
        *extra_columns,
        "place + 1L AS update_no",
        "entity_id",
        "trip.*",
        "vehicle.id AS vehicle_id",
        "vehicle.label AS vehicle_label",
        "timestamp AS update_epoch",
        "stop.stop_sequence",
        "stop.stop_id",
        "stop.arrival.time AS arrival_epoch",
    )


def trip_update_rows(decoded: DataFrame) -> DataFrame:
    """Build ``rt_trip_updates`` rows from valid messages. Empty strings and epoch 0 become null."""

    def null_if_empty(column: str) -> Column:
        return empty_as_null(col(column)).alias(column)

    def to_timestamp(column: str, alias: str) -> Column:
        return instants.epoch_to_timestamp(col(column)).alias(alias)

    valid_messages = decoded.filter("problem IS NULL")
    return explode_stop_updates(
        valid_messages, "fetched_date", "fetched_at", "feed_epoch"
    ).select(
        col("fetched_date").alias("ingested_date"),
        col("fetched_at").alias("ingested_at"),
        to_timestamp("feed_epoch", "feed_timestamp"),
        lit(STREAM_ORIGIN).alias("source_gcs_uri"),
        "entity_id",
        null_if_empty("trip_id"),
        null_if_empty("route_id"),
        "direction_id",
        instants.format_iso_date(col("start_date")).alias("start_date"),
        null_if_empty("schedule_relationship"),
        null_if_empty("vehicle_id"),
        null_if_empty("vehicle_label"),
        to_timestamp("update_epoch", "trip_update_timestamp"),
        "stop_sequence",
        null_if_empty("stop_id"),
        to_timestamp("arrival_epoch", "arrival_time"),
        "fetched_date",
        "fetched_at",
    )


def decode_feed_status(messages: DataFrame) -> DataFrame:
    """Decode poll-status messages into a ``status`` column."""
    status = col("status")
    required_fields = ("feed_name", "polled_at", "entity_count", "http_success")
    missing_field_error = coalesce(
        *(when(status[name].isNull(), f"{name} is missing") for name in required_fields)
    )
    error_reason = (
        when(status.isNull(), "the value is not a well-formed status")
        .when(missing_field_error.isNotNull(), missing_field_error)
        .when(isnull("polled_at"), "the poll time is unreadable")
        .when(~instants.has_offset(status.polled_at), "the poll time has no offset")
    )
    return (
        with_parsed_json(
            messages, "status", "msg_value", POLL_STATUS, free_text=["error_message"]
        )
        .withColumn("polled_at", instants.parse_iso_timestamp(status.polled_at))
        .withColumn("problem", error_reason)
    )


def feed_status_rows(decoded: DataFrame) -> DataFrame:
    """Build ``rt_feed_status`` rows from valid messages."""
    return decoded.filter("problem IS NULL").select(
        instants.extract_local_date(col("status.polled_at")).alias("polled_date"),
        "polled_at",
        "status.feed_name",
        instants.epoch_to_timestamp(col("status.feed_timestamp")).alias(
            "feed_timestamp"
        ),
        "status.entity_count",
        "status.http_success",
        "status.error_message",
    )
