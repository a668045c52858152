"""Readers for downloaded files, stored one per request as ``<folder>/<feed name>/<any name>``.

A file's modification time is used as its download time.
"""

import hashlib
import io
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    element_at,
    isnull,
    split,
    transform,
    when,
    xxhash64,
)

from kerbside.functions.documents import evaluate_once
from kerbside.functions.instants import format_local_iso
from kerbside.functions.realtime_wire import WIRE_FEED, as_entity
from kerbside.functions.wire import from_wire
from kerbside.schemas import TIMETABLE_FILES

_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def _read_downloads(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{folder}/*/*{suffix}")
    return files.withColumn("feed_name", element_at(split("path", "/"), -2))


def read_timetable_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Extract ``.zip`` downloads into the ``timetable_files`` schema, one member at a time.

    If a member is not a timetable file or not valid UTF-8, its content is replaced by its hash.
    A corrupt archive emits its hash as the content of the first timetable file. A hash fails header
    validation, so the loader logs that timetable file as failed and other downloads are unaffected.
    """
    expected_names = [file.name for file in TIMETABLE_FILES]

    def decode_or_hash(name: str, data: bytes) -> str:
        with suppress(UnicodeDecodeError):
            if name in expected_names:
                return data.decode()
        return hashlib.sha256(data).hexdigest()

    def iter_members(archive: bytes) -> Iterator[tuple[str, str]]:
        try:
            with zipfile.ZipFile(io.BytesIO(archive)) as zip_file:
                for entry in zip_file.infolist():
                    if not entry.is_dir():
                        yield entry.filename, decode_or_hash(
                            entry.filename, zip_file.read(entry)
                        )
        except _ARCHIVE_ERRORS:
            yield expected_names[0], hashlib.sha256(archive).hexdigest()

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, archive in enumerate(batch["content"]):
                meta = batch.drop_columns("content").slice(row_index, 1)
                for member_index, (name, text) in enumerate(
                    iter_members(archive.as_py())
                ):
                    columns = [*meta.columns, [member_index], [name], [text]]
                    yield pa.record_batch(
                        columns, [*meta.schema.names, "place", "name", "text"]
                    )

    archives = _read_downloads(spark, folder, ".zip").drop("length")
    extracted = archives.mapInArrow(
        unzip,
        f"{archives.drop('content').schema.toDDL()}, place bigint, name string, text string",
    )
    # IDs increase within an archive because the last file with a given name takes precedence.
    return extracted.selectExpr(
        "shiftright(xxhash64(path, modificationTime), 1) + place AS file_id",
        "feed_name",
        "modificationTime AS downloaded_at",
        "name AS file_name",
        "text AS content",
    )


def read_feed_snapshots(spark: SparkSession, folder: str, zone: str) -> DataFrame:
    """Decode ``.pb`` GTFS Realtime responses into the ``feed_polls`` schema.

    A response that cannot be decoded is recorded as a failed poll.
    """
    decoded = evaluate_once(from_wire(col("content"), WIRE_FEED))
    responses = _read_downloads(spark, folder, ".pb").withColumn("feed", decoded)
    return responses.select(
        xxhash64("path").alias("poll_id"),
        "feed_name",
        format_local_iso(col("modificationTime"), zone).alias("fetched_at"),
        col("feed.header.timestamp").alias("feed_timestamp"),
        when(isnull("feed"), "the response is not a feed message").alias(
            "error_message"
        ),
        transform("feed.entity", as_entity).alias("entities"),
    )
