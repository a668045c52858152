"""Read and validate a timetable snapshot: a directory of six CSV files.

Each of ``routes.txt``, ``stops.txt``, etc. is either a single file or a directory of part files
that each start with the header. Spark splits large files, so no step reads one in a single task.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, when

from kerbside.functions.csv_text import RFC_4180_OPTIONS, extract_header_line
from kerbside.functions.text import fingerprint
from kerbside.operators.frames import union_all
from kerbside.schemas import TIMETABLE_FILES, TimetableFile
from kerbside.sources import storage

log = logging.getLogger(__name__)


class HeaderError(ValueError):
    """Raised when a file doesn't start with its expected header."""

    def __init__(self, file: TimetableFile, found: str) -> None:
        super().__init__(
            f"{file.name} must start with {file.header!r}, but starts with {found!r}"
        )


class Snapshot(NamedTuple):
    """A snapshot's header-validated files and their content hash."""

    files: list[TimetableFile]
    content_hash: str


def _summarise_parts(df: DataFrame, file: TimetableFile) -> DataFrame:
    """Return the hash of each non-empty part file and whether it starts with the header."""
    line = col("value")
    is_header = line.contains(file.header) & (extract_header_line(line) == file.header)
    is_first_split = col("_metadata.file_block_start") == 0
    lines = df.select(
        line,
        "_metadata.file_path",
        when(is_first_split, monotonically_increasing_id()).alias("line_no"),
    )
    header_is_first = F.min(when(is_header, col("line_no"))) == F.min("line_no")
    return lines.groupBy(lit(file.name).alias("file_name"), "file_path").agg(
        fingerprint(line).alias("hash"),
        coalesce(header_is_first, lit(False)).alias("sound"),
    )


def _read_first_line(df: DataFrame, path: str) -> str:
    is_first_split = (col("_metadata.file_path") == path) & (
        col("_metadata.file_block_start") == 0
    )
    return (
        df.filter(is_first_split).select(extract_header_line(col("value"))).first()[0]
    )


def inspect_snapshot(spark: SparkSession, snapshot_dir: str) -> Snapshot:
    """Hash a snapshot and validate all its headers in one pass. Missing files are only logged."""
    text_dfs = {}
    for file in TIMETABLE_FILES:
        if storage.exists(spark, f"{snapshot_dir}/{file.name}"):
            text_dfs[file] = spark.read.text(f"{snapshot_dir}/{file.name}")
        else:
            log.warning(
                "%s is missing from %s and won't be loaded", file.name, snapshot_dir
            )
    if not text_dfs:
        return Snapshot([], "")

    summaries = (
        union_all(_summarise_parts(df, file) for file, df in text_dfs.items())
        .groupBy("file_name")
        .agg(
            fingerprint("hash").alias("hash"),
            F.min(when(~col("sound"), col("file_path"))).alias("faulty_path"),
        )
    )
    by_name = {row.file_name: row for row in summaries.collect()}
    for file, df in text_dfs.items():
        if file.name not in by_name:
            raise HeaderError(file, "")
        if invalid_path := by_name[file.name].faulty_path:
            raise HeaderError(file, _read_first_line(df, invalid_path))
    return Snapshot(
        list(text_dfs), "\n".join(f"{f.name} {by_name[f.name].hash}" for f in text_dfs)
    )


def read_timetable_file(
    spark: SparkSession, snapshot_dir: str, file: TimetableFile
) -> DataFrame:
    """Read a timetable CSV with all columns as strings. Fails on rows with a wrong field count."""
    reader = spark.read.options(**RFC_4180_OPTIONS, header=True, mode="FAILFAST")
    return reader.schema(file.schema).csv(f"{snapshot_dir}/{file.name}")
