"""Incrementally load timetable downloads for multiple feeds, regardless of order or batching.

Every received file is retained, since a late-arriving download can change how newer ones should
have been handled. Each run reprocesses the feeds that have new files, and rewrites a table's rows
only for feeds whose current version of that file has changed.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, lit, zeroifnull

from kerbside.operators import downloads
from kerbside.operators.frames import union_all
from kerbside.schemas import TIMETABLE_FILES, TimetableFile
from kerbside.session import run_concurrently
from kerbside.sources.storage import pin
from kerbside.sources.versions import UNORDERED, PendingCommit
from kerbside.sources.warehouse import Warehouse

DOWNLOAD_FILES_TABLE = "download_files"
DOWNLOAD_LOG_TABLE = "download_log"
FEED_HASHES_TABLE = "feed_hashes"


def get_table_name(file: TimetableFile) -> str:
    """Return the name of the table that holds each feed's current version of a file."""
    return f"feed_{file.table}"


def _changed_files(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the (feed, file name) pairs whose current version was added, changed or removed."""
    key_cols = ["feed_name", "file_name", "file_id"]
    combined_df = current_df.select(key_cols).union(previous_df.select(key_cols))
    return (
        combined_df.groupBy(key_cols)
        .count()
        .filter("count = 1")
        .select(key_cols[:2])
        .distinct()
    )


def load_downloads(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Ingest previously unseen files and return the download log with each file's outcome.

    ``download_log``, ``feed_hashes`` and the six ``feed_gtfs_`` tables end up the same as if all
    files had been loaded in one batch. Nothing is committed until every write has succeeded.
    """

    def stage_upsert(
        name: str, df: DataFrame, key: str, delete_keys_df: DataFrame | None = None
    ) -> PendingCommit:
        return warehouse.versions(name).revision(df, [key], UNORDERED, delete_keys_df)

    if warehouse.has(DOWNLOAD_FILES_TABLE):
        files_df = files_df.join(
            warehouse.read(DOWNLOAD_FILES_TABLE), "file_id", "left_anti"
        )
        if files_df.select("file_id").isEmpty():
            return warehouse.read(DOWNLOAD_LOG_TABLE)
    pending_files = stage_upsert(
        DOWNLOAD_FILES_TABLE, downloads.validate_files(files_df), "file_id"
    )
    affected_feeds_df = pending_files.rows.select("feed_name").distinct()

    def read_affected_rows(name: str, template_df: DataFrame) -> DataFrame:
        return warehouse.read_or_empty(name, template_df).join(
            affected_feeds_df, "feed_name", "left_semi"
        )

    history_df = pending_files.rows.unionByName(
        read_affected_rows(DOWNLOAD_FILES_TABLE, pending_files.rows)
    )
    pending_log = stage_upsert(
        DOWNLOAD_LOG_TABLE, downloads.download_log(history_df), "feed_name"
    )
    versions_df = pin(downloads.get_current_versions(pending_log.rows))
    changed_df = pin(
        _changed_files(
            versions_df,
            downloads.get_current_versions(
                read_affected_rows(DOWNLOAD_LOG_TABLE, pending_log.rows)
            ),
        )
    )
    changed_names = {
        name for (name,) in changed_df.select("file_name").distinct().collect()
    }

    def stage_file(file: TimetableFile) -> PendingCommit:
        changed_feeds_df = changed_df.filter(col("file_name") == file.name)
        new_versions_df = versions_df.join(
            changed_feeds_df, ["feed_name", "file_name"], "left_semi"
        )
        records_df = downloads.get_current_records(history_df, file, new_versions_df)
        return stage_upsert(
            get_table_name(file), records_df, "feed_name", changed_feeds_df
        )

    files_to_load = [
        f
        for f in TIMETABLE_FILES
        if f.name in changed_names or not warehouse.has(get_table_name(f))
    ]
    pending_tables = run_concurrently(
        warehouse.spark,
        *(partial(stage_file, file) for file in files_to_load),
        partial(
            stage_upsert,
            FEED_HASHES_TABLE,
            downloads.get_current_hashes(pending_log.rows),
            "feed_name",
        ),
    )
    # Mark the files as received last, so they are reprocessed if the run fails between commits.
    for pending in (*pending_tables, pending_log, pending_files):
        pending.commit()
    return warehouse.read(DOWNLOAD_LOG_TABLE)


def read_stored_versions(warehouse: Warehouse) -> DataFrame:
    """Return each feed's current version of each file, with its stored row and character counts."""

    def read_row_lengths(file: TimetableFile) -> DataFrame:
        char_count = length(concat_ws("", *file.columns)).alias("chars")
        file_name = lit(file.name).alias("file_name")
        return warehouse.read(get_table_name(file)).select(
            "feed_name", file_name, "downloaded_at", char_count
        )

    key_cols = ["feed_name", "file_name", "downloaded_at"]
    versions_df = downloads.get_current_versions(
        warehouse.read(DOWNLOAD_LOG_TABLE)
    ).select(key_cols)
    return (
        union_all([versions_df, *map(read_row_lengths, TIMETABLE_FILES)])
        .groupBy(key_cols)
        .agg(
            count("chars").alias("row_count"),
            zeroifnull(F.sum("chars")).alias("total_chars"),
        )
    )
