"""Timetable download history for multiple feeds, stored as one row per downloaded file.

File contents are validated map-side. Only validation results and digests are shuffled to decide
which files to load.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    forall,
    inline,
    isnull,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    sha2,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from kerbside.functions.csv_text import (
    extract_data_lines,
    extract_header_line,
    is_valid_record,
    parse_record,
)
from kerbside.functions.text import fingerprint
from kerbside.operators.ordered import first_row_per_group, group_by_chunk_expr
from kerbside.schemas import TIMETABLE_FILES, TRIPS, TimetableFile
from kerbside.sources.storage import pin

_DOWNLOAD_KEY = ["feed_name", "downloaded_at"]
_FILE_NAMES = [file.name for file in TIMETABLE_FILES]


def _by_file(get_value: Callable[[TimetableFile], object]) -> Column:
    """Return ``get_value`` of the declared file matching each row's ``file_name``, or null."""
    name = col("file_name")
    return coalesce(
        *(when(name == file.name, get_value(file)) for file in TIMETABLE_FILES)
    )


def validate_headers(files: DataFrame) -> DataFrame:
    """Validate each declared file's header and report the first mismatched column."""
    name_pairs = zip_with(
        split(_by_file(lambda file: file.header), ","),
        split("found_header", ","),
        lambda expected, found: struct(
            expected.alias("expected"), found.alias("found")
        ),
    )
    mismatch_flags = transform(
        "names", lambda pair: ~pair.expected.eqNullSafe(pair.found)
    )
    mismatch = try_element_at("names", col("first_mismatch").cast("int"))
    return (
        files.filter(col("file_name").isin(_FILE_NAMES))
        .withColumn("found_header", extract_header_line(col("content")))
        .withColumn("names", name_pairs)
        .withColumn(
            "first_mismatch", nullif(array_position(mismatch_flags, True), lit(0))
        )
        .select(
            "file_id",
            "feed_name",
            "file_name",
            "found_header",
            isnull("first_mismatch").alias("passed"),
            "first_mismatch",
            mismatch.expected.alias("expected_name"),
            mismatch.found.alias("found_name"),
        )
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's digest and data line count, plus its load order and validity if declared."""
    content = col("content")

    def is_valid_file(file: TimetableFile) -> Column:
        well_formed = forall(
            "lines", lambda line: is_valid_record(line, len(file.columns))
        )
        return (col("header") == file.header) & well_formed

    return files.withColumns(
        {"header": extract_header_line(content), "lines": extract_data_lines(content)}
    ).select(
        *_DOWNLOAD_KEY,
        "file_name",
        "file_id",
        "content",
        sha2(content, 256).alias("digest"),
        _by_file(TIMETABLE_FILES.index).alias("turn"),
        _by_file(is_valid_file).alias("sound"),
        size("lines").cast("bigint").alias("line_count"),
    )


def download_log(validated_files: DataFrame) -> DataFrame:
    """Return the load outcome of each declared file per download, from ``validate_files`` output.

    A download is ``unchanged`` if it matches the feed's previous valid download. Otherwise its
    files are marked ``missing`` or ``loaded`` in load order until one has ``failed``; the rest are
    ``not_reached``. ``content_hash`` is set only for valid downloads (those with no failed file).

    Whether a download fails depends only on its content, so the history doesn't need to be replayed
    sequentially: each valid download is compared with the previous valid one.
    """
    load_order = col("turn")
    first_failure = col("failed_turn")
    file_entry = when(
        load_order.isNotNull(), struct(load_order, struct("file_id", "line_count"))
    )
    downloads = (
        first_row_per_group(
            validated_files.drop("content"),
            [*_DOWNLOAD_KEY, "file_name"],
            [desc("file_id")],
        )
        .groupBy(_DOWNLOAD_KEY)
        .agg(
            fingerprint("file_name", "digest").alias("content_hash"),
            F.min(when(~col("sound"), load_order)).alias("failed_turn"),
            map_from_entries(collect_list(file_entry)).alias("six_files"),
        )
        .withColumn("sound", first_failure.isNull())
    )
    history = group_by_chunk_expr(downloads, ["feed_name", "sound"], ["downloaded_at"])
    with_previous_hash = history.with_previous("earlier_hash", col("content_hash"))
    file = try_element_at("six_files", load_order)
    outcome = (
        when(col("sound") & (col("content_hash") == col("earlier_hash")), "unchanged")
        .when(load_order > first_failure, "not_reached")
        .when(load_order == first_failure, "failed")
        .when(file.isNull(), "missing")
        .otherwise("loaded")
    )
    return with_previous_hash.select(
        "*", posexplode(lit(_FILE_NAMES)).alias("turn", "file_name")
    ).select(
        *_DOWNLOAD_KEY,
        "file_name",
        outcome.alias("outcome"),
        when(outcome == "loaded", file.line_count).alias("rows_loaded"),
        file.file_id.alias("file_id"),
        when(col("sound"), col("content_hash")).alias("content_hash"),
    )


def get_current_versions(log: DataFrame) -> DataFrame:
    """Return the log row for the latest loaded version of each file in each feed."""
    loaded = log.filter("outcome = 'loaded'")
    return first_row_per_group(
        loaded, ["feed_name", "file_name"], [desc("downloaded_at")]
    )


def get_current_hashes(log: DataFrame) -> DataFrame:
    """Return the content hash of each feed's latest valid download."""
    valid_downloads = log.filter("content_hash IS NOT NULL").select(
        *_DOWNLOAD_KEY, "content_hash"
    )
    return first_row_per_group(valid_downloads, ["feed_name"], [desc("downloaded_at")])


def parse_file_records(
    files: DataFrame, file: TimetableFile, versions: DataFrame
) -> DataFrame:
    """Parse the records of the file versions listed by ``file_id`` in ``versions``.

    The other columns of ``versions`` are prepended to each record. Lines are rebalanced across
    partitions before parsing to avoid skew, since one file can be much larger than the rest.
    """
    metadata_columns = [column for column in versions.columns if column != "file_id"]
    return (
        files.filter(col("file_name") == file.name)
        .select("file_id", "content")
        .join(versions, "file_id")
        .select(
            *metadata_columns, explode(extract_data_lines(col("content"))).alias("line")
        )
        .hint("rebalance")
        .select(
            *metadata_columns, inline(array(parse_record(col("line"), file.schema)))
        )
    )


def get_current_records(
    files: DataFrame, file: TimetableFile, versions: DataFrame
) -> DataFrame:
    """Return a file's records across all feeds, given the output of ``get_current_versions``."""
    selected = versions.filter(col("file_name") == file.name).select(
        *_DOWNLOAD_KEY, "file_id"
    )
    return parse_file_records(files, file, selected)


def detect_trip_changes(files: DataFrame, log: DataFrame) -> DataFrame:
    """Return the trips added, removed or changed between consecutive loads of ``trips.txt``."""
    versions = log.filter(
        (col("outcome") == "loaded") & (col("file_name") == TRIPS.name)
    )
    history = group_by_chunk_expr(
        versions.select(*_DOWNLOAD_KEY, "file_id"), ["feed_name"], ["downloaded_at"]
    )
    versions_to_compare = (
        history.with_previous("before", struct("downloaded_at", "file_id"))
        .filter("before IS NOT NULL")
        .select(
            *_DOWNLOAD_KEY,
            col("before.downloaded_at").alias("previous_at"),
            posexplode(array("before.file_id", "file_id")).alias("side", "file_id"),
        )
    )
    comparison_key = [*_DOWNLOAD_KEY, "previous_at"]
    records = (
        parse_file_records(files, TRIPS, versions_to_compare)
        .filter("trip_id IS NOT NULL")
        .groupBy(*comparison_key, *TRIPS.columns)
        .agg((F.min("side") == 0).alias("in_old"), (F.max("side") == 1).alias("in_new"))
    )
    change_type = (
        when(~bool_or("in_old"), "added")
        .when(~bool_or("in_new"), "removed")
        .when(bool_or(col("in_old") != col("in_new")), "changed")
    )
    return (
        records.groupBy(*_DOWNLOAD_KEY, "trip_id", "previous_at")
        .agg(change_type.alias("change_type"))
        .filter("change_type IS NOT NULL")
    )
