"""Shared storage: small text files, scratch folders and checkpoints that survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.scans import short_scans

# Parquet compression codec for the library's own tables.
COMPRESSION = "zstd"

_HADOOP_PATH = "org.apache.hadoop.fs.Path"

# Maps each DataFrame returned by ``pin`` to its backing scratch folder.
_PINNED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists. Supports any file system accessible to Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so that readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"could not create {path}")


def _delete_on_exit(spark: SparkSession, new_folder: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, new_folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return new_folder


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, since a cluster's machines share no disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            shared_dir or _delete_on_exit(spark, tempfile.mkdtemp(prefix="kerbside-"))
        )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when the application exits."""
    return _delete_on_exit(
        spark, f"{checkpoint_folder(spark)}/scratch-{uuid.uuid4().hex}"
    )


def pin(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame by writing it to a scratch table and reading it back.

    This truncates the lineage and gives Spark accurate size statistics. A join then broadcasts the
    DataFrame only if it is under the broadcast threshold, and otherwise uses a shuffle join, in
    which adaptive query execution can split skewed partitions.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark)
    with short_scans(spark):
        df.write.mode("append").parquet(path, compression=COMPRESSION)
    pinned = spark.read.schema(df.schema).parquet(path)
    _PINNED_PATHS[pinned] = path
    return pinned


def release_pinned(*pinned: DataFrame) -> None:
    """Delete the scratch tables created by ``pin``. The DataFrames must no longer be in use."""
    for df in pinned:
        fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, _PINNED_PATHS.pop(df))
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names from the JVM."""
    return len(df._jdf.inputFiles())
