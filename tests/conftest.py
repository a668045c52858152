"""Shared pytest fixtures and Spark configuration."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from kerbside import Warehouse, create_session
from tests.awkward import generate_edge_case_tables
from tests.support import data_folder, write_raw_tables

# The tests run many small plans once each and write many small files. Using only the C1 JIT
# compiler is fastest for this workload, and without checksum files Hadoop spawns far fewer
# subprocesses.
_LOCAL_SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a session time zone that is neither UTC nor the network's to expose any dependence on it.
    conf = _LOCAL_SPARK_CONF | {"spark.sql.session.timeZone": "America/St_Johns"}
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(1)
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, awkward_folder) -> str:
    """Return the raw table directory for the sample dataset, then for the edge-case dataset."""
    return data_folder("sf0.01") if request.param == "sample" else awkward_folder


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
