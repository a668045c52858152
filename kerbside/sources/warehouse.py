"""A warehouse of Parquet tables stored under one root directory."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kerbside.schemas import RAW_TABLES, STRING, struct_type
from kerbside.sources import storage
from kerbside.sources.versions import UNORDERED, PendingCommit, Layout, VersionedTable

_UNKNOWN_WRITER = "other"


class LayoutError(ValueError):
    """Raised when a table's storage layout doesn't support the requested operation."""


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables under a root directory.

    Append-only and externally written tables are plain Parquet at ``<name>.parquet``. Tables that
    are overwritten or upserted are versioned under ``<name>``. Raw inputs and built models share
    this layout, so the loaders' output directory can be used as the source of a build.
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage that lasts for the application's lifetime."""
        return cls(spark, storage.create_scratch_folder(spark))

    def versions(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def path(self, name: str) -> str:
        """Return the path where external tools can read the current data as plain Parquet."""
        table = self.versions(name)
        if not (version := table.current()):
            return self._plain_path(name)
        if version.key:
            raise LayoutError(
                f"{name} is revised by key; use Warehouse.read to get its rows"
            )
        return f"{table.root}/{version.parts[0].folder}"

    def has(self, name: str) -> bool:
        """Return whether the table was created or fully written by this library."""
        return self.stamp(name) is not None or storage.exists(
            self.spark, self._schema_path(name)
        )

    def stamp(self, name: str) -> str | None:
        """Return the current version's ``stamp`` metadata, or None if the table is unversioned."""
        version = self.versions(name).current()
        return version and version.stamp

    def read(self, name: str) -> DataFrame:
        """Read the table's current rows. Later overwrites and upserts don't affect the result."""
        if version := self.versions(name).current():
            return self.versions(name).read(version)
        schema = self._schema(name)
        df = self.spark.read.schema(schema).parquet(self._plain_path(name))
        return df if df.columns == schema.names else df.selectExpr(schema.names)

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the table or, if missing, return an empty DataFrame with the template's schema."""
        return self.read(name) if self.has(name) else template_df.limit(0)

    def replace(
        self, name: str, df: DataFrame, layout: Layout = UNORDERED, stamp: str = ""
    ) -> DataFrame:
        """Atomically overwrite a table and return its rows, read back from storage."""
        return _commit_change(self.versions(name).replacement(df, layout, stamp))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        layout: Layout = UNORDERED,
        cleared: DataFrame | None = None,
    ) -> DataFrame:
        """Replace all rows whose key is in ``df`` or ``cleared`` with the rows of ``df``.

        Only the new rows are written and returned. Key matching is null-safe.
        """
        return _commit_change(self.versions(name).revision(df, key, layout, cleared))

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.has(name):
            storage.write_text(self.spark, self._schema_path(name), schema.json())

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table."""
        df.write.parquet(self._open_for(name, _UNKNOWN_WRITER), mode="append")
        self.create(name, df.schema)

    def open_for_loads(self, name: str, schema: StructType, partition_col: str) -> None:
        """Create a table for ``add_load``, or check that the existing one is partitioned by load.

        Spark would silently ignore files located above the ``load_id`` partition directories.
        """
        path = self.path(name)
        orphan_globs = (f"{path}/*.parquet", f"{path}/{partition_col}=*/*.parquet")
        if storage.is_file(self.spark, path) or any(
            storage.glob(self.spark, p) for p in orphan_globs
        ):
            raise LayoutError(
                f"{path} has files that belong to no load; copy its rows to a new folder with"
                " Warehouse.add_load and stream into that"
            )
        self.create(name, schema)

    def add_load(
        self,
        name: str,
        df: DataFrame,
        load_id: str,
        partition_by: tuple[str, ...] = (),
        writer_name: str = _UNKNOWN_WRITER,
    ) -> None:
        """Append rows as one load. Repeating a load overwrites it, so retries are idempotent.

        No data file is written for an empty DataFrame.
        """
        writer = df.withColumn("load_id", lit(load_id)).write
        writer.partitionBy(*partition_by, "load_id").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._open_for(name, writer_name), mode="overwrite")
        self.create(name, df.schema)

    def loads(self, name: str) -> DataFrame:
        """Read a table written by ``add_load``, including its ``load_id`` column."""
        schema = StructType([*self._schema(name), *struct_type(load_id=STRING)])
        return self.spark.read.schema(schema).parquet(self._plain_path(name))

    def writers(self, name: str) -> set[str]:
        """Return the names of the writers that have appended to a table."""
        marker_paths = storage.glob(self.spark, f"{self._plain_path(name)}/_writers/*")
        return {marker_path.rpartition("/")[2] for marker_path in marker_paths}

    def note(self, name: str) -> str | None:
        """Read a small state value that a job saved for its next run, such as a content hash."""
        return storage.read_text(self.spark, f"{self.root}/_notes/{name}")

    def set_note(self, name: str, text: str) -> None:
        storage.write_text(self.spark, f"{self.root}/_notes/{name}", text)

    def _open_for(self, name: str, writer_name: str) -> str:
        """Register a writer for an append-only table and return the table's path."""
        if self.stamp(name) is not None:
            raise LayoutError(f"{name} has versions, so rows can't be appended to it")
        marker_path = f"{self._plain_path(name)}/_writers/{writer_name}"
        if not storage.exists(self.spark, marker_path):
            storage.write_text(self.spark, marker_path, "")
        return self._plain_path(name)

    def _plain_path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _schema_path(self, name: str) -> str:
        return f"{self._plain_path(name)}/_schema.json"

    def _schema(self, name: str) -> StructType:
        if name in RAW_TABLES:
            return RAW_TABLES[name]
        schema_json = storage.read_text(self.spark, self._schema_path(name))
        if schema_json is None:
            raise LookupError(f"there is no table {name} in {self.root}")
        return StructType.fromJson(json.loads(schema_json))


def _commit_change(change: PendingCommit) -> DataFrame:
    change.commit()
    return change.rows
