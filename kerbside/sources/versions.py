"""Versioned tables with atomic commits.

Data is written to a new directory and becomes visible once a numbered commit file references it.
Nothing is overwritten, so a failed write leaves the table unchanged and readers get snapshot
isolation. A version consists of one base part plus any delta parts that replace rows by key.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.types import StructType

from kerbside.operators.frames import repartition_by_range, union_all
from kerbside.schemas import BOOLEAN, struct_type
from kerbside.sources import storage
from kerbside.sources.scans import short_scans

MAX_PARTS = 8

# Tombstone flag: marks a key-only row, which allows a key to be deleted without replacement rows.
_BARE = "_bare"


@dataclass(frozen=True)
class Layout:
    """Partitioning and clustering settings for a table's files.

    Attributes:
        partition_by: Partition columns, with one directory per value.
        cluster_by: Clustering columns. Each file holds a narrow, sorted range of their values, so
            filters on them skip most files.
        gather: Whether to shuffle rows by partition or range before writing. Without the shuffle,
            every task writes a file to each partition it has rows for, and the input to a
            clustered table must already be range-partitioned.
    """

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    gather: bool = True

    def writer(self, df: DataFrame) -> DataFrameWriter:
        layout_cols = (*self.partition_by, *self.cluster_by)
        if self.cluster_by:
            partitioned_df = (
                repartition_by_range(df, layout_cols) if self.gather else df
            )
            df = partitioned_df.sortWithinPartitions(*layout_cols)
        elif self.partition_by and self.gather:
            # Unlike repartition, rebalance splits a skewed date partition across several tasks.
            df = df.hint("rebalance", *layout_cols)
        return df.write.partitionBy(*self.partition_by)


UNORDERED = Layout()


class Part(NamedTuple):
    """A data directory and its size in bytes."""

    folder: str
    size: int


class Version(NamedTuple):
    """A table snapshot. ``stamp`` holds writer-defined metadata for later runs."""

    schema: StructType
    parts: list[Part]
    key: Sequence[str]
    stamp: str


class PendingCommit(NamedTuple):
    """Staged rows, read back from storage, and the callback that commits them."""

    rows: DataFrame
    commit: Callable[[], None]


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored in one directory. Supports only one writer at a time."""

    spark: SparkSession
    root: str

    def current(self) -> Version | None:
        """Return the latest version, or None if there are no commits."""
        if not (num_commits := self._commits()):
            return None
        commit = json.loads(
            storage.read_text(self.spark, self._commit_path(num_commits - 1))
        )
        parts = [Part(*part) for part in commit["parts"]]
        return Version(
            StructType.fromJson(commit["schema"]), parts, commit["key"], commit["stamp"]
        )

    def read(self, version: Version) -> DataFrame:
        """Read the table as of the given version."""
        if not version.key:
            return self._scan(version.schema, version.parts[0]).select(
                version.schema.names
            )
        return self._merged(version).filter(isnull(_BARE)).select(version.schema.names)

    def replacement(self, df: DataFrame, layout: Layout, stamp: str) -> PendingCommit:
        """Stage a full overwrite of the table."""
        version = Version(df.schema, [self._write(df, layout)], (), stamp)
        return PendingCommit(self.read(version), lambda: self._commit(version))

    def revision(
        self,
        df: DataFrame,
        key: Sequence[str],
        layout: Layout,
        deletes: DataFrame | None,
    ) -> PendingCommit:
        """Stage an upsert: ``df`` replaces all rows whose key is in ``df`` or ``deletes``."""
        tombstones = (
            [] if deletes is None else [deletes.select(*key, lit(True).alias(_BARE))]
        )
        delta = Version(
            df.schema, [self._write(union_all([df, *tombstones]), layout)], key, ""
        )

        def commit() -> None:
            previous = self.current()
            parts = [*previous.parts, *delta.parts] if previous else delta.parts
            self._commit(self._compacted(delta._replace(parts=parts), layout))

        return PendingCommit(self.read(delta), commit)

    def superseded(self) -> list[str]:
        """List the data directories that the latest version doesn't reference."""
        version = self.current()
        used = tuple(part.folder for part in version.parts) if version else ()
        return [
            p
            for p in storage.glob(self.spark, f"{self.root}/rows-*")
            if not p.endswith(used)
        ]

    def _compacted(self, version: Version, layout: Layout) -> Version:
        """Compact the most recent parts if the version has more than ``MAX_PARTS``.

        A part is rewritten only once the later parts together are at least as large, which keeps
        amortised write amplification logarithmic.
        """
        parts = version.parts
        for start, part in enumerate(parts[:-1] if len(parts) > MAX_PARTS else []):
            if part.size <= sum(later_part.size for later_part in parts[start + 1 :]):
                merged_df = self._merged(version._replace(parts=parts[start:]))
                merged_df = merged_df if start else merged_df.filter(isnull(_BARE))
                return version._replace(
                    parts=[*parts[:start], self._write(merged_df, layout)]
                )
        return version

    def _merged(self, version: Version) -> DataFrame:
        """Merge a version's parts, taking each key's rows from the latest part containing it."""
        schema = StructType([*version.schema, *struct_type(**{_BARE: BOOLEAN})])
        part_dfs = [self._scan(schema, part) for part in version.parts]
        if len(part_dfs) == 1:
            return part_dfs[0]
        indexed_dfs = [df.withColumn("_part", lit(i)) for i, df in enumerate(part_dfs)]
        join_key = struct(*version.key)
        delta_keys = union_all(indexed_dfs[1:]).select(join_key.alias("_key"), "_part")
        latest_df = delta_keys.groupBy("_key").agg(F.max("_part").alias("_last"))
        # Rows in the last part are never superseded, so exclude them from the join's shuffle.
        older_df = union_all(indexed_dfs[:-1]).join(
            latest_df, join_key == col("_key"), "left"
        )
        retained_df = older_df.filter("_part = coalesce(_last, 0)").select(schema.names)
        return retained_df.unionByName(part_dfs[-1])

    def _scan(self, schema: StructType, part: Part) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{part.folder}")

    def _write(self, df: DataFrame, layout: Layout) -> Part:
        part_dir = f"rows-{uuid.uuid4().hex}"
        with short_scans(self.spark):
            layout.writer(df).parquet(
                f"{self.root}/{part_dir}", compression=storage.COMPRESSION
            )
        return Part(part_dir, storage.size(self.spark, f"{self.root}/{part_dir}"))

    def _commit(self, version: Version) -> None:
        commit_json = json.dumps(
            version._asdict() | {"schema": version.schema.jsonValue()}
        )
        storage.publish_text(
            self.spark, self._commit_path(self._commits()), commit_json
        )

    def _commits(self) -> int:
        """Count commits by binary search, since streaming creates too many to list each time."""

        def is_missing(commit_number: int) -> bool:
            return not storage.exists(self.spark, self._commit_path(commit_number))

        low = high = 0
        while not is_missing(high):
            low, high = high + 1, 2 * high + 1
        return bisect_left(range(high), True, low, key=is_missing)

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.root}/_commits/{commit_number}.json"
