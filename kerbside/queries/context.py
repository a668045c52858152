"""Shared settings and helpers for the built-in queries."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.build import Build
from kerbside.settings import Mode, Settings
from kerbside.sources.warehouse import Warehouse

# Queries read the full history as of a fixed timestamp, so their results are reproducible.
SETTINGS = Settings(mode=Mode.HISTORY, now=datetime(2026, 10, 5, 22, 30, tzinfo=UTC))


def open_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open the raw tables in ``data_dir`` as a warehouse."""
    return Warehouse(spark, data_dir)


def create_build(
    spark: SparkSession, data_dir: str, mode: Mode = Mode.HISTORY
) -> Build:
    """Create a build that reads from ``data_dir`` and writes to a new scratch warehouse."""
    settings = replace(SETTINGS, mode=mode)
    return Build(open_tables(spark, data_dir), Warehouse.scratch(spark), settings)


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table by name."""
    return open_tables(spark, data_dir).read(name)


def models(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Return DataFrames for the named models, computed from the raw tables."""
    return create_build(spark, data_dir).frames(*names)


def materialise_model(
    spark: SparkSession, data_dir: str, name: str, mode: Mode = Mode.HISTORY
) -> DataFrame:
    """Write a model's table, rejected rows and check results, and return the stored table."""
    build = create_build(spark, data_dir, mode)
    build.write(name)
    return build[name]
