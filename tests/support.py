"""Helpers for building small tables and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.schemas import RAW_TABLES

# Exercise large-scale code paths on small inputs: split groups and disable auto broadcast joins.
LARGE_SCALE_CONF = {
    "spark.kerbside.maxGroupRows": "25",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    assert all(row.keys() <= set(schema.names) for row in records)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from a DDL schema or raw table name. Missing dict keys become nulls."""
    struct = RAW_TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def append_parquet_file(folder: Path, table: str, rows: Iterable[dict | tuple]) -> None:
    """Add one Parquet file to a raw table."""
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(path.iterdir())):03}.parquet"
    pq.write_table(_to_arrow_table(RAW_TABLES[table], rows), path / filename)


def write_raw_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all raw tables, leaving unspecified tables empty."""
    for table in RAW_TABLES:
        append_parquet_file(folder, table, tables.pop(table, []))
    assert not tables
    return str(folder)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so floating-point error can't reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    def to_python_values(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type) and column.type.tz:
            return [value and value.astimezone(UTC) for value in column.to_pylist()]
        return column.to_pylist()

    return sorted(
        zip(*map(to_python_values, table.columns), strict=True), key=_sort_key
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in deterministic order, with timezone-aware timestamps in UTC."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual_rows = collect_rows(df)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the raw tables in a folder."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sql_rows(statement: str, folder: str) -> list[tuple]:
    return _to_sorted_tuples(run_sql(statement, folder))


def assert_matches_sql(df: DataFrame, statement: str, folder: str) -> None:
    expected = run_sql(statement, folder)
    assert df.columns == expected.column_names
    assert_rows(df, _to_sorted_tuples(expected))


@contextmanager
def configured(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration within a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def evaluate(
    spark: SparkSession, schema: str, values: Iterable, expression: Column
) -> list:
    """Evaluate a column expression for each input tuple or scalar, preserving input order."""
    rows = [(i, *(v if isinstance(v, tuple) else (v,))) for i, v in enumerate(values)]
    result_df = create_df(spark, f"place long, {schema}", rows).select(
        "place", expression.alias("result")
    )
    return [
        value for _, value in sorted(collect_rows(result_df), key=lambda row: row[0])
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
