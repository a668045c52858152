"""Test that ordered operators return the same rows regardless of how groups are chunked."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from kerbside.operators import ordered
from tests.support import LARGE_SCALE_CONF, assert_rows, configured, create_df

SCHEMA = "key string, at long, value long"


def sample_groups() -> list[list[tuple]]:
    rng = random.Random(3)
    keys = ["hot"] * 200 + [None] * 30 + [f"k{i // 3}" for i in range(30)] + ["single"]
    times = rng.sample(range(-500, 2000), len(keys))
    rows = [
        (k, time, rng.choice([None, -2, 1, 5]))
        for k, time in zip(keys, times, strict=True)
    ]
    return [
        sorted(group, key=lambda row: row[1])
        for _, group in groupby(rows, lambda r: r[0])
    ]


GROUPS = sample_groups()


@pytest.fixture(scope="module")
def rows(spark):
    return create_df(
        spark, SCHEMA, [row for group in GROUPS for row in reversed(group)]
    )


@pytest.fixture(scope="module", params=["whole", "by_range", "by_expression"])
def groups(request, spark, rows):
    chunk_expr = floor(col("at") / 50) if request.param == "by_expression" else None
    with configured(spark, {} if request.param == "whole" else LARGE_SCALE_CONF):
        ordered_groups = ordered.group_by_chunk_expr(rows, ["key"], ["at"], chunk_expr)
    assert (ordered_groups.chunked is None) == (request.param == "whole")
    return ordered_groups


def build_expected_rows(window_fn) -> list[tuple]:
    return [
        (*row, value)
        for group in GROUPS
        for row, value in zip(group, window_fn([row[2] for row in group]), strict=True)
    ]


def test_previous(groups):
    assert_rows(
        groups.with_previous("x", col("value")),
        build_expected_rows(lambda v: [None, *v[:-1]]),
    )


def test_next(groups):
    assert_rows(
        groups.with_next("x", col("value")),
        build_expected_rows(lambda v: [*v[1:], None]),
    )


def test_position(groups):
    assert_rows(
        groups.with_position("x"), build_expected_rows(lambda v: range(1, len(v) + 1))
    )


def test_running_sum_skips_nulls(groups):
    def add(total, value):
        return total if value is None else (total or 0) + value

    expected = build_expected_rows(lambda values: accumulate(values, add))
    assert_rows(groups.with_running("x", col("value"), F.sum), expected)


def test_skewed_group_is_split_into_small_chunks(spark, rows):
    with configured(spark, LARGE_SCALE_CONF):
        chunked_df = ordered.group_by_chunk_expr(rows, ["key"], ["at"]).chunked
    assert chunked_df.groupBy("_chunk").count().agg(F.max("count")).first()[0] <= 40


def test_top_n_with_and_without_group_keys(rows):
    top_per_key = [
        (*row, rank) for group in GROUPS for rank, row in enumerate(group[:2], 1)
    ]
    assert_rows(ordered.top_n_per_group(rows, ["key"], ["at"], 2, "rank"), top_per_key)
    first_row = min((group[0] for group in GROUPS), key=lambda row: row[1])
    assert_rows(ordered.top_n_per_group(rows, [], ["at"], 1, "rank"), [(*first_row, 1)])


@pytest.mark.parametrize("task_rows", ["1000", "10"])
def test_duplicate_rows_are_preserved_with_and_without_chunking(spark, task_rows):
    duplicates_df = create_df(
        spark, "key string, at long", [("hot", i // 20) for i in range(100)]
    )
    with configured(spark, {ordered.MAX_GROUP_ROWS[0]: task_rows}):
        groups = ordered.group_by_measured_size(duplicates_df, ["key"], ["at"])
    assert_rows(
        groups.with_position("x"), [("hot", i // 20, i + 1) for i in range(100)]
    )
    expected_previous = [
        ("hot", i // 20, (i - 1) // 20 if i else None) for i in range(100)
    ]
    assert_rows(groups.with_previous("x", col("at")), expected_previous)


def test_every_oversized_group_is_split(spark):
    df = spark.range(1001 * 3).selectExpr("id div 3 AS key", "id AS at")
    with configured(spark, {ordered.MAX_GROUP_ROWS[0]: "2"}):
        groups = ordered.group_by_measured_size(df, ["key"], ["at"])
    assert groups.whole.isEmpty()
