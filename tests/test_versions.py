"""Tests for replace and upsert operations on versioned tables."""

import random

import pytest

from kerbside.sources.versions import MAX_PARTS
from tests.support import assert_rows, create_df

SCHEMA = "key long, value long"


def test_replace_is_atomic_and_preserves_reader_snapshots(spark, warehouse):
    snapshot_df = warehouse.replace("table", spark.range(2))
    failing_expr = "if(id < 9, id, raise_error('failure made up for the test')) AS id"
    with pytest.raises(Exception, match="made up"):
        warehouse.replace("table", spark.range(10).selectExpr(failing_expr))
    assert warehouse.read("table").count() == 2
    warehouse.replace("table", spark.range(5))
    assert (
        snapshot_df.count(),
        spark.read.parquet(warehouse.path("table")).count(),
    ) == (2, 5)
    superseded_folders = warehouse.versions("table").superseded()
    assert superseded_folders and not any(
        folder.endswith(warehouse.path("table")) for folder in superseded_folders
    )


def test_repeated_upserts_match_reference_dict_and_respect_max_parts(spark, warehouse):
    rng, expected = random.Random(0), {key: [key] for key in range(5000)}
    warehouse.upsert(
        "table", create_df(spark, SCHEMA, [(key, key) for key in expected]), ["key"]
    )
    for step in range(MAX_PARTS + 2):
        updated_key, deleted_key = rng.sample([None, *range(5)], 2)
        expected |= {updated_key: [step, step], deleted_key: []}
        updates_df = create_df(spark, SCHEMA, [(updated_key, step)] * 2)
        warehouse.upsert(
            "table",
            updates_df,
            ["key"],
            cleared=create_df(spark, "key long", [(deleted_key,)]),
        )
    assert_rows(
        warehouse.read("table"),
        [(k, v) for k, values in expected.items() for v in values],
    )
    assert 1 < len(warehouse.versions("table").current().parts) <= MAX_PARTS
