"""Test benchmark decontamination and passage deduplication against reference SQL."""

import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.llm import queries, sql
from kerbside.llm.decontamination import WuManber, drop_contaminated, find_contamination
from kerbside.llm.repeats import remove_repeated_passages
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import (
    assert_rows,
    configured,
    create_df,
    get_physical_plan,
    collect_rows,
)

ITEMS_SCHEMA = "item_id long, text string"
REPORTS = [
    (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION_SQL),
    (queries.repeated_passages, sql.REPEATED_PASSAGES_SQL),
]


def write_corpus(spark, folder, docs, items):
    create_df(spark, DOCUMENTS_SCHEMA, docs).repartition(3).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, ITEMS_SCHEMA, items).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tangled(spark, tmp_path_factory):
    """Write a synthetic corpus with variable-length overlaps, frequent passages and edge cases."""
    rng = random.Random(0)
    passage = generate_text(0, 120).split()
    footer = generate_text(1, 45)
    texts = [
        " ".join(
            [
                generate_text(100 + n, n % 50),
                *passage[n % 30 : n % 30 + n % 60],
                generate_text(300 + n, 9),
            ]
        )
        for n in range(120)
    ]
    texts += [
        f"{generate_text(500 + n, 20)}\n{footer}\t\t{generate_text(600 + n, n)}"
        for n in range(60)
    ]
    texts += [" ".join(rng.choices("01", weights=(9, 1), k=400)) for _ in range(10)]
    texts += [
        None,
        "",
        " \n",
        "la " * 35,
        "li " * 36,
        "lo " * 3000,
        f"{generate_text(2, 50)} " * 2,
    ]
    texts += [
        f"{generate_text(3, 30_000)} {', '.join(passage[:20]).upper()}",
        "Été x y",
        "tiny",
        "item",
    ]
    docs = [
        *enumerate(texts),
        *[(900, generate_text(4, 40)), (None, generate_text(5, 34))] * 2,
        (0, footer),
    ]
    items = [
        (10, " ".join(passage[:40])),
        (9, " ".join(passage[20:60])),
        (9, "Tiny item"),
    ]
    items += [(1, "lo"), (2, None), (3, "?!"), (None, footer)]
    items += [(7, generate_text(3, 2500)), (4, "été"), (5, "Été X Y"), (6, "0 " * 14)]
    return write_corpus(spark, tmp_path_factory.mktemp("tangled"), docs, items * 2)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"), [], [])


@pytest.mark.parametrize("corpus", ["sample", "tangled", "empty"])
@pytest.mark.parametrize(("report", "statement"), REPORTS, ids=["benchmark", "repeats"])
def test_reports_match_reference_sql(spark, request, corpus, report, statement):
    folder = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(
                table, queries.read_table(spark, folder, table).toArrow()
            )
        expected = connection.sql(statement)
        result_df = report(spark, folder)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


@settings(deadline=None)
@given(st.integers(0, 999), st.integers(1, 13), st.integers(2, 30))
def test_wu_manber_finds_all_matches(seed, length, alphabet_size):
    rng = np.random.default_rng(seed)
    text = rng.integers(0, alphabet_size, 700)
    patterns = np.array(
        [text[start : start + length] for start in rng.integers(0, 680, 6)]
    )
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2))
    assert sorted(zip(*WuManber(patterns).search(text), strict=True)) == list(
        map(tuple, expected)
    )


def test_sharded_benchmark_matches_unsharded_results(spark, tangled):
    docs_df, benchmark_df = (
        queries.read_table(spark, tangled, t) for t in ("documents", "benchmark")
    )
    unsharded_df = find_contamination(with_conflicting_columns(docs_df), benchmark_df)
    sharded_df = find_contamination(
        docs_df, with_conflicting_columns(benchmark_df), shard_bytes=6000
    )
    assert collect_rows(sharded_df) == collect_rows(unsharded_df, *sharded_df.columns)
    assert "Exchange" not in get_physical_plan(unsharded_df)


def test_drops_documents_at_five_percent_contamination(spark):
    texts = [
        f"secret {generate_text(1, 19)}",
        f"secret {generate_text(1, 20)}",
        None,
        "",
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    clean_df = drop_contaminated(
        docs_df, create_df(spark, ITEMS_SCHEMA, [(1, "Secret!")])
    )
    assert clean_df.columns == docs_df.columns and collect_by_doc_id(
        clean_df, "doc_id"
    ) == [1, 2, 3]
    assert drop_contaminated(docs_df, create_df(spark, ITEMS_SCHEMA, [])).count() == 4


def test_deduplication_handles_buckets_spanning_arrow_batches(spark, tangled):
    docs_df = queries.read_table(spark, tangled, "documents")
    expected = collect_rows(remove_repeated_passages(docs_df))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert collect_rows(remove_repeated_passages(docs_df)) == expected


def test_deduplication_preserves_whitespace_in_remaining_text(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["é\n a b  c\nend\n", "x a\tb c", None, "a b"])
    )
    deduplicated_df = remove_repeated_passages(docs_df, window=3)
    assert collect_by_doc_id(deduplicated_df, "text") == [
        "é\n end\n",
        "x ",
        None,
        "a b",
    ]
    assert collect_by_doc_id(deduplicated_df, "removed") == [[(1, 4)], [(1, 4)], [], []]
    assert deduplicated_df.columns == [*docs_df.columns, "n_removed"]
