"""Test the corpus pipeline on a small synthetic corpus with one case per stage."""

from pathlib import Path

import pytest

import corpus_pipeline
from kerbside.llm.tokens import decode
from kerbside.sources.storage import checkpoint_folder
from tests.llm.corpus import with_conflicting_columns, generate_text
from tests.support import create_df, collect_rows

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(900, 30)


def write_corpus(spark, folder, texts, labels):
    rows = [
        (doc_id, text, None, "made up", text and len(text) or None)
        for doc_id, text in texts
    ]
    tables = {
        "documents": with_conflicting_columns(create_df(spark, CORPUS_SCHEMA, rows)),
        "labels": create_df(spark, "doc_id long, quality int", labels),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, QUESTION)] if texts else []
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pipeline_applies_all_stages(spark, tmp_path, vocabulary):
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(30)} | {
        30: generate_text(30, 20_000)
    }
    corrupted = {
        doc_id: generate_text(doc_id, 200).upper().replace(" ", "!! ")
        for doc_id in range(100, 130)
    }
    # The email address is synthetic.
    cases = {
        200: clean[1],
        201: f"{clean[2]} more",
        202: f"{generate_text(202, 100)} {QUESTION}",
    }
    cases |= {
        203: f"{generate_text(203, 100)} someone@mail.example",
        None: generate_text(204, 100),
    }
    texts = [
        *(clean | corrupted | cases).items(),
        (3, clean[3]),
        (300, None),
        (301, ""),
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in clean | corrupted]

    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, labels))
    assert result_df.columns == ["doc_id", "ids", "n_tokens"]
    actual = [
        row
        for row in collect_rows(decode(result_df, vocabulary), "doc_id", "text")
        if row[1]
    ]
    expected = clean | {203: f"{generate_text(203, 100)} [EMAIL]", None: cases[None]}
    assert len(actual) == len(expected) and dict(actual) == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_preserve_clean_and_null_texts(spark, tmp_path, name, stage):
    folder = write_corpus(
        spark,
        tmp_path,
        [(1, generate_text(1, 50)), (None, generate_text(2, 50)), (3, None)],
        [],
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes and collect_rows(
        result_df
    ) == collect_rows(docs_df)


def test_retains_only_final_stage_checkpoint(spark, tmp_path, monkeypatch):
    folder = write_corpus(spark, tmp_path, [(1, generate_text(1, 50))], [])
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("mask", corpus_pipeline.mask)] * 3)
    checkpoint_dir = Path(checkpoint_folder(spark).split(":")[-1])
    existing_paths = set(checkpoint_dir.iterdir())
    assert corpus_pipeline.run(spark, folder).count() == 1
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == 1


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
