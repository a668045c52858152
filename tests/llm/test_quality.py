"""Test the quality classifier's optimiser, held-out accuracy and edge cases."""

import numpy as np
import pytest

from kerbside.llm import queries
from kerbside.llm.quality import (
    drop_low_quality,
    dual_coordinate_descent,
    log_count_ratios,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import create_df, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed: int, num_words: int = 60) -> str:
    """Generate synthetic low-quality text with uppercase words and excess punctuation."""
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = documents(
        spark,
        [
            generate_text(i, 60) if i % 2 else generate_corrupted_text(i)
            for i in range(60)
        ],
    )
    return docs_df, create_df(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(60)])


def test_log_count_ratios_use_smoothed_frequencies():
    examples = [np.array([0, 1]), np.array([0]), np.array([1, 2])]
    ratios = log_count_ratios(examples, np.array([True, True, False]), 4)
    positive_freqs = np.array([3, 2, 1]) / 6
    negative_freqs = np.array([1, 2, 2]) / 5
    assert ratios == pytest.approx([*np.log(positive_freqs / negative_freqs), 0])


def test_dual_coordinate_descent_minimises_hinge_objective():
    rng = np.random.default_rng(1)
    features = rng.random((80, 12)) < 0.4
    features[:, 0] = True
    labels = features[:, 1:5].sum(axis=1) + rng.normal(size=80) > 1.5
    examples = [np.flatnonzero(row) for row in features]
    ratios = log_count_ratios(examples, labels, 12)
    scaled = features * ratios
    scaled = np.column_stack(
        [scaled / np.linalg.norm(scaled, axis=1, keepdims=True), np.ones(80)]
    )
    signed = scaled * np.where(labels, 1, -1)[:, None]

    def objective(weights):
        return weights @ weights / 2 + np.maximum(0, 1 - signed @ weights).sum()

    reference_weights = np.zeros(13)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights - signed[signed @ reference_weights < 1].sum(axis=0)
        ) / step
    fitted_weights = np.append(*dual_coordinate_descent(examples, labels, ratios, 1.0))
    assert objective(fitted_weights) == pytest.approx(
        objective(reference_weights), rel=0.01
    )


def test_held_out_accuracy_per_class(spark, sample):
    scores_df = queries.quality_scores(spark, sample)
    held_out_df = scores_df.filter("held_out").join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    )
    evaluation_df = held_out_df.selectExpr(
        "quality", "int(predicted = quality) AS right"
    )
    assert scores_df.columns == ["doc_id", "held_out", "score", "predicted"]
    accuracy = dict(collect_rows(evaluation_df.groupBy("quality").avg("right")))
    assert accuracy[0] > 0.95 and accuracy[1] > 0.95


def test_scores_edge_case_documents_using_full_text(spark, examples):
    model = train_quality_model(*examples)
    texts = [
        None,
        "",
        " \n",
        generate_text(1, 200_000),
        generate_corrupted_text(99),
        generate_corrupted_text(99),
    ]
    texts += [
        generate_text(7, 50_000),
        f"{generate_text(7, 50_000)} {generate_corrupted_text(3)}",
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, [*enumerate(texts), (None, generate_text(5, 80))]
        )
    )
    (
        null_id,
        null_text,
        empty,
        blank,
        long,
        corrupted,
        duplicate,
        clean,
        partly_corrupted,
    ) = collect_by_doc_id(score_quality(docs_df, model), "score")
    assert null_text == empty == blank and 0 <= null_text <= 1
    assert corrupted == duplicate < 0.5 < min(long, null_id)
    assert partly_corrupted < clean
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and {4, 5}.isdisjoint(
        collect_by_doc_id(filtered_df, "doc_id")
    )


def test_score_is_stable_across_document_lengths(spark, examples):
    docs_df = documents(
        spark, [" ".join(f"there{n}an" for n in range(size)) for size in (9, 10**6)]
    )
    short_score, long_score = collect_by_doc_id(
        score_quality(docs_df, train_quality_model(*examples)), "score"
    )
    assert long_score == pytest.approx(short_score, abs=0.02) and long_score > 0.5


def test_training_ignores_invalid_labels_and_duplicates(spark, examples):
    docs_df, labels_df = examples
    extra_docs_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(None, "a"), (70, "b"), (71, "c"), (72, "d")]
    )
    invalid_labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(None, 1), (70, None), (71, 0), (71, 1), (72, 5), (999, 1)],
    )
    noisy = with_conflicting_columns(
        docs_df.union(docs_df).union(extra_docs_df)
    ), labels_df.union(labels_df).union(invalid_labels_df)
    assert np.array_equal(
        *(train_quality_model(*dataset).weights for dataset in (noisy, examples))
    )


def test_training_sample_size_is_limited(examples):
    feature_counts = [
        np.count_nonzero(train_quality_model(*examples, limit).ratios)
        for limit in (6, 60)
    ]
    assert 0 < feature_counts[0] < feature_counts[1] / 4


def test_model_without_training_data_accepts_all_documents(spark, examples):
    model = train_quality_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert set(
        collect_rows(score_quality(examples[0], model), "score", "predicted")
    ) == {(0.5, 1)}
    assert score_quality(documents(spark, []), model).collect() == []
