"""Tests comparing lattice likelihoods with brute force and the unigram baseline with raw counts."""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import queries
from kerbside.llm.likelihood import score_likelihood, train_language_model
from kerbside.llm.pieces import Lattice
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    with_conflicting_columns,
    documents,
    aggregate_segmentation_scores,
    generate_text,
    build_small_vocabulary,
    split_words,
)
from tests.support import assert_rows, create_df

SMALL_VOCABULARY = build_small_vocabulary(
    {"a": -2, "b": -3, "ab": -2.5, "ba": -4, "aba": -3, " a": -1, "é": -5}
)
LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.spellings.to_pylist()):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def tokens(text):
    return [*split_words((text or "").translate(LOWERCASE_TABLE)), None]


def test_lattice_marginals_and_counts_match_brute_force():
    strings = [b" ababa", b"", "abéaba".encode(), b"b"]
    frequencies = np.array([2, 9, 3, 1])
    weights = SMALL_VOCABULARY.log_probabilities
    marginals = []
    expected_counts = np.zeros(len(SMALL_VOCABULARY.spellings))
    for data, frequency in zip(strings, frequencies, strict=True):
        path_probs = [
            (path, math.exp(weights[path].sum()))
            for path in enumerate_segmentations(data)
        ]
        marginals.append(sum(prob for _, prob in path_probs))
        for path, prob in path_probs:
            np.add.at(expected_counts, path, frequency * prob / marginals[-1])
    lattice = Lattice(SMALL_VOCABULARY, pa.array(strings))
    assert lattice.log_marginals(weights) == pytest.approx(np.log(marginals))
    assert lattice.expected_counts(weights, frequencies) == pytest.approx(
        expected_counts
    )


@pytest.mark.parametrize("common_words", [0, 10, 100_000])
def test_scores_match_reference_on_edge_case_rows(spark, common_words):
    train_rows = [
        *enumerate(
            [None, "", "Ab ab\tÉé a\x0bAB", "ab" * 500, generate_text(1, 400, "a b ab")]
        )
    ]
    train_rows += [(None, "ab ba"), (7, "aba"), (7, "aba"), (7, "b")]
    rows = [
        *train_rows,
        (20, "unseen ab unseen"),
        (21, generate_text(2, 30_000, "a b ab c")),
    ]
    model = train_language_model(
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, train_rows)),
        SMALL_VOCABULARY,
        passes=2,
    )

    counts = Counter(token for _, text in train_rows for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    weights = model.weights + math.log(1 - model.end_probability)
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        encoded_text = "".join(f" {word}" for word in tokens(text)[:-1]).encode()
        score = aggregate_segmentation_scores(
            SMALL_VOCABULARY, weights, encoded_text, np.logaddexp
        ) / math.log(10)
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        score = float(score + math.log10(model.end_probability))
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score, score)
        )
    assert (model.tokens, model.types) == (counts.total(), len(counts))
    assert np.exp(model.weights).sum() == pytest.approx(1)
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    assert_rows(score_likelihood(docs, model, common_words), expected)


def test_training_increases_likelihood_of_unseen_in_domain_text(spark, vocabulary):
    train_df = documents(spark, [generate_text(seed, 2000) for seed in range(20)])
    held_out_df = documents(
        spark, [generate_text(99, 300), generate_text(99, 300, "zq xj kv")]
    )
    before, after = (
        collect_by_doc_id(
            score_likelihood(
                held_out_df, train_language_model(train_df, vocabulary, passes)
            ),
            "score",
        )
        for passes in (0, 1)
    )
    assert after[1] < before[1] < before[0] < after[0] < 0


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []), SMALL_VOCABULARY)
    assert score_likelihood(documents(spark, []), model).collect() == []
    row = score_likelihood(documents(spark, ["ab a"]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0


def test_report_excludes_held_out_documents_from_training(spark, sample):
    rows = queries.lattice_likelihood(spark, sample).collect()
    train_rows = [row for row in rows if not row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in train_rows)
    }
    assert all(row.n_known == row.n_tokens for row in train_rows)
    assert any(row.n_known < row.n_tokens for row in rows)
    assert all(-math.inf < row.score < 0 for row in rows)
