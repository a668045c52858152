"""Tests for language identification: Viterbi decoding, mixed texts and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest

from kerbside.llm import queries
from kerbside.llm.arrays import lengths_to_offsets
from kerbside.llm.language import identify_languages, train_language_profiles, viterbi
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import create_df

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {"aa": "th er on ing wh", "bb": "sch ung keit ü zu", "cc": "пр ов ни ст ая"}


def generate_language_text(language, num_words, seed=0):
    return generate_text(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, generate_language_text(lang, 300, seed))
        for lang in SYLLABLES
        for seed in (1, 2, 3)
    ]
    rows += [("bb", None), ("bb", "123"), (None, "never learnt")]
    return train_language_profiles(
        with_conflicting_columns(create_df(spark, LABELLED_SCHEMA, rows))
    )


def test_viterbi_score_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = 2 * rng.normal(size=(9, 3))
    offsets = lengths_to_offsets(rng.integers(0, 7, 60))
    ids = rng.integers(0, 9, offsets[-1])
    labels = viterbi(scores, ids, offsets, 1.5)

    def score_path(word_ids, path):
        return scores[word_ids, list(path)].sum() - 1.5 * sum(
            a != b for a, b in pairwise(path)
        )

    for start, stop in pairwise(offsets):
        best_score = max(
            score_path(ids[start:stop], path)
            for path in product(range(3), repeat=stop - start)
        )
        assert score_path(ids[start:stop], labels[start:stop]) == pytest.approx(
            best_score
        )


@pytest.mark.parametrize("penalty", [0, 2, 1000])
@pytest.mark.parametrize("stretch", [1, 3, 64])
def test_chunked_viterbi_matches_unchunked_with_ties(penalty, stretch):
    rng = np.random.default_rng(1)
    scores = -rng.integers(0, 3, (12, 4)).astype(np.float32)
    offsets = lengths_to_offsets(np.array([0, 700, 1, 0, 64, 65, 200, 0]))
    ids = rng.integers(0, 12, offsets[-1])
    unchunked_labels = viterbi(scores, ids, offsets, penalty, stretch=len(ids))
    assert (
        viterbi(scores, ids, offsets, penalty, stretch).tolist()
        == unchunked_labels.tolist()
    )


def test_labels_each_span_in_mixed_language_text(spark, profiles):
    segments = [
        ("bb", generate_language_text("bb", 60)),
        ("aa", generate_language_text("aa", 25)),
    ]
    segments += [("cc", "ст"), ("aa", generate_language_text("aa", 9))]
    text = "😀 İ " + ". ".join(segment for _, segment in segments)
    row = identify_languages(documents(spark, [text]), profiles).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.lang_spans] == [
        ("bb", f"İ {segments[0][1]}"),
        *segments[1:],
    ]
    assert row.lang_pred == "bb" and 0.5 < row.score < 0.8


def test_high_switch_penalty_suppresses_single_word_span(spark, profiles):
    docs = documents(
        spark,
        [
            f"{generate_language_text('aa', 20)} schung {generate_language_text('aa', 20)}"
        ],
    )
    results = [
        identify_languages(docs, profiles, penalty).first().lang_spans
        for penalty in (12, 1)
    ]
    assert [[span.lang for span in spans] for spans in results] == [
        ["aa"],
        ["aa", "bb", "aa"],
    ]


def test_handles_edge_case_rows(spark, profiles):
    long_text = (
        f"{generate_language_text('aa', 10_000)} {generate_language_text('bb', 30_000)}"
    )
    rows = [
        *enumerate([None, "", "12 😀 …", "日本語", long_text]),
        (5, "ПР"),
        (5, "ПР"),
        (None, "thing"),
    ]
    result_df = identify_languages(
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows)), profiles
    )
    assert collect_by_doc_id(result_df, "lang_pred") == [
        "aa",
        "und",
        "und",
        "und",
        "bb",
        "bb",
        "cc",
        "cc",
    ]
    assert collect_by_doc_id(result_df, "score")[1:5] == pytest.approx(
        [0, 0, 0, 1 / 3], abs=0.1
    )


def test_empty_tables(spark, profiles):
    empty_profiles = train_language_profiles(create_df(spark, LABELLED_SCHEMA, []))
    assert collect_by_doc_id(
        identify_languages(documents(spark, ["a"]), empty_profiles), "lang_pred"
    ) == ["und"]
    assert identify_languages(documents(spark, []), profiles).collect() == []


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1"):
        train_language_profiles(
            create_df(spark, LABELLED_SCHEMA, [("aa", "a"), ("bb", "b")]),
            max_languages=1,
        )


def test_held_out_accuracy_exceeds_threshold(spark, sample):
    docs = queries.read_table(spark, sample, "documents")
    predictions_df = (
        queries.language_spans(spark, sample).filter("held_out").join(docs, "doc_id")
    )
    assert predictions_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
