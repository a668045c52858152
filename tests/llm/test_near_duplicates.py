"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from kerbside.llm.arrays import hash_integers
from kerbside.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from kerbside.llm.shingles import WeightedSampler
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    with_conflicting_columns,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_rows, create_df


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words) - 1), num_edits):
        words[i : i + 2] = words[i + 1], words[i]
    return " ".join(words)


def count_shingles(text):
    words = split_words(text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))
    )


def brute_force_clusters(rows):
    rows = [(doc_id, text or "") for doc_id, text in rows]
    doc_freq = Counter(shingle for _, text in rows for shingle in count_shingles(text))
    idf = {
        shingle: math.log((len(rows) + 1) ** 2 / count)
        for shingle, count in doc_freq.items()
    }
    vectors = {
        text: Counter(
            {s: n.bit_length() * idf[s] for s, n in count_shingles(text).items()}
        )
        for _, text in rows
    }
    labels = {text: label for label, text in enumerate(vectors)}
    for a, b in combinations(vectors, 2):
        intersection = (vectors[a] & vectors[b]).total()
        if intersection and intersection >= 0.8 * (vectors[a] | vectors[b]).total():
            labels = {
                text: labels[a] if label == labels[b] else label
                for text, label in labels.items()
            }
    for doc_id, text in rows:
        members = [
            other_id
            for other_id, other_text in rows
            if labels[other_text] == labels[text]
        ]
        yield doc_id, min((m for m in members if m is not None), default=None), len(
            members
        )


def generate_edge_case_rows():
    """Generate groups straddling the threshold, a transitive chain, boilerplate and edge cases."""
    base_text = generate_text(0, 150)
    words = generate_text(1, 400).split()
    footer = generate_text(2, 30)
    texts = [apply_random_edits(base_text, seed, seed % 5) for seed in range(70)]
    texts += [" ".join(words[start : start + 200]) for start in range(0, 200, 15)]
    texts += [f"{generate_text(10 + seed, 2 + seed)} {footer}" for seed in range(20)]
    texts += [
        apply_random_edits(generate_text(40 + seed // 2, 120), seed, seed % 3)
        for seed in range(30)
    ]
    texts += [
        None,
        "",
        " ",
        "one",
        "ONE\n",
        "one two",
        "la " * 100,
        "la " * 90,
        "la " * 50,
    ]
    return [
        *enumerate(texts),
        (3, texts[3]),
        (3, "another"),
        (None, base_text),
        (None, "alone"),
    ]


def test_sample_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    sampler = WeightedSampler(2000)
    for size, sigma in ((5, 1.0), (300, 0.3), (3000, 1.5)):
        shingles = hash_integers(np.arange(size))
        a = rng.lognormal(size=size)
        b = a * rng.lognormal(sigma=sigma, size=size)
        collision_rate = np.mean(
            sampler.sample(shingles, a) == sampler.sample(shingles, b)
        )
        assert collision_rate == pytest.approx(
            np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04
        )


@pytest.mark.parametrize(("partitions", "tile_size"), [(1, 500_000), (7, 16_000)])
def test_clusters_match_brute_force(spark, partitions, tile_size):
    rows = generate_edge_case_rows()
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions, "doc_id")
    )
    expected = list(brute_force_clusters(rows))
    assert {1, 2, 14} < {size for _, _, size in expected}
    assert_rows(find_near_duplicates(docs, MinHash(tile_size=tile_size)), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 100_000)
    suffix = generate_text(2, 100_000)
    rows = [
        (5, long_text, "a"),
        (2, apply_random_edits(long_text, 0, 50), "c"),
        (2, apply_random_edits(long_text, 0, 50), "b"),
    ]
    rows += [
        (9, f"{long_text} {suffix}", "d"),
        (None, long_text, "e"),
        (None, "alone", "f"),
    ]
    rows += [(7, None, None), (8, "", "h")]
    rows += [(n, generate_text(n, 60) + " same filler" * 500, "i") for n in (10, 11)]
    docs = with_conflicting_columns(
        create_df(spark, f"{DOCUMENTS_SCHEMA}, source string", rows)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text", "source"),
        [rows[i] for i in (2, 3, 5, 6, 8, 9)],
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
