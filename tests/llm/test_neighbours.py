"""Test approximate nearest neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from kerbside.llm import queries
from kerbside.llm.neighbours import LSHForest, Layout, find_nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, data_folder, create_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours_df, vectors, query_ids, k):
    """Validate the scores and ranking, then return mean recall@k."""
    dot_products = vectors @ vectors.T
    results = {query: [] for query in query_ids}
    np.fill_diagonal(dot_products, -np.inf)
    for row in neighbours_df.orderBy("rank").collect():
        assert row.score == pytest.approx(
            dot_products[row.query_id, row.vec_id], rel=1e-12
        )
        results[row.query_id].append((-row.score, row.vec_id))
    assert all(len(rows) == k and rows == sorted(rows) for rows in results.values())
    ground_truth = np.argsort(-dot_products, axis=1)[:, :k]
    return np.mean(
        [
            [vec_id in ground_truth[query] for _, vec_id in rows]
            for query, rows in results.items()
        ]
    )


def test_recall_on_sample_data(spark):
    folder = data_folder("sf0.1")
    rows = queries.read_table(spark, folder, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    neighbours_df = queries.embedding_neighbours(spark, folder)
    assert compute_recall(neighbours_df, vectors, range(0, len(rows), 20), 20) >= 0.9


def test_recall_across_shards_with_varying_vector_norms(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 24)) * rng.lognormal(sigma=0.5, size=(4000, 1))
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    layout = Layout(trees=16, shard_rows=1500, block_queries=150)
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        k=10,
        trial_queries=50,
        layout=layout,
    )
    assert compute_recall(neighbours_df, vectors, range(0, 4000, 10), 10) >= 0.9


def test_lsh_forest_finds_nearby_candidates_at_same_depth_across_trees():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(100, 32)), 30, axis=0)
    vectors += 0.2 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = LSHForest(vectors, trees=8)
    query_hashes = forest.hash_queries(vectors[::300])
    for query, candidates in enumerate(forest.candidates(query_hashes, effort=160)):
        differing_bits = (forest.strings ^ query_hashes[:, [query]]).tolist()
        depths = np.array(
            [[64 - bits.bit_length() for bits in tree] for tree in differing_bits]
        )
        min_depth = np.sort(depths.ravel())[-160]
        assert (
            candidates.tolist()
            == np.flatnonzero(depths.max(axis=0) >= min_depth).tolist()
        )
        assert len(candidates) < 150 and np.sum(candidates // 30 == query * 10) >= 27


def test_handles_invalid_vectors_duplicates_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [9.0, 9.0]),
    ]
    rows += [
        (1, [-1.0, 0.0]),
        (4, [1.0, 1.0, 1.0]),
        (None, [5.0, 5.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows))
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2, 3)")
    )
    assert_rows(neighbours_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


def test_empty_table(spark):
    assert (
        find_nearest_neighbours(
            create_df(spark, VECTORS_SCHEMA, []), create_df(spark, VECTORS_SCHEMA, [])
        ).collect()
        == []
    )
