"""Approximate maximum inner product search (MIPS) with an LSH Forest (Bawa et al., 2005).

Each tree hashes a vector to 64 random-hyperplane bits and is stored as a sorted array of those
hashes. A query descends to its longest matching prefix in every tree. All trees then ascend in
lockstep to shorter prefixes until they yield enough candidates, which are ranked by their exact
inner product.

Rows are hash-partitioned into shards that fit in one task, each with its own forest. Queries are
sent to the shards in blocks, and the per-shard top results are merged.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    percentile,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.arrays import concat_ranges
from kerbside.operators.ordered import first_row_per_group, top_n_per_group
from kerbside.sources.storage import pin

_HASH_BITS = 64
_POWERS_OF_TWO = np.uint64(1) << np.arange(_HASH_BITS, dtype=np.uint64)
# Bit masks for the suffix after a prefix, indexed by prefix length.
_SUFFIX_MASKS = np.array(
    [(1 << (_HASH_BITS - length)) - 1 for length in range(_HASH_BITS + 1)], np.uint64
)
_HASH_BATCH_SIZE = 512
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "effort": pa.int64(),
    }
)


class Layout(NamedTuple):
    """The number of trees per forest, and the approximate number of rows and queries per task."""

    trees: int = 64
    shard_rows: int = 32_768
    block_queries: int = 16_384


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _HASH_BITS - _POWERS_OF_TWO.searchsorted(left ^ right, "right")


class LSHForest:
    """An LSH Forest index over one shard's vectors."""

    def __init__(self, vectors: np.ndarray, trees: int) -> None:
        self._planes = np.random.default_rng(0).standard_normal(
            (vectors.shape[1] + 1, trees * _HASH_BITS), np.float32
        )
        # An extra dimension gives all rows the same norm, so angle and inner product rank alike.
        scaled = vectors / np.abs(vectors).max()
        sq_norms = np.square(scaled).sum(axis=1)
        self.strings = self._hash(
            np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
        )
        self._rows = np.argsort(self.strings, axis=1)
        self._sorted = np.take_along_axis(self.strings, self._rows, axis=1)

    def _hash(self, points: np.ndarray) -> np.ndarray:
        batches = np.split(
            np.float32(points), range(_HASH_BATCH_SIZE, len(points), _HASH_BATCH_SIZE)
        )
        bits = np.concatenate(
            [np.packbits(batch @ self._planes > 0, axis=1) for batch in batches]
        )
        return np.ascontiguousarray(bits.view(np.uint64).T)

    def hash_queries(self, queries: np.ndarray) -> np.ndarray:
        """Return the query hashes, indexed by tree and query."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self._hash(np.pad(scaled, ((0, 0), (0, 1))))

    def subtrees(self, hashes: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        """Return the index range of the entries that share a prefix with each hash in its tree."""
        ranges = zip(
            self._sorted,
            hashes & ~_SUFFIX_MASKS[depths],
            hashes | _SUFFIX_MASKS[depths],
        )
        bounds = [
            (tree.searchsorted(lo), tree.searchsorted(hi, "right"))
            for tree, lo, hi in ranges
        ]
        return np.stack(bounds, axis=1)

    def candidates(self, hashes: np.ndarray, effort: int) -> Iterator[np.ndarray]:
        """Yield each query's candidate rows, ascending until ``effort`` entries match in total."""
        trees, size = self._sorted.shape
        bounds = self.subtrees(hashes, _HASH_BITS)
        effort = min(effort, trees * size)
        while len(
            pending := np.flatnonzero((bounds[1] - bounds[0]).sum(axis=0) < effort)
        ):
            # The next depth that adds entries is the longest prefix match adjacent to any subtree.
            adjacent = np.stack([bounds[0][:, pending] - 1, bounds[1][:, pending]])
            adjacent_hashes = self._sorted[np.arange(trees)[:, None], adjacent % size]
            depths = _common_prefix_length(adjacent_hashes, hashes[:, pending]) * (
                adjacent == adjacent % size
            )
            bounds[:, :, pending] = self.subtrees(
                hashes[:, pending], depths.max(axis=(0, 1))
            )

        bounds += size * np.arange(trees)[:, None]
        for starts, stops in bounds.transpose(2, 0, 1):
            is_candidate = np.zeros(size, bool)
            is_candidate[self._rows.ravel()[concat_ranges(starts, stops)]] = True
            yield np.flatnonzero(is_candidate)

    def efforts(self, hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the minimum effort at which each query retrieves its corresponding row."""
        depths = _common_prefix_length(self.strings[:, rows], hashes).max(axis=0)
        starts, stops = self.subtrees(hashes, np.minimum(depths + 1, _HASH_BITS))
        return np.where(depths < _HASH_BITS, (stops - starts).sum(axis=0), 0) + 1


def _table_to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, trees: int, effort: int | None
) -> dict[str, np.ndarray]:
    """Return the top ``k`` rows in a shard for each query.

    If ``effort`` is not set, search by brute force and report the effort each result requires.
    """
    (ids, vectors), (query_ids, queries) = _table_to_numpy(shard), _table_to_numpy(
        block
    )
    forest = LSHForest(vectors, trees)
    hashes = forest.hash_queries(queries)
    candidates = (
        forest.candidates(hashes, effort)
        if effort
        else [np.arange(len(ids))] * len(queries)
    )
    results = []
    for query_row, rows in enumerate(candidates):
        rows = rows[ids[rows] != query_ids[query_row]]
        # Unlike a matrix product, einsum rounds identical rows identically, so their scores tie.
        scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), queries[query_row])
        kth_score = np.partition(scores, -k)[-k] if len(rows) > k else -np.inf
        top_k = np.flatnonzero(scores >= kth_score)
        top_k = top_k[np.argsort(-scores[top_k], kind="stable")[:k]]
        results.append((np.full(len(top_k), query_row), rows[top_k], scores[top_k]))
    query_rows, rows, scores = map(np.concatenate, zip(*results, strict=True))
    efforts = (
        np.full(len(rows), effort)
        if effort
        else forest.efforts(hashes[:, query_rows], rows)
    )
    return {
        "query_id": query_ids[query_rows],
        "vec_id": ids[rows],
        "score": scores,
        "effort": efforts,
    }


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors and deduplicate them by id."""
    finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    non_zero = exists("embedding", lambda x: x != 0)
    rows = vectors.select(col("vec_id").cast("bigint"), "embedding").dropna()
    return pin(
        first_row_per_group(rows.where(finite & non_zero), ["vec_id"], ["embedding"])
    )


def _search_all_shards(
    corpus: DataFrame, queries: DataFrame, k: int, layout: Layout, effort: int | None
) -> DataFrame:
    """Search every shard with every query block, and keep the overall top ``k`` per query."""
    n_shards = max(1, math.ceil(corpus.count() / layout.shard_rows))
    # The block count doesn't affect results, so use enough blocks to keep every core busy.
    n_cores = corpus.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(queries.count() / layout.block_queries, n_cores / n_shards if effort else 1)
    )
    n_partitions = {"shard": n_shards, "block": n_blocks}

    def partition_and_replicate(
        df: DataFrame, hash_col: str, replica_col: str
    ) -> GroupedData:
        group_keys = {
            hash_col: pmod(xxhash64("vec_id"), n_partitions[hash_col]).cast("int"),
            replica_col: explode(sequence(lit(0), lit(n_partitions[replica_col] - 1))),
            "length": F.size("embedding"),
        }
        return (
            df.toDF(*df.columns)
            .withColumns(group_keys)
            .groupBy("shard", "block", "length")
        )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (len(shard) and len(block)):
            return _RESULT_SCHEMA.empty_table()
        return pa.table(
            _search_shard(shard, block, k, layout.trees, effort), _RESULT_SCHEMA
        )

    cogrouped = partition_and_replicate(corpus, "shard", "block").cogroup(
        partition_and_replicate(queries, "block", "shard")
    )
    shard_results = cogrouped.applyInArrow(search, from_arrow_schema(_RESULT_SCHEMA))
    return top_n_per_group(
        shard_results, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    trial_queries: int = 200,
    layout: Layout = Layout(),
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the top ``k`` inner products found per query.

    Both DataFrames have ``vec_id`` and ``embedding``, and every row of ``vectors`` is indexed. To
    calibrate the search effort, up to ``trial_queries`` queries, sampled by a hash of their ids,
    are first searched by brute force. All queries then use the minimum effort that reaches the
    target ``recall`` on that sample and returns ``k`` results where that many exist.

    Scores are exact, in double precision, and ties go to the smaller id. A query never matches its
    own id or a vector of a different dimension. Rows are excluded if their id is null, or their
    vector is null, zero, or has a null or non-finite component. Duplicate ids keep only the vector
    that sorts first. Other columns are ignored, and empty input returns no rows.
    """
    corpus = _get_valid_vectors(vectors)
    queries = _get_valid_vectors(queries)
    sample = pin(queries.orderBy(xxhash64("vec_id"), "vec_id").limit(trial_queries))
    min_effort = (
        _search_all_shards(corpus, sample, k, layout, None)
        .agg(percentile("effort", recall))
        .first()[0]
    )
    effort = max(math.ceil(min_effort or 0), layout.trees * (k + 1))
    neighbours = _search_all_shards(corpus, queries, k, layout, effort)
    return neighbours.select("query_id", col("rank").cast("int"), "vec_id", "score")
