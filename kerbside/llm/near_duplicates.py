"""Cluster near-duplicate documents with weighted MinHash LSH.

Texts whose signatures match in any band are candidates, and get an edge if the weighted Jaccard
similarity of their TF-IDF vectors meets the threshold. A cluster (``class`` in column names) is a
connected component of that graph.

The clusters are the same as if every candidate pair were verified, but pairs are never enumerated.
First each text is compared with one centre candidate, which resolves most of a large group in
linear time. Then, in each LSH bucket, only the texts outside its largest resolved group are
compared with the others. Large buckets are split into tiles of bounded size.
"""

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from kerbside.llm.arrays import lengths_to_offsets, concat_ranges
from kerbside.llm.frames import frugal, materialize
from kerbside.llm.shingles import build_shingle_vectors
from kerbside.operators.graph import connected_components
from kerbside.sources.storage import release_pinned

# Floating-point sums can fall this far short of a threshold they would meet in exact arithmetic.
_ROUNDING_TOLERANCE = 1e-12
# Minimum shingle count assumed per text when sizing tiles, which also bounds the texts per tile.
_MIN_SIZE = 2000


class MinHash(NamedTuple):
    """Configuration for near-duplicate detection.

    Attributes:
        words: The number of words per shingle.
        threshold: The minimum weighted Jaccard similarity for an edge.
        bands, band_size: The number of bands, and of samples per band. With the defaults, the false
            negative rate is 1 in 20,000 at the threshold and 1 in two million at 0.85.
        tile_size: The approximate number of shingles a task holds for each side of a comparison.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    tile_size: int = 500_000


def _find_tile_edges(tile: pa.Table, threshold: float) -> Iterator[tuple[int, int]]:
    """Yield edges that connect each probe to the similar targets it isn't yet connected to."""
    keys, totals, unique_weight = (
        tile[name].to_numpy() for name in ("key", "total", "own")
    )
    groups = tile["group"].to_numpy().copy()
    is_target = tile["target"].to_numpy()
    shingle_lists = tile["shingles"].combine_chunks()
    offsets = lengths_to_offsets(shingle_lists.value_lengths().to_numpy())
    shingles = shingle_lists.flatten().dictionary_encode().indices.to_numpy()
    weights = tile["weights"].combine_chunks().flatten().to_numpy()
    max_overlap = totals - unique_weight
    probe_vector = np.zeros(len(shingles))

    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        min_overlap = threshold / (1 + threshold) * (totals + totals[probe])
        can_match = np.minimum(max_overlap, max_overlap[probe]) >= min_overlap
        targets = np.flatnonzero(is_target & can_match & (groups != groups[probe]))
        if not len(targets):
            continue
        starts = offsets[targets]
        stops = offsets[targets + 1]
        probe_slice = slice(*offsets[probe : probe + 2])
        target_indices = concat_ranges(starts, stops)
        probe_vector[shingles[probe_slice]] = weights[probe_slice]
        overlap = np.minimum(
            probe_vector[shingles[target_indices]], weights[target_indices]
        )
        probe_vector[shingles[probe_slice]] = 0
        matches = targets[
            np.add.reduceat(overlap, lengths_to_offsets(stops - starts)[:-1])
            >= min_overlap[targets]
        ]
        matched_groups, first_indices = np.unique(groups[matches], return_index=True)
        groups[np.isin(groups, matched_groups)] = groups[probe]
        yield from ((keys[probe], key) for key in keys[matches[first_indices]])


def _find_similarity_edges(
    members: DataFrame, vectors: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect each probe to all similar members of its bucket.

    ``members`` has ``bucket, key, size, probe`` and ``group``; texts share a group only if they are
    known to be connected. Each bucket is split into a grid of tiles, with its probes partitioned
    across rows and its members across columns.
    """

    def count_blocks(size: Column) -> Column:
        return least(ceil(F.sum(size) / tile_size), count(size))

    @frugal
    def verify_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(list(_find_tile_edges(tile, threshold)), np.int64).reshape(
            -1, 2
        )
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    size = greatest("size", lit(_MIN_SIZE))
    grids = members.groupBy("bucket").agg(
        count_blocks(when(col("probe"), size)).alias("height"),
        count_blocks(size).alias("width"),
    )
    assigned = members.join(materialize(grids), "bucket").selectExpr(
        "*", "pmod(key, height) AS own_row", "pmod(xxhash64(key), width) AS own_column"
    )
    column_tiles = (
        "transform(sequence(0, height - 1), i -> named_struct('i', i, 'j', own_column))"
    )
    row_tiles = (
        "transform(sequence(0, width - 1), j -> named_struct('i', own_row, 'j', j))"
    )
    role_exprs = ["probe AND i = own_row AS probe", "j = own_column AS target"]
    tiled = assigned.selectExpr(
        "*", f"inline(array_union({column_tiles}, IF(probe, {row_tiles}, array())))"
    )
    tiled = tiled.selectExpr("bucket", "i", "j", "key", "group", *role_exprs)
    joined = tiled.join(
        vectors.select("key", "shingles", "weights", "own", "total"), "key"
    )
    return materialize(
        joined.groupBy("bucket", "i", "j").applyInArrow(
            verify_tile, "a bigint, b bigint"
        )
    )


def _generate_candidates(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``(bucket, key, size, centre)`` rows; a bucket's centre is its lowest-rarity text."""
    banded = vectors.withColumn("bucket", explode("bands"))
    buckets = banded.groupBy("bucket").agg(
        F.min(struct("rarity", "key", "size")).alias("centre"),
        F.min("own").alias("least_own"),
        count("*").alias("texts"),
    )
    # The other text's unique shingles add to the union, which bounds similarity within the bucket.
    can_match = col("total") - col("own") >= threshold * (
        col("total") + col("least_own")
    )
    members = banded.join(materialize(buckets.filter("texts > 1")), "bucket").filter(
        can_match
    )
    return materialize(members.select("bucket", "key", "size", "centre"))


def _group_by_centre(candidates: DataFrame) -> DataFrame:
    """Bucket each text by its best centre, with that centre as the bucket's probe."""
    centres = candidates.groupBy("key", "size").agg(F.min("centre").alias("centre"))
    pair = (
        "array(struct(key, size), named_struct('key', centre.key, 'size', centre.size))"
    )
    rows = centres.filter("key != centre.key").selectExpr(
        "centre.key AS bucket", f"inline({pair})"
    )
    return materialize(
        rows.distinct().selectExpr("*", "key AS group", "key = bucket AS probe")
    )


def _find_unresolved_buckets(
    candidates: DataFrame, centre_edges: DataFrame
) -> DataFrame:
    """Return members of multi-group buckets, marking those outside the largest group as probes."""
    centres = centre_edges.selectExpr("b AS key", "a AS linked")
    grouped = candidates.join(centres, "key", "left").selectExpr(
        "bucket", "key", "size", "coalesce(linked, key) AS group"
    )
    group_sizes = grouped.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(struct("count", "group"))["group"].alias("largest"),
        count("*").alias("groups"),
    )
    members = grouped.join(materialize(bucket_stats.filter("groups > 1")), "bucket")
    return materialize(
        members.selectExpr(
            "bucket", "key", "size", "group", "group != largest AS probe"
        )
    )


def _assign_clusters(docs: DataFrame, config: MinHash) -> DataFrame:
    """Return each row's ``doc_id``, text ``key``, ``class_size`` and ``first`` cluster member."""
    threshold = config.threshold - _ROUNDING_TOLERANCE
    tile_size = config.tile_size
    keyed = docs.select("doc_id", _text_or_empty().alias("text"), _key().alias("key"))
    vectors = build_shingle_vectors(
        keyed, config.words, threshold, config.bands, config.band_size
    )
    candidates = _generate_candidates(vectors, threshold)
    centre_edges = _find_similarity_edges(
        _group_by_centre(candidates), vectors, threshold, tile_size
    )
    other_edges = _find_similarity_edges(
        _find_unresolved_buckets(candidates, centre_edges),
        vectors,
        threshold,
        tile_size,
    )
    release_pinned(vectors, candidates)
    components = connected_components(
        centre_edges.union(other_edges)
    ).withColumnRenamed("node", "key")

    # A few keys collide among billions of texts, so exact duplicates must match on a longer digest.
    digests = keyed.select("doc_id", "key", unhex(sha2("text", 256)).alias("digest"))
    label = coalesce(col("leader").cast("string").cast("binary"), "digest").alias(
        "label"
    )
    rows = materialize(
        digests.join(components, "key", "left").select("doc_id", "key", label)
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    clusters = rows.groupBy("label").agg(
        F.min(sort_key).alias("first"), count("*").alias("rows")
    )
    return rows.join(materialize(clusters.filter("rows > 1")), "label", "left").select(
        "doc_id",
        "key",
        coalesce("first", sort_key).alias("first"),
        coalesce("rows", lit(1)).alias("class_size"),
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _key() -> Column:
    return xxhash64(_text_or_empty())


def find_near_duplicates(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (its cluster's smallest id) and ``class_size``.

    Texts are lowercased and split on ASCII whitespace, and a text with too few words becomes a
    single shingle. Texts are compared in full. Identical texts and duplicate rows always share a
    cluster, and null text is treated as empty. Rows with a null id are clustered like any other; a
    cluster of only such rows has a null ``class_id``. Other columns are ignored, and empty input
    returns no rows.
    """
    return _assign_clusters(docs, config).selectExpr(
        "doc_id", "first.doc_id AS class_id", "class_size"
    )


def drop_near_duplicates(docs: DataFrame, config: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` cluster, unchanged.

    Ties on id are broken by a hash of the text, then by the other columns.
    """
    representatives = _assign_clusters(docs, config).filter(
        "doc_id <=> first.doc_id AND key = first.key"
    )
    keys_to_keep = materialize(
        representatives.select(struct("doc_id", "key").alias("identity")).distinct()
    )
    key_col, rank_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    tiebreaker = to_json(struct("*").dropFields("text"))
    # Duplicate rows are pruned before the shuffle, and the join reuses the resulting partitioning.
    deduplicated = (
        docs.withColumns(
            {key_col: struct("doc_id", _key().alias("key")), rank_col: tiebreaker}
        )
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(col(rank_col) == 1)
    )
    return deduplicated.join(keys_to_keep.toDF(key_col), key_col).drop(
        key_col, rank_col
    )
