"""Build TF-IDF vectors of word shingles and their weighted MinHash bands.

Term frequency is logarithmic, ``1 + floor(log2(count))``, so that a filler phrase repeated hundreds
of times can't make different texts look similar. Document frequencies are exact and cover all rows.

Most shingles are unique to one document and can't contribute to an intersection, so a vector stores
only their total weight. Texts whose unique shingles weigh too much to reach the similarity
threshold are pruned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.arrays import (
    chain,
    reduce_windows,
    group_offsets,
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    hash_integers,
)
from kerbside.llm.frames import (
    MEGABYTE,
    estimate_bucket_count,
    frugal,
    split_batches,
    return_freed_memory,
    materialize,
    share,
)
from kerbside.llm.parcels import PACKED_RECORDS_SCHEMA, pack, unpack
from kerbside.llm.words import Words
from kerbside.sources.storage import release_pinned

_BATCH_BYTES = 4 * MEGABYTE
_BUCKET_BYTES = 8 * MEGABYTE
# A shingle in at least this many texts of a batch is a hot key, and is salted across all buckets.
_SALTING_THRESHOLD = 4
_DRAW_BITS = 12
_SHINGLE_BATCH_SIZE = 512

# A posting holds a shingle, its text's key, its term frequency, the text's total term frequency,
# and the record's contribution to the document frequency.
_POSTING_LAYOUT = {
    "shingle": np.uint64,
    "key": np.int64,
    "tf": np.int32,
    "length": np.int32,
    "documents": np.int32,
}
_SHARED_POSTINGS_SCHEMA = "key bigint, shingle bigint, tf int, length int, df bigint"
_VECTORS_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float64()),
        "own": pa.float64(),
        "total": pa.float64(),
        "rarity": pa.float64(),
        "size": pa.int64(),
        "bands": pa.list_(pa.int64()),
    }
)


def inverse_document_frequency(num_docs: int, doc_freq: np.ndarray | int) -> np.ndarray:
    """Return the standard IDF, ``ln((N + 1) / doc_freq)``, plus an offset of ``ln(N + 1)``.

    The rarest shingle thus weighs at most twice as much as the most common. Without the offset,
    text shared by thousands of near duplicates would weigh so little that their edits would make
    them look unrelated.
    """
    return 2 * math.log(num_docs + 1) - np.log(doc_freq)


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010).

    Two vectors agree on a sample with a probability equal to their weighted Jaccard similarity.
    A shingle's three random values come from lookup tables indexed by different bits of its hash.
    """

    def __init__(self, num_samples: int) -> None:
        rng = np.random.default_rng(0)
        shape = (1 << _DRAW_BITS, num_samples)
        self._r = rng.gamma(2, size=shape).astype(np.float32)
        self._log_c = np.log(rng.gamma(2, size=shape)).astype(np.float32)
        self._beta = rng.random(shape, np.float32)

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return a vector's signature; each sample hashes the selected shingle and its level."""
        columns = np.arange(self._r.shape[1])
        min_log_a = np.full(len(columns), np.inf)
        signature = np.zeros(len(columns), np.uint64)
        table_rows = shingles.view(np.uint16).reshape(-1, 4) >> (16 - _DRAW_BITS)
        log_weights = np.log(weights).astype(np.float32)[:, None]
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            r = self._r[table_rows[batch, 0]]
            beta = self._beta[table_rows[batch, 1]]
            levels = np.floor(log_weights[batch] / r + beta)
            log_a = self._log_c[table_rows[batch, 2]] - r * (levels - beta + 1)
            min_indices = log_a.argmin(axis=0)
            levels = levels[min_indices, columns].astype(np.int64)
            log_a = log_a[min_indices, columns]
            candidates = chain(shingles[batch][min_indices], levels.view(np.uint64))
            min_log_a, signature = np.minimum(log_a, min_log_a), np.where(
                log_a < min_log_a, candidates, signature
            )
        return signature


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets. Short non-empty texts yield one padded shingle."""
    words = Words.split(pc.utf8_lower(texts))
    counts = words.counts()
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    starts = lengths_to_offsets(counts + padding)[:-1]
    counts = np.maximum(counts + padding - width + 1, 0)
    return reduce_windows(hashes, width)[
        concat_ranges(starts, starts + counts)
    ], lengths_to_offsets(counts)


def _pack_postings(
    width: int, num_buckets: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    """Pack one posting per distinct shingle of each distinct text. Rows must be sorted by key."""
    key_offsets = group_offsets(docs["key"].to_numpy())
    docs = docs.take(key_offsets[:-1])
    key_counts = np.diff(key_offsets)
    shingles, offsets = _hash_shingles(docs["text"], width)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    rows = offsets_to_group_ids(offsets)
    posting_offsets = group_offsets(rows, shingles)
    rows = rows[posting_offsets[:-1]]
    shingles = shingles[posting_offsets[:-1]]
    keys = docs["key"].to_numpy()[rows]
    doc_counts = key_counts[rows]

    # Pre-aggregate each hot shingle's count into one posting for its bucket, and salt the rest.
    order = np.argsort(shingles)
    shingle_offsets = group_offsets(shingles[order])
    hot_groups = np.flatnonzero(np.diff(shingle_offsets) >= _SALTING_THRESHOLD)
    starts = shingle_offsets[hot_groups]
    stops = shingle_offsets[hot_groups + 1]
    cumulative_counts = lengths_to_offsets(doc_counts[order])
    salted_indices = order[concat_ranges(starts + 1, stops)]
    doc_counts[order[starts]] = cumulative_counts[stops] - cumulative_counts[starts]
    doc_counts[salted_indices] = 0
    partition_keys = shingles.copy()
    partition_keys[salted_indices] = hash_integers(keys[salted_indices])

    term_freq = np.frexp(np.diff(posting_offsets))[1]
    records = {
        "shingle": shingles,
        "key": keys,
        "tf": term_freq,
        "length": np.bincount(rows, term_freq)[rows],
    }
    return pack(
        _POSTING_LAYOUT,
        partition_keys % np.uint64(num_buckets),
        records | {"documents": doc_counts},
    )


def _distinct_posting_indices(
    keys: np.ndarray, shingles: np.ndarray, doc_freq: np.ndarray
) -> np.ndarray:
    """Return the index with the highest ``doc_freq`` per (key, shingle) pair, sorted by pair."""
    order = np.lexsort((-doc_freq, shingles, keys))
    return order[group_offsets(keys[order], shingles[order])[:-1]]


def _count_document_frequencies(parcels: pa.Table) -> pa.Table:
    """Return the postings of shared shingles with their ``df``, which is 0 for salted postings."""
    records = unpack(_POSTING_LAYOUT, parcels)
    shingles = records.pop("shingle").view(np.int64)
    doc_counts = records.pop("documents")
    order = np.argsort(shingles)
    shingle_offsets = group_offsets(shingles[order])
    doc_freq = np.empty(len(order), np.int64)
    doc_freq[order] = np.repeat(
        np.diff(lengths_to_offsets(doc_counts[order])[shingle_offsets]),
        np.diff(shingle_offsets),
    )
    doc_freq[doc_counts == 0] = 0
    shared_indices = np.flatnonzero(doc_freq != 1)
    shared_indices = shared_indices[
        _distinct_posting_indices(
            records["key"][shared_indices],
            shingles[shared_indices],
            doc_freq[shared_indices],
        )
    ]
    return pa.table(records | {"shingle": shingles, "df": doc_freq}).take(
        shared_indices
    )


def _build_shared_postings(
    keyed_docs: DataFrame, width: int, num_buckets: int
) -> DataFrame:
    """Materialize the postings of all shingles that occur in more than one document."""

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            yield _pack_postings(width, num_buckets, batch)
        return_freed_memory()

    # Sorting makes duplicates adjacent and keeps bucket assignment deterministic on task retries.
    packed_postings = (
        keyed_docs.select("key", "text")
        .sortWithinPartitions("key")
        .mapInArrow(generate_postings, PACKED_RECORDS_SCHEMA)
    )
    return materialize(
        packed_postings.groupBy("bucket").applyInArrow(
            frugal(_count_document_frequencies), _SHARED_POSTINGS_SCHEMA
        )
    )


def _fill_salted_frequencies(postings: DataFrame) -> DataFrame:
    """Return the shared postings with ``df`` filled in for the salted ones."""
    hot_shingles = materialize(
        postings.where(col("df") >= _SALTING_THRESHOLD)
        .select("shingle", "df")
        .distinct()
    )
    salted_postings = postings.where("df = 0").drop("df").join(hot_shingles, "shingle")
    return postings.where("df > 0").unionByName(salted_postings)


@dataclass(frozen=True)
class _Vectoriser:
    """Builds TF-IDF vectors from the postings of a group of texts."""

    documents: int
    threshold: float
    bands: int
    sampler: WeightedSampler

    def vectors(self, postings: pa.Table) -> pa.Table:
        indices = _distinct_posting_indices(
            *(postings[c].to_numpy() for c in ("key", "shingle", "df"))
        )
        keys, shingles, term_freq, lengths, doc_freq = (
            postings[name].to_numpy()[indices]
            for name in ("key", "shingle", "tf", "length", "df")
        )
        weights = term_freq * inverse_document_frequency(self.documents, doc_freq)
        rows = []
        for start, stop in pairwise(group_offsets(keys)):
            doc_slice = slice(start, stop)
            length = lengths[start]
            unique_weight = (
                length - term_freq[doc_slice].sum()
            ) * inverse_document_frequency(self.documents, 1)
            total_weight = unique_weight + weights[doc_slice].sum()
            if total_weight - unique_weight >= self.threshold * total_weight:
                band_hashes = self._bands(
                    keys[start], shingles[doc_slice], weights[doc_slice], unique_weight
                )
                vector = (
                    keys[start],
                    shingles[doc_slice],
                    weights[doc_slice],
                    unique_weight,
                    total_weight,
                )
                rows.append((*vector, total_weight / length, stop - start, band_hashes))
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(_VECTORS_SCHEMA)))

    def _bands(
        self, key: int, shingles: np.ndarray, weights: np.ndarray, unique_weight: float
    ) -> np.ndarray:
        if unique_weight:
            # Treat the unique shingles as one element with their combined sampling probability.
            shingles = np.append(shingles, key)
            weights = np.append(weights, unique_weight)
        signature = self.sampler.sample(shingles.view(np.uint64), weights).reshape(
            -1, self.bands
        )
        return reduce(chain, signature, hash_integers(np.arange(self.bands))).view(
            np.int64
        )


def build_shingle_vectors(
    keyed_docs: DataFrame, width: int, threshold: float, num_bands: int, band_size: int
) -> DataFrame:
    """Materialize a vector per distinct ``(key, text)`` that could reach the similarity threshold.

    Each row has the ``key``, the text's shared ``shingles`` with their count (``size``) and
    ``weights``, the weight of its unique shingles (``own``), the ``total`` weight, the mean IDF
    (``rarity``) and the LSH band hashes (``bands``).
    """
    num_buckets = estimate_bucket_count(keyed_docs, _BUCKET_BYTES)
    vectoriser = _Vectoriser(
        keyed_docs.count(), threshold, num_bands, WeightedSampler(num_bands * band_size)
    )
    broadcast_vectoriser = share(keyed_docs, vectoriser)
    postings = _build_shared_postings(keyed_docs, width, num_buckets)
    grouped_postings = _fill_salted_frequencies(postings).groupBy(
        pmod("key", num_buckets)
    )
    schema = from_arrow_schema(_VECTORS_SCHEMA)
    vectors = materialize(
        grouped_postings.applyInArrow(
            frugal(lambda table: broadcast_vectoriser.value.vectors(table)), schema
        )
    )
    release_pinned(postings)
    return vectors
