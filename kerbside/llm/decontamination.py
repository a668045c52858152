"""Benchmark decontamination using Wu-Manber multi-pattern search (Wu and Manber, 1994).

Matching is word-level. A word is a run of ASCII letters, digits and non-ASCII characters, with
ASCII letters lowercased. The patterns are the benchmark's word n-grams.
"""

import math
import uuid
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    col,
    concat_ws,
    explode,
    expr,
    octet_length,
    pmod,
    xxhash64,
)

from kerbside.llm.arrays import (
    chain,
    list_array,
    offsets_to_group_ids,
    concat_ranges,
    hash_slots,
    struct_array,
)
from kerbside.llm.frames import MEGABYTE, batched_arrow_udf, share, with_struct_fields
from kerbside.llm.words import ALPHANUMERIC_OR_NON_ASCII, WORD_SPANS_SCHEMA, Words
from kerbside.sources.storage import pin

# The search is vectorized across many cursors, each scanning a lane of this many words.
_LANE_SIZE = 256
_MAX_TABLE_BITS = 24
_WINDOWS_PER_PASSAGE = 1000

_MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, hits {WORD_SPANS_SCHEMA}, items array<string>"
)


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), ALPHANUMERIC_OR_NON_ASCII)


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    return reduce(chain, rows.astype(np.uint64).T, np.zeros(len(rows), np.uint64))


def _distinct_by_group(
    groups: np.ndarray, values: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate values within each group and return them with the group offsets."""
    groups, values = np.divmod(np.unique(groups << 32 | values), 1 << 32)
    return values, groups.searchsorted(np.arange(num_groups + 1))


class WuManber:
    """Matcher for equal-length patterns, given as the rows of a matrix of word IDs.

    The shift table maps a block of words to the minimum distance to the end of any pattern. When
    the shift is 0, the block's hash selects the bucket of patterns that end with it. Buckets are
    sorted by prefix hash, so even a large bucket yields few candidates to compare.
    """

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        self.bits = min(_MAX_TABLE_BITS, (8 * patterns.size).bit_length())
        max_shift = self.length - self.block + 1
        self.shifts = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for end in range(self.block, self.length + 1):
            self.shifts[self._slots(patterns[:, end - self.block : end])] = (
                self.length - end
            )
        keys = self._keys(patterns)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return hash_slots(_hash_rows(blocks), self.bits)

    def _keys(self, ngrams: np.ndarray) -> np.ndarray:
        prefix, suffix = np.hsplit(ngrams, [self.length - self.block])
        return self._slots(suffix) << 32 | hash_slots(_hash_rows(prefix), 32)

    def search(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match."""
        if len(word_ids) < self.length:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        windows = sliding_window_view(word_ids, self.length)
        cursors = np.arange(0, len(windows), _LANE_SIZE)
        limits = np.minimum(cursors + _LANE_SIZE, len(windows))
        candidate_starts = []
        while len(cursors):
            shifts = self.shifts[self._slots(windows[cursors, -self.block :])]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]

        starts = np.concatenate(candidate_starts)
        keys = self._keys(windows[starts])
        low = self.keys.searchsorted(keys)
        high = self.keys.searchsorted(keys, "right")
        starts = np.repeat(starts, high - low)
        pattern_ids = self.order[concat_ranges(low, high)]
        is_match = (windows[starts] == self.patterns[pattern_ids]).all(axis=1)
        return starts[is_match], pattern_ids[is_match]


class _BenchmarkShard:
    """A shard of the benchmark's ``(passage, item)`` rows, with one matcher per window length."""

    def __init__(self, rows: pa.Table, window: int) -> None:
        words = _split_words(rows["passage"].combine_chunks())
        items = rows["item"].combine_chunks().dictionary_encode()
        self.vocabulary = words.vocabulary
        self.item_names = items.dictionary
        self.searches = []
        lengths = np.minimum(words.counts(), window)
        items = items.indices.fill_null(-1).to_numpy()
        for length in np.unique(lengths):
            starts, offsets = words.windows(length)
            length_mask = lengths[offsets_to_group_ids(offsets)] == length
            windows = sliding_window_view(words.ids, length)[starts[length_mask]]
            as_bytes = windows.view(f"V{windows[0].nbytes}").ravel()
            distinct, pattern_ids = np.unique(as_bytes, return_inverse=True)
            matcher = WuManber(distinct.view(windows.dtype).reshape(-1, length))
            item_ids = items[offsets_to_group_ids(offsets)[length_mask]]
            pattern_items = pattern_ids[item_ids >= 0], item_ids[item_ids >= 0]
            self.searches.append(
                (
                    matcher,
                    list_array(*_distinct_by_group(*pattern_items, len(distinct))),
                )
            )

    def findings(self, texts: pa.Array, previous_hits: pa.Array) -> pa.Array:
        words = _split_words(texts)
        vocab_ids = pc.index_in(words.vocabulary, self.vocabulary).fill_null(
            len(self.vocabulary)
        )
        word_ids = vocab_ids.to_numpy()[words.ids]
        hit_mask = words.mark_spans(previous_hits)
        row_items = [np.zeros((2, 0), np.int64)]
        for matcher, items_by_pattern in self.searches:
            starts, patterns = matcher.search(word_ids)
            rows = words.text_of(starts)
            in_bounds = starts + matcher.length <= words.offsets[rows + 1]
            hit_mask |= words.mark(
                starts[in_bounds], starts[in_bounds] + matcher.length
            )
            patterns, offsets = _distinct_by_group(
                rows[in_bounds], patterns[in_bounds], len(texts)
            )
            lists = items_by_pattern.take(patterns)
            row_items.append(
                [
                    np.repeat(offsets_to_group_ids(offsets), lists.value_lengths()),
                    lists.flatten(),
                ]
            )

        items, offsets = _distinct_by_group(
            *np.concatenate(row_items, axis=1), len(texts)
        )
        items = list_array(self.item_names.take(items), offsets)
        return struct_array(
            n_words=words.counts(),
            n_hit=words.tally(hit_mask),
            hits=words.spans(hit_mask),
            items=items,
        )


def _split_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Split items into distinct ``(passage, item)`` rows, overlapping so that no window is lost."""

    def chunk_words(words: list[str]) -> list[str]:
        starts = (
            range(0, max(len(words) - window, 0) + 1, _WINDOWS_PER_PASSAGE)
            if words
            else []
        )
        return [
            " ".join(words[i : i + _WINDOWS_PER_PASSAGE + window - 1]) for i in starts
        ]

    def chunk_texts(texts: pa.Array) -> pa.Array:
        words = _split_words(texts)
        items = list_array(
            words.vocabulary.cast(pa.string()).take(words.ids), words.offsets
        )
        return pa.array(map(chunk_words, items.to_pylist()), pa.list_(pa.string()))

    passage = explode(batched_arrow_udf(chunk_texts, "array<string>")("text")).alias(
        "passage"
    )
    return pin(
        benchmark.select(
            passage, col("item_id").cast("string").alias("item")
        ).distinct()
    )


def _search_shard(docs: DataFrame, shard: _BenchmarkShard, previous: Column) -> Column:
    """Search one benchmark shard and merge its matches with those of previous shards."""
    shard_bc = share(docs, shard)
    search_udf = batched_arrow_udf(
        lambda *args: shard_bc.value.findings(*args), _MATCHES_SCHEMA
    )
    matches = search_udf("text", previous["hits"])
    return matches.withField(
        "items", array_sort(array_union(previous["items"], matches["items"]))
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> tuple[DataFrame, str]:
    """Add a temporary column of benchmark matches and return the DataFrame and column name."""
    passages = _split_passages(benchmark, window)
    temp_col = f"_{uuid.uuid4().hex}"
    size_df = passages.agg(F.sum(octet_length(concat_ws(" ", "passage", "item"))))
    num_shards = math.ceil((size_df.first()[0] or 1) / shard_bytes)
    docs = docs.withColumn(
        temp_col,
        expr("struct(0, 0, array(), array())").cast(f"struct<{_MATCHES_SCHEMA}>"),
    )
    for shard_id in range(num_shards):
        docs = pin(docs) if shard_id else docs
        shard_df = passages.filter(
            pmod(xxhash64("passage", "item"), num_shards) == shard_id
        )
        docs = docs.withColumn(
            temp_col,
            _search_shard(
                docs, _BenchmarkShard(shard_df.toArrow(), window), col(temp_col)
            ),
        )
    return docs, temp_col


def _is_contaminated(matches: Column, words_per_hit: int) -> Column:
    return (matches["n_hit"] > 0) & (
        words_per_hit * matches["n_hit"] >= matches["n_words"]
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    shard_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark's ``(item_id, text)`` rows.

    Searches for every n-gram of ``window`` words in each item; shorter items must match in full.
    Adds these columns, replacing any with the same names:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``hits``: the matched words as zero-based ``(start, stop)`` spans;
    - ``items``: the sorted, distinct IDs of the matched items, as strings;
    - ``contaminated``: whether at least one word, and at least one in ``words_per_hit``, matched.

    Every row, including duplicates, is searched independently and in full. Null texts have no
    words, and an empty benchmark matches nothing. Items with a null ID produce hits but aren't
    listed in ``items``. The documents are never shuffled: the benchmark is measured and broadcast
    in shards of about ``shard_bytes`` of text, with one pass over the documents per shard. A
    shard's lookup tables are roughly 15 times the size of its text.
    """
    docs, temp_col = _with_matches(docs, benchmark, window, shard_bytes)
    result = col(temp_col).withField(
        "contaminated", _is_contaminated(col(temp_col), words_per_hit)
    )
    return with_struct_fields(docs, result).drop(temp_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    shard_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the rest unchanged."""
    docs, temp_col = _with_matches(docs, benchmark, window, shard_bytes)
    return docs.filter(~_is_contaminated(col(temp_col), words_per_hit)).drop(temp_col)
