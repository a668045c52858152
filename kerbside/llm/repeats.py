"""Remove passages that occur more than once in a corpus, using super-k-mer partitioning.

A window's *minimiser* is the minimum hash of its short n-grams. Identical windows have the same
minimiser, so they go to the same bucket. Adjacent windows usually share a minimiser and are
shuffled as one string (a super-k-mer), so the shuffle is about three times the size of the text
rather than one copy per word of the window. The strings contain the original words, and each bucket
finds duplicate windows by sorting them: hashes determine partitioning, never equality.

Two measures limit skew from boilerplate: frequent n-grams aren't used as minimisers, and each task
deduplicates its strings before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, struct, xxhash64

from kerbside.llm.arrays import (
    binary_array,
    reduce_windows,
    group_offsets,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    hash_integers,
    struct_array,
)
from kerbside.llm.frames import (
    MEGABYTE,
    batched_arrow_udf,
    estimate_bucket_count,
    filter_most_frequent,
    split_batches,
    materialize,
    share,
    with_struct_fields,
)
from kerbside.llm.parcels import PACKED_RECORDS_SCHEMA, pack, unpack_strings
from kerbside.llm.words import WORD_SPANS_SCHEMA, Words

_BATCH_BYTES = 3 * MEGABYTE
_PACKED_BATCH_BYTES = 8 * MEGABYTE
_MAX_WINDOWS_PER_STRING = 128
# Per-batch count at which an n-gram is frequent, and the cap on how many are broadcast (8 MB).
_MIN_BATCH_FREQUENCY = 4
_MAX_FREQUENT_NGRAMS = 1_000_000

# A string's source location, and whether its task already found a duplicate of it.
_ORIGIN_LAYOUT = {
    "id_hash": np.int32,
    "text_hash": np.int64,
    "start": np.int32,
    "windows": np.uint8,
    "repeated": np.bool_,
}
_DEDUPLICATED_SCHEMA = (
    f"text string, n_words bigint, n_removed bigint, removed {WORD_SPANS_SCHEMA}"
)


def _minimiser_widths(window: int) -> tuple[int, int]:
    """Return the minimiser width in words, and the fallback width if all n-grams are frequent."""
    return (window + 5) // 6, (window + 1) // 2


def _find_frequent_ngrams(docs: DataFrame, ngram_size: int) -> np.ndarray:
    """Return the hashes of the corpus's most frequent n-grams."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            ngrams = reduce_windows(Words.split(batch["text"]).hashes(), ngram_size)
            ngrams, counts = np.unique(ngrams.view(np.int64), return_counts=True)
            is_frequent = counts >= _MIN_BATCH_FREQUENCY
            yield pa.record_batch(
                {"gram": ngrams[is_frequent], "n": counts[is_frequent]}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_ngrams, "gram bigint, n bigint"
    )
    counts = materialize(partial_counts.groupBy("gram").agg(F.sum("n").alias("count")))
    return (
        filter_most_frequent(counts, _MAX_FREQUENT_NGRAMS)
        .select("gram")
        .toArrow()["gram"]
        .to_numpy()
    )


def _flag_duplicates(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for first occurrences and for strings that occur more than once."""
    codes = strings.dictionary_encode().indices.to_numpy()
    is_first = np.zeros(len(codes), bool)
    is_first[np.unique(codes, return_index=True)[1]] = True
    return is_first, np.bincount(codes)[codes] > 1


@dataclass(frozen=True)
class _Partitioner:
    """Splits texts into super-k-mers and packs them by bucket."""

    window: int
    buckets: int
    frequent: pd.Index

    def _minimisers(self, hashes: np.ndarray) -> np.ndarray:
        width, fallback_width = _minimiser_widths(self.window)
        sentinel = np.iinfo(np.uint64).max
        ngrams = reduce_windows(hashes, width)
        ngrams = np.where(
            self.frequent.get_indexer(ngrams.view(np.int64)) < 0, ngrams, sentinel
        )
        minimisers = reduce_windows(ngrams, self.window - width + 1, np.minimum)
        fallbacks = reduce_windows(
            reduce_windows(hashes, fallback_width),
            self.window - fallback_width + 1,
            np.minimum,
        )
        return np.where(minimisers == sentinel, fallbacks, minimisers) | np.uint64(1)

    def _super_k_mers(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return the first word index, window count and minimiser of each super-k-mer."""
        positions, offsets = words.windows(self.window)
        minimisers = self._minimisers(words.hashes())[positions]
        starts, stops = find_runs(minimisers, offsets)
        chunk_counts = -((starts - stops) // _MAX_WINDOWS_PER_STRING)
        starts = np.repeat(
            starts, chunk_counts
        ) + _MAX_WINDOWS_PER_STRING * concat_ranges(0 * chunk_counts, chunk_counts)
        window_counts = np.minimum(
            np.repeat(stops, chunk_counts) - starts, _MAX_WINDOWS_PER_STRING
        )
        return positions[starts], window_counts, minimisers[starts]

    def parcels(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.split(docs["text"])
        word_starts, window_counts, minimisers = self._super_k_mers(words)
        byte_starts = words.starts[word_starts]
        byte_stops = words.stops[word_starts + window_counts + self.window - 2]
        data = words.data.tobytes()
        byte_ranges = zip(byte_starts.tolist(), byte_stops.tolist(), strict=True)
        strings = pa.array(
            [data[start:stop] for start, stop in byte_ranges], pa.large_binary()
        )

        is_first, has_duplicate = _flag_duplicates(strings)
        rows = words.text_of(word_starts)
        origins = {
            "id_hash": docs["id_hash"].to_numpy()[rows],
            "text_hash": docs["text_hash"].to_numpy()[rows],
            "start": word_starts - words.offsets[rows],
            "windows": window_counts,
            "repeated": has_duplicate,
        }
        # Later occurrences are known duplicates: shuffle only their origin, bucketed by its hash.
        origin_keys = (
            origins["text_hash"] ^ origins["id_hash"] ^ origins["start"]
        ).view(np.uint64)
        bucket_ids = hash_integers(
            np.where(is_first, minimisers, origin_keys)
        ) % np.uint64(self.buckets)
        payloads = strings.take(pa.array(np.arange(len(strings)), mask=~is_first))
        return pack(_ORIGIN_LAYOUT, bucket_ids, origins, payloads)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    group_sizes = np.diff(group_offsets(values[order]))
    has_duplicate = np.empty(len(values), bool)
    has_duplicate[order] = np.repeat(group_sizes > 1, group_sizes)
    return has_duplicate


def _flag_repeated_windows(words: Words, window: int) -> np.ndarray:
    """Flag words that start a repeated window, prefiltering by hash to limit exact comparisons."""
    positions, _ = words.windows(window)
    positions = positions[
        _is_duplicated(reduce_windows(hash_integers(words.ids), window)[positions])
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    if len(positions):
        candidates = np.lib.stride_tricks.sliding_window_view(words.ids, window)[
            positions
        ]
        is_repeated[positions] = _is_duplicated(
            candidates.view(f"V{candidates[0].nbytes}").ravel()
        )
    return is_repeated


def _windows_to_spans(
    window: int,
    origins: pa.Table,
    window_offsets: np.ndarray | int,
    window_counts: np.ndarray,
) -> list:
    """Convert a run of windows in each string to the word span it covers in its document."""
    start = origins["start"].to_numpy().astype(np.int64) + window_offsets
    spans = origins.select(["id_hash", "text_hash"]).append_column("start", [start])
    return spans.append_column(
        "stop", [start + window_counts + window - 1]
    ).to_batches()


def _find_repeated_spans(
    window: int, packed_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the word spans covered by one bucket's repeated windows, keyed by document.

    Spans for duplicate strings are emitted as they stream in, so only distinct strings are kept in
    memory.
    """

    def to_full_spans(origins: pa.Table) -> list[pa.RecordBatch]:
        return _windows_to_spans(window, origins, 0, origins["windows"].to_numpy())

    buffered: list[pa.Table] = []
    for batch in split_batches(packed_batches, "content", _PACKED_BATCH_BYTES):
        origins, strings = unpack_strings(_ORIGIN_LAYOUT, batch)
        table = pa.concat_tables([*buffered, pa.table(origins | {"string": strings})])
        is_first, has_duplicate = _flag_duplicates(table["string"].combine_chunks())
        yield from to_full_spans(table.drop_columns("string").filter(~is_first))
        has_duplicate |= table["repeated"].to_numpy()
        table = table.set_column(
            table.column_names.index("repeated"), "repeated", [has_duplicate]
        )
        buffered = [table.filter(is_first)]

    [distinct] = buffered
    yield from to_full_spans(
        distinct.drop_columns("string").filter(distinct["repeated"])
    )
    words = Words.split(distinct["string"].combine_chunks())
    starts, stops = find_runs(_flag_repeated_windows(words, window), words.offsets)
    is_partial_match = ~distinct["repeated"].to_numpy()[words.text_of(starts)]
    starts, stops, rows = (
        starts[is_partial_match],
        stops[is_partial_match],
        words.text_of(starts[is_partial_match]),
    )
    origins = distinct.drop_columns("string").take(rows)
    yield from _windows_to_spans(
        window, origins, starts - words.offsets[rows], stops - starts
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words in the spans, along with their trailing whitespace."""
    words = Words.split(texts)
    is_removed = words.mark_spans(spans)
    word_starts, word_stops = find_runs(is_removed, words.offsets)
    rows = words.text_of(word_starts)
    next_byte_starts = np.append(words.starts, len(words.data))[word_stops]
    byte_starts = words.starts[word_starts]
    byte_stops = np.minimum(next_byte_starts, words.text_offsets[rows + 1])
    offset_shifts = lengths_to_offsets(byte_stops - byte_starts)[
        word_starts.searchsorted(words.offsets)
    ]
    cleaned_texts = binary_array(
        np.delete(words.data, concat_ranges(byte_starts, byte_stops)),
        words.text_offsets - offset_shifts,
    )
    cleaned_texts = cleaned_texts.take(
        pa.array(np.arange(len(texts)), mask=np.asarray(texts.is_null()))
    )
    return struct_array(
        text=cleaned_texts.cast(pa.string()),
        n_words=words.counts(),
        n_removed=words.tally(is_removed),
        removed=words.spans(is_removed),
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, bucket_bytes: int = 2 * MEGABYTE
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that occurs more than once in the input.

    Words are delimited by ASCII whitespace, and a window is ``window`` consecutive words of one
    text. All occurrences are removed, whether in the same text, another text or a duplicate row.
    Adds ``n_words``, ``n_removed`` and ``removed`` (zero-based ``(start, stop)`` word spans),
    replacing existing columns with those names. Every row is kept, regardless of length or id. A
    null text stays null and has no words, and empty input gives empty output.

    One bucket is used per ``bucket_bytes`` of text.
    """
    join_keys = {"id_hash": F.hash(docs["doc_id"]), "text_hash": xxhash64(docs["text"])}
    frequent_ngrams = pd.Index(
        _find_frequent_ngrams(docs, _minimiser_widths(window)[0])
    )
    partitioner = _Partitioner(
        window, estimate_bucket_count(docs, bucket_bytes), frequent_ngrams
    )
    broadcast_partitioner = share(docs, partitioner)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            broadcast_partitioner.value.parcels,
            split_batches(batches, "text", _BATCH_BYTES),
        )

    def find_bucket_spans(
        packed_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _find_repeated_spans(window, packed_batches)

    # Sort for determinism, so a retried task sends the same strings to the same buckets.
    keyed_docs = docs.select(
        *(key.alias(name) for name, key in join_keys.items()), "text"
    )
    spans = (
        keyed_docs.sortWithinPartitions("text_hash", "id_hash")
        .mapInArrow(partition_batches, PACKED_RECORDS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            find_bucket_spans,
            "id_hash int, text_hash bigint, start bigint, stop bigint",
        )
    )
    spans_agg = collect_set(struct("start", "stop")).alias("spans")
    spans_by_doc = materialize(spans.groupBy(*join_keys).agg(spans_agg))

    joined = docs.join(
        spans_by_doc,
        [key == spans_by_doc[name] for name, key in join_keys.items()],
        "left",
    )
    deduplicated = with_struct_fields(
        joined,
        batched_arrow_udf(_remove_spans, _DEDUPLICATED_SCHEMA)(
            "text", spans_by_doc["spans"]
        ),
    )
    return deduplicated.drop(*(spans_by_doc[name] for name in spans_by_doc.columns))
