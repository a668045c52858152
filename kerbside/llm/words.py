"""Word tokenization for batches of texts, backed by flat arrays."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from kerbside.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    struct_array,
)

# Ranges of zero-based word positions within a text; the stop is exclusive.
WORD_SPANS_SCHEMA = "array<struct<start: bigint, stop: bigint>>"


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Lookup tables that flag which byte values can be part of a word.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _byte_class(rb"[0-9A-Za-z]")
ALPHANUMERIC_OR_NON_ASCII = _byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    Attributes:
        data: The concatenated bytes (or code points) of all texts.
        text_offsets: The offsets of each text in ``data``.
        starts, stops: The start and stop offsets of each word in ``data``.
        offsets: The offsets of each text in the per-word arrays.
        ids: Each word's index in ``vocabulary``. Equal ids mean equal words.
        vocabulary: The distinct words.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> "Words":
        """Split texts into words, one per run of ``word_bytes``. A null text has no words."""
        data, offsets = flatten_bytes(texts)
        return cls.of_runs(
            data, offsets, np.frombuffer(data.tobytes().translate(word_bytes), bool)
        )

    @classmethod
    def of_runs(
        cls, data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
    ) -> "Words":
        """Split ``data`` into words, one per run of the same non-zero class."""
        starts, stops = find_runs(classes, offsets)
        encoded = binary_array(
            data.compress(classes), lengths_to_offsets(stops - starts)
        ).dictionary_encode()
        ids = encoded.indices.to_numpy()
        word_offsets = starts.searchsorted(offsets)
        return cls(data, offsets, starts, stops, word_offsets, ids, encoded.dictionary)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        distinct = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[self.ids]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return self.offsets.searchsorted(positions, "right") - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of every ``width``-word window within a text, and per-text offsets."""
        counts = np.maximum(self.counts() - width + 1, 0)
        return concat_ranges(
            self.offsets[:-1], self.offsets[:-1] + counts
        ), lengths_to_offsets(counts)

    def tally(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.flatnonzero(mask).searchsorted(self.offsets))

    def mark(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the given position ranges."""
        deltas = np.zeros(len(self.ids) + 1, np.int64)
        np.add.at(deltas, starts, 1)
        np.add.at(deltas, stops, -1)
        return deltas.cumsum()[:-1] > 0

    def mark_spans(self, spans: pa.Array) -> np.ndarray:
        """Convert per-text spans (``WORD_SPANS_SCHEMA``) to a word mask. Null means no spans."""
        base_offsets = np.repeat(
            self.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, stops = spans.flatten().flatten()
        return self.mark(
            base_offsets + starts.to_numpy(), base_offsets + stops.to_numpy()
        )

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Convert a word mask to per-text spans (``WORD_SPANS_SCHEMA``)."""
        starts, stops = find_runs(mask, self.offsets)
        base_offsets = self.offsets[self.text_of(starts)]
        spans = struct_array(start=starts - base_offsets, stop=stops - base_offsets)
        return list_array(spans, starts.searchsorted(self.offsets))
