"""Span-level language identification.

A word is a run of letters in one script. The script narrows the candidates to the languages that
use it, and a character n-gram model scores the word for each candidate. The Viterbi algorithm
then labels the words, applying a penalty for every language switch.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from kerbside.llm.arrays import (
    chain,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    find_runs,
    hash_integers,
    hash_slots,
    struct_array,
)
from kerbside.llm.frames import (
    MEGABYTE,
    batched_arrow_udf,
    split_batches,
    share,
    with_struct_fields,
)
from kerbside.llm.words import Words

UNDETERMINED = "und"

# The Unicode ranges of the main scripts. All other letters are grouped into one extra script.
SCRIPTS = {
    "Latin": [(0x41, 0x2AF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NUM_SCRIPT_CODES = len(SCRIPTS) + 2
_NGRAM_BITS = 17
_NUM_NGRAM_BUCKETS = 1 << _NGRAM_BITS
_MAX_NGRAM_LENGTH = 4
# A language is a candidate for any script that accounts for more than this share of its letters.
_MIN_SCRIPT_SHARE = 0.01
# Interpolation weight for smoothing each language's n-gram distribution with the pooled one.
_POOLED_SHARE = 0.01
# Maximum score penalty per letter, so that a single outlier word can't decide the language.
_EVIDENCE_PER_LETTER = 1.0
_EXCLUDED_SCORE = -1e9
_LANGUAGES_PER_BATCH = 32
_BATCH_BYTES = 3 * MEGABYTE

_RESULT_SCHEMA = """lang_pred string, score double,
    lang_spans array<struct<lang: string, start: bigint, end: bigint>>"""


def _script_table() -> np.ndarray:
    """Build a lookup table from code point to one-based script code, with 0 for non-letters."""
    table = np.full(0x110000, _NUM_SCRIPT_CODES - 1, np.uint8)
    for code, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = code
    return table * np.char.isalpha(np.arange(len(table), dtype=np.uint32).view("U1"))


class _WordFeatures:
    """Tokenized texts, with the letter count, script and n-grams of each distinct word."""

    def __init__(self, texts: pa.Array, script_table: np.ndarray) -> None:
        lowered = pc.utf8_lower(texts.fill_null(""))
        joined = flatten_bytes(lowered)[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        offsets = lengths_to_offsets(pc.utf8_length(lowered).to_numpy())
        self.words = Words.of_runs(code_points, offsets, script_table[code_points])

        data, offsets = flatten_bytes(self.words.vocabulary)
        code_points = data.view(np.uint32)
        offsets = offsets // 4
        self.letters = np.diff(offsets)
        self.scripts = script_table[code_points[offsets[:-1]]]
        # Words are delimited by zeros. A word's n-grams start at its leading zero and each letter.
        self._padded = np.insert(code_points, offsets, 0)
        self.gram_offsets = offsets + np.arange(len(offsets))

    def grams(self) -> Iterator[np.ndarray]:
        """For each n, yield the hashed n-gram at every position, truncated at the word boundary."""
        num_positions = len(self._padded) - 1
        padded = np.pad(self._padded, (0, _MAX_NGRAM_LENGTH))
        hashes = hash_integers(padded[:num_positions])
        in_word = np.ones(num_positions, bool)
        yield hash_slots(hashes, _NGRAM_BITS)
        for step in range(1, _MAX_NGRAM_LENGTH):
            next_chars = padded[step : step + num_positions] * in_word
            hashes = chain(hashes, next_chars)
            in_word = next_chars > 0
            yield hash_slots(hashes, _NGRAM_BITS)

    def counts(self) -> np.ndarray:
        """Return the count of each hashed n-gram, followed by the letter count of each script."""
        word_counts = np.bincount(self.words.ids)
        weights = np.repeat(word_counts.astype(np.float64), self.letters + 1)
        ngram_counts = sum(
            np.bincount(ngrams, weights, _NUM_NGRAM_BUCKETS) for ngrams in self.grams()
        )
        return np.append(
            ngram_counts,
            np.bincount(self.scripts, word_counts * self.letters, _NUM_SCRIPT_CODES),
        )


class _Trellis:
    """Viterbi forward pass, vectorized across chunks of the input texts.

    A state holds each label's best path score relative to the overall best. The switch penalty
    caps that gap, so a chunk soon becomes independent of its entry state. Each chunk first runs
    from a guess, then reruns until its entry state exactly equals the previous chunk's exit state.
    """

    def __init__(
        self, scores: np.ndarray, ids: np.ndarray, offsets: np.ndarray, size: int
    ) -> None:
        self._scores, self._ids = scores, ids
        positions = np.arange(len(ids)) - offsets[offsets_to_group_ids(offsets)]
        self._offsets = np.append(np.flatnonzero(positions % size == 0), len(ids))
        self._continues = positions[self._offsets[:-1]] > 0
        shape = (len(self._continues), scores.shape[1])
        self._entries, self._exits = np.zeros((2, *shape))
        # Start position of each path's last span, or -1 if it starts before the chunk.
        self._exit_since = np.zeros(shape, np.int64)
        self._leaders, self._leader_since = np.zeros((2, len(ids)), np.int64)

    def solve(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the label and start of the last span on the best path ending at each word."""
        self._advance(np.arange(len(self._entries)), penalty)
        pending = self._stale()
        while len(chunks := np.flatnonzero(pending)):
            self._entries[chunks] = self._exits[chunks - 1]
            self._advance(chunks, penalty)
            # Rerun chunks that haven't converged in order, which keeps their cost linear.
            stale = self._stale()
            pending = stale & ~np.roll(stale, 1)

        unresolved = np.flatnonzero(self._leader_since < 0)
        previous_chunks = offsets_to_group_ids(self._offsets)[unresolved] - 1
        span_starts = np.maximum.accumulate(self._exit_since)
        self._leader_since[unresolved] = span_starts[
            previous_chunks, self._leaders[unresolved]
        ]
        return self._leaders, self._leader_since

    def _stale(self) -> np.ndarray:
        return self._continues & (self._entries != np.roll(self._exits, 1, axis=0)).any(
            axis=1
        )

    def _advance(self, chunks: np.ndarray, penalty: float) -> None:
        """Run the forward pass over the given chunks from their entry states, longest first."""
        lengths = np.diff(self._offsets)
        chunks = chunks[np.argsort(-lengths[chunks])]
        chunk_starts = self._offsets[chunks]
        lengths = lengths[chunks]
        states = self._entries[chunks]
        span_starts = np.where(self._continues[chunks], -1, chunk_starts)
        span_starts = np.repeat(span_starts[:, None], states.shape[1], axis=1)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for step, num_active in enumerate(active_counts):
            path_scores = states[:num_active]
            active_starts = span_starts[:num_active]
            positions = chunk_starts[:num_active] + step
            rows = np.arange(num_active)
            np.copyto(active_starts, positions[:, None], where=path_scores < -penalty)
            np.add(
                np.maximum(path_scores, -penalty),
                self._scores[self._ids[positions]],
                out=path_scores,
            )
            self._leaders[positions] = best_labels = path_scores.argmax(axis=1)
            self._leader_since[positions] = active_starts[rows, best_labels]
            path_scores -= path_scores[rows, best_labels][:, None]
        self._exits[chunks], self._exit_since[chunks] = states, span_starts


def viterbi(
    scores: np.ndarray,
    ids: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    stretch: int = 512,
) -> np.ndarray:
    """Return the labels maximizing each text's sum of ``scores[id, label]`` minus switch penalties.

    Ties prefer the current label, then the lower label. Scores must be finite. Texts are processed
    in chunks of ``stretch`` words, which affects only performance.
    """
    if not (np.isfinite(scores).all() and penalty >= 0):
        raise ValueError("scores must be finite, and the penalty must not be negative")
    best_labels, span_starts = _Trellis(scores, ids, offsets, stretch).solve(penalty)
    nonempty = np.flatnonzero(np.diff(offsets))
    labels = np.zeros(len(ids), np.int64)
    first_pos = offsets[nonempty]
    last_pos = offsets[nonempty + 1] - 1
    while len(last_pos):
        starts = span_starts[last_pos]
        labels[concat_ranges(starts, last_pos + 1)] = np.repeat(
            best_labels[last_pos], last_pos + 1 - starts
        )
        last_pos = starts[starts > first_pos] - 1
        first_pos = first_pos[starts > first_pos]
    return labels


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained per-language n-gram models, ordered by descending training document count.

    Attributes:
        gram_weights: The log probability of each hashed n-gram, by language.
        candidates: Boolean mask of the candidate languages for each script.
    """

    languages: list[str]
    gram_weights: np.ndarray
    candidates: np.ndarray
    script_table: np.ndarray

    def _word_scores(self, features: _WordFeatures) -> np.ndarray:
        """Score each distinct word for each language, relative to the word's best candidate."""
        scores = np.zeros((len(features.letters), len(self.languages)), np.float32)
        for ngrams in features.grams():
            for language, weights in enumerate(self.gram_weights):
                scores[:, language] += np.add.reduceat(
                    weights[ngrams], features.gram_offsets[:-1]
                )
        allowed = self.candidates[features.scripts]
        best = scores.max(axis=1, keepdims=True, where=allowed, initial=-np.inf)
        floor = np.float32(-_EVIDENCE_PER_LETTER * features.letters[:, None])
        excluded = _EXCLUDED_SCORE * allowed.any(axis=1, keepdims=True)
        return np.where(
            allowed, np.maximum((scores - best) / _MAX_NGRAM_LENGTH, floor), excluded
        )

    def identify(self, texts: pa.Array, penalty: float) -> pa.Array:
        """Return each text's primary language, confidence score and language spans."""
        features = _WordFeatures(texts, self.script_table)
        words = features.words
        scores = self._word_scores(features)
        labels = viterbi(scores, words.ids, words.offsets, penalty)

        text_ids = offsets_to_group_ids(words.offsets)
        letter_counts = np.zeros((len(texts), len(self.languages)), np.int64)
        np.add.at(
            letter_counts.ravel(),
            text_ids * letter_counts.shape[1] + labels,
            words.stops - words.starts,
        )
        primary = letter_counts.argmax(axis=1)
        is_primary = labels == primary[text_ids]
        text_ids, word_ids = text_ids[is_primary], words.ids[is_primary]
        logits = np.array(
            [np.bincount(text_ids, column[word_ids], len(texts)) for column in scores.T]
        )
        posterior = np.exp(
            logits[primary, np.arange(len(texts))] - np.logaddexp.reduce(logits)
        )
        coverage = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)

        names = pa.array([*self.languages, UNDETERMINED])
        starts, stops = find_runs(labels + 1, words.offsets)
        text_starts = words.text_offsets[words.text_of(starts)]
        spans = struct_array(
            lang=names.take(labels[starts]),
            start=words.starts[starts] - text_starts,
            end=words.stops[stops - 1] - text_starts,
        )
        return struct_array(
            lang_pred=names.take(np.where(coverage > 0, primary, len(self.languages))),
            score=np.minimum(coverage * posterior, 1.0),
            lang_spans=list_array(spans, starts.searchsorted(words.offsets)),
        )


def _count_features(
    labelled_df: DataFrame, languages: list[str], script_table: np.ndarray
) -> np.ndarray:
    """Count n-grams and scripts by language, pre-aggregating per partition before the shuffle."""
    script_table_bc = share(labelled_df, script_table)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts: dict[str, np.ndarray] = defaultdict(int)

        def flush() -> Iterator[pa.RecordBatch]:
            while partial_counts:
                language, counts = partial_counts.popitem()
                cells = languages.index(language) * len(counts) + np.flatnonzero(counts)
                yield pa.record_batch(
                    {"cell": cells, "n": counts[counts > 0].astype(np.int64)}
                )

        for batch in split_batches(batches, "text", _BATCH_BYTES):
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                partial_counts[language] = (
                    partial_counts[language]
                    + _WordFeatures(texts, script_table_bc.value).counts()
                )
                if len(partial_counts) == _LANGUAGES_PER_BATCH:
                    yield from flush()
        yield from flush()

    totals_df = (
        labelled_df.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
    )
    cells, totals = totals_df.toArrow().columns
    counts = np.zeros((len(languages), _NUM_NGRAM_BUCKETS + _NUM_SCRIPT_CODES))
    counts.flat[cells.to_numpy()] = totals.to_numpy()
    return counts


def train_language_profiles(
    docs: DataFrame, max_languages: int = 256
) -> LanguageProfiles:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    The profiles take half a megabyte per language and are broadcast, so exceeding
    ``max_languages`` raises ``ValueError``. If no rows are labelled, the only language is ``und``.
    """
    labelled_df = docs.select("lang", "text").filter("lang IS NOT NULL")
    doc_counts = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in doc_counts.take(max_languages + 1)] or [
        UNDETERMINED
    ]
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")

    script_table = _script_table()
    ngrams, scripts = np.hsplit(
        _count_features(labelled_df, languages, script_table), [_NUM_NGRAM_BUCKETS]
    )
    probs = ngrams / np.maximum(ngrams.sum(axis=1, keepdims=True), 1)
    pooled_probs = (probs.mean(axis=0) + 1 / _NUM_NGRAM_BUCKETS) / 2
    weights = np.log(
        (1 - _POOLED_SHARE) * probs + _POOLED_SHARE * pooled_probs, dtype=np.float32
    )
    candidates = (scripts > _MIN_SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)).T
    return LanguageProfiles(languages, weights, candidates, script_table)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 12.0
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``lang_spans`` columns.

    ``lang_spans`` holds ``(lang, start, end)`` with end-exclusive code point offsets. ``lang_pred``
    is the language with the most letters; ties prefer the one with more training documents, then
    the first by name. ``score`` is its share of the letters multiplied by its probability given
    the words assigned to it. Words in a script that no known language uses score equally for all.

    Every row, including duplicates, is labelled independently and in full. Null texts and texts
    without letters get ``und``, a score of 0 and no spans. Empty input gives an empty result.
    """
    profiles_bc = share(docs, profiles)
    # A batch's score matrix has one column per language, so more languages need smaller batches.
    batch_bytes = _BATCH_BYTES * 16 // max(16, len(profiles.languages))
    identify_udf = batched_arrow_udf(
        lambda texts: profiles_bc.value.identify(texts, switch_penalty),
        _RESULT_SCHEMA,
        batch_bytes,
    )
    return with_struct_fields(docs, identify_udf("text"))
