"""License notice detection using patience diff alignment against templates.

Each template is aligned with the passages around its keywords. Aligning with a passage rather
than the whole document keeps the anchors unique in long texts and texts with multiple notices.
"""

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbside.llm.frames import batched_arrow_udf
from kerbside.llm.license_templates import TEMPLATES, LicenseTemplate
from kerbside.llm.words import ALPHANUMERIC, Words

IndexPairs = list[tuple[int, int]]

_NOTICES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: bigint, end: bigint>>"
)
_NOTICE_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def _unique_word_positions(words: Sequence, start: int, stop: int) -> dict:
    counts = Counter(words[start:stop])
    return {words[pos]: pos for pos in range(start, stop) if counts[words[pos]] == 1}


def longest_increasing_subsequence(pairs: IndexPairs) -> IndexPairs:
    """Return a longest subsequence of pairs increasing by second element, via patience sorting."""
    tails: list[int] = []
    piles: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(tails, pair[1])
        tails[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def align(template: Sequence, text: Sequence) -> IndexPairs:
    """Return increasing ``(template index, text index)`` pairs of matching words.

    Words that occur exactly once in both sequences are anchors, of which the longest increasing
    subsequence is kept. Each gap between anchors is then aligned the same way, since more words
    may be unique within it. In a gap without anchors, equal first or last words are paired.
    """
    pairs: IndexPairs = []
    gaps = [((-1, -1), (len(template), len(text)))]
    while gaps:
        before, after = gaps.pop()
        first, last = (before[0] + 1, before[1] + 1), (after[0] - 1, after[1] - 1)
        if first[0] > last[0] or first[1] > last[1]:
            continue
        template_index = _unique_word_positions(template, first[0], after[0])
        text_index = _unique_word_positions(text, first[1], after[1])
        anchors = longest_increasing_subsequence(
            [(i, text_index[w]) for w, i in template_index.items() if w in text_index]
        )
        anchors = (
            anchors or [(i, j) for i, j in (first, last) if template[i] == text[j]][:1]
        )
        if anchors:
            pairs += anchors
            gaps += pairwise([before, *anchors, after])
    return sorted(pairs)


class _Match(NamedTuple):
    """An aligned passage. Better matches sort first."""

    misfit: int
    first: int
    last: int
    license: str
    coverage: float


class _CompiledTemplate:
    """A template encoded as word IDs, with its match criteria."""

    def __init__(
        self, template: LicenseTemplate, word_to_id: dict[str, int], min_coverage: float
    ) -> None:
        parts = enumerate(re.split(r"[\[\]]", template.text.lower()))
        words = [
            (word, n % 2 == 1)
            for n, part in parts
            for word in re.findall("[0-9a-z]+", part)
        ]
        self.license = template.license
        self.words = [
            word_to_id.setdefault(word, len(word_to_id) + 1) for word, _ in words
        ]
        self.required = {pos for pos, (_, bracketed) in enumerate(words) if bracketed}
        self.needed = max(1, math.ceil(min_coverage * len(words) - 1e-9))
        self.slack = 2 + len(words) // 4
        # One required word is enough to index on, since every match contains it. Otherwise, pick
        # one more keyword than a match may omit, so that at least one is always present.
        by_length = sorted(
            self.required or range(len(words)), key=lambda p: (-len(words[p][0]), p)
        )
        self.keys = by_length[: 1 if self.required else len(words) - self.needed + 1]

    def match(self, text: list[int], expected_start: int) -> _Match | None:
        """Match the template near ``expected_start``, allowing for inserted and deleted words."""
        start = max(0, expected_start - self.slack)
        passage = text[start : expected_start + len(self.words) + self.slack]
        passage_words = set(passage)
        if any(self.words[pos] not in passage_words for pos in self.required):
            return None
        if sum(word in passage_words for word in self.words) < self.needed:
            return None
        pairs = align(self.words, passage)
        if len(pairs) < len(self.words):
            # Surrounding text can make a notice's words ambiguous, so also try a narrower window.
            narrow_start = max(0, expected_start)
            narrow_pairs = align(
                self.words, text[narrow_start : expected_start + len(self.words)]
            )
            pairs, start = (
                (narrow_pairs, narrow_start)
                if len(narrow_pairs) >= len(pairs)
                else (pairs, start)
            )
        if len(pairs) < self.needed or not self.required <= {pos for pos, _ in pairs}:
            return None
        first = start + pairs[0][1]
        last = start + pairs[-1][1]
        deletions = len(self.words) - len(pairs)
        insertions = last + 1 - first - len(pairs)
        coverage = len(pairs) / len(self.words)
        return _Match(
            deletions + insertions - len(pairs), first, last, self.license, coverage
        )


class _LicenseScanner:
    """Compiled templates indexed by keyword. Word ID 0 is reserved for out-of-vocabulary words."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        word_to_id: dict[str, int] = {}
        self.by_key = defaultdict(list)
        for template in templates:
            pattern = _CompiledTemplate(template, word_to_id, min_coverage)
            for pos in pattern.keys:
                self.by_key[pattern.words[pos]].append((pattern, pos))
        self.vocabulary = pa.array(list(word_to_id), pa.large_binary())
        self.is_key = np.isin(np.arange(len(word_to_id) + 1), list(self.by_key))

    def _matches(self, word_ids: np.ndarray) -> Iterator[_Match]:
        """Yield the matches in one text, keeping only the best where they overlap."""
        text = word_ids.tolist()
        covered = np.zeros(len(word_ids), bool)
        candidates = {
            (pattern, text_pos - template_pos)
            for text_pos in np.flatnonzero(self.is_key[word_ids]).tolist()
            for pattern, template_pos in self.by_key[text[text_pos]]
        }
        for match in sorted(
            filter(None, (pattern.match(text, start) for pattern, start in candidates))
        ):
            if not covered[match.first : match.last + 1].any():
                covered[match.first : match.last + 1] = True
                yield match

    def notices(self, texts: pa.Array) -> pa.Array:
        words = Words.split(pc.ascii_lower(texts), ALPHANUMERIC)
        vocab_ids = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        word_ids = vocab_ids[words.ids]
        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(words.tally(self.is_key[word_ids])):
            word_slice, (begin, end) = (
                slice(*words.offsets[row : row + 2]),
                words.text_offsets[row:][:2],
            )
            char_offsets = begin + np.flatnonzero(words.data[begin:end] & 0xC0 != 0x80)
            for match in sorted(
                self._matches(word_ids[word_slice]), key=lambda match: match.first
            ):
                byte_span = [
                    words.starts[word_slice][match.first],
                    words.stops[word_slice][match.last],
                ]
                results[row].append(
                    (
                        match.license,
                        match.coverage,
                        *char_offsets.searchsorted(byte_span),
                    )
                )
        return pa.array(results, pa.list_(_NOTICE_ARROW_TYPE))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a ``notices`` column of ``(license, coverage, start, end)`` matches, in text order.

    Coverage is the fraction of template words that were aligned, ignoring case and punctuation. A
    passage may be offset from its template by up to two words plus a quarter of the template's
    length. Offsets are in code points and end-exclusive. Overlaps are resolved by highest score
    (aligned words minus deletions and insertions), then earliest position, then license name.

    Every row, including duplicates, is scanned independently and in full. Null and empty texts
    have no notices, and empty input gives an empty result. Any existing ``notices`` column is
    replaced.
    """
    scanner = _LicenseScanner(templates, min_coverage)
    return docs.withColumn(
        "notices", batched_arrow_udf(scanner.notices, _NOTICES_SCHEMA)("text")
    )
