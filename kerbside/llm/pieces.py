"""A SentencePiece vocabulary and the segmentation lattice built from it."""

import os
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from kerbside.llm.arrays import (
    flatten_bytes,
    group_offsets,
    list_array,
    offsets_to_group_ids,
)
from kerbside.llm.merges import NO_PIECE, MergeRules

_DEFAULT_MODEL = "piece_bpe_32k.model"
# Penalty for a fallback byte relative to the rarest piece, in natural-log units.
_FALLBACK_PENALTY = 10.0
# Path scores are quantised to multiples of this, so sums are exact regardless of summation order.
_SCORE_UNIT = 2.0**-16


class Vocabulary:
    """Subword pieces as bytes, with their log probabilities and a trie.

    Attributes:
        spellings: The bytes for each id, with a plain space as the word marker.
        log_probabilities: Natural-log probabilities, indexed by id.
        path_scores: The scores an encoding maximises: log probabilities for a unigram model, or a
            fallback byte penalty for a BPE model, where the merge rules determine the path.
        usable: The ids that can occur in a lattice.
        longest: The maximum piece length in bytes.
        joins: For each byte pair, whether the two bytes occur consecutively in any piece.
    """

    def __init__(
        self,
        piece_bytes: Sequence[bytes],
        log_probabilities: np.ndarray,
        ids: dict[bytes, int],
        rules: MergeRules | None = None,
    ) -> None:
        """``ids`` maps every piece to its id, and must include every single byte."""
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.log_probabilities = log_probabilities
        self._rules = rules
        is_fallback = log_probabilities == log_probabilities.min()
        quantised_scores = np.round(log_probabilities / _SCORE_UNIT)
        self.path_scores = -1.0 * is_fallback if rules else quantised_scores
        self.usable = np.unique(list(ids.values()))
        self.longest = max(map(len, ids))
        prefixes = sorted(
            {piece[:stop] for piece in ids for stop in range(len(piece) + 1)}
        )
        self.joins = np.zeros((256, 256), bool)
        for first, second in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            self.joins[first, second] = True
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._branches = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_at = np.array(
            [ids.get(prefix, -1) for prefix in prefixes], np.int32
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a SentencePiece model file, by default from the ``TOKENIZER_DIR`` directory.

        Unigram scores are log probabilities and are used as is. BPE scores are merge ranks, which
        are converted to probabilities with Zipf's law. An out-of-vocabulary byte falls back to its
        byte piece, or to the unknown piece if there is none. The file's normalisation rules are
        not applied.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        text_to_id = {model.id_to_piece(i).replace("▁", " "): i for i in normal_ids}
        scores = np.array(model.get_score(normal_ids))
        rules = None
        if (scores == scores.round()).all():
            ranks = np.sort(-scores).searchsorted(-scores) + 1
            rules = MergeRules(
                text_to_id,
                dict(zip(text_to_id, ranks.tolist(), strict=True)),
                len(model),
            )
            scores = -np.log(ranks) - np.log(np.sum(1 / ranks))
        log_probabilities = np.full(len(model), scores.min() - _FALLBACK_PENALTY)
        log_probabilities[normal_ids] = scores

        fallback_ids = {
            bytes([byte]): model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        }
        piece_ids = {text.encode(): i for text, i in text_to_id.items()}
        id_to_bytes = {
            i: piece for piece, i in [*fallback_ids.items(), *piece_ids.items()]
        }
        id_to_bytes[model.unk_id()] = "�".encode()
        piece_bytes = [id_to_bytes.get(i, b"") for i in range(len(model))]
        return cls(piece_bytes, log_probabilities, fallback_ids | piece_ids, rules)

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece can directly follow its ``left`` in an encoding."""
        return (
            self._rules.stay_apart(left, right)
            if self._rules
            else np.ones(len(right), bool)
        )

    def occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, stop and id of every piece that occurs within one of the strings."""
        string_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        for length in range(1, self.longest + 1):
            stops = starts + length
            nodes = self._branches.get_indexer(nodes << 8 | data[stops - 1]) + 1
            pieces = self._piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append((starts[terminal], stops[terminal], pieces[terminal]))
            active = np.flatnonzero((nodes > 0) & (stops < string_ends[starts]))
            if not len(active):
                break
            starts, nodes = starts[active], nodes[active]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


class Lattice:
    """All segmentations of a batch of strings, with byte positions as nodes and pieces as edges.

    A position that no piece spans lies on every path. These ``cuts`` split the strings into
    independent chunks, and each dynamic programming step advances all chunks by one byte.

    Attributes:
        starts, stops, pieces: The edges, as byte offsets in the concatenated strings and piece ids.
        cuts: The chunk offsets.
    """

    def __init__(self, vocabulary: Vocabulary, strings: pa.Array) -> None:
        self._vocabulary, (data, self._offsets) = vocabulary, flatten_bytes(strings)
        starts, stops, pieces = vocabulary.occurrences(data, self._offsets)
        max_stops = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_stops, starts + 1, stops)
        self.cuts = np.flatnonzero(
            np.maximum.accumulate(max_stops) == np.arange(len(max_stops))
        )

        chunk_ids = offsets_to_group_ids(self.cuts)[starts]
        depths = starts - self.cuts[chunk_ids]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        self.starts = starts[order]
        self.stops = stops[order]
        self.pieces = pieces[order]
        self._steps = group_offsets(depths[order])
        # Each cut has two nodes: the last of one chunk and the first of the next.
        chunk_ids = chunk_ids[order]
        self._sources, self._targets = self.starts + chunk_ids, self.stops + chunk_ids
        self._first = self.cuts[:-1] + np.arange(len(self.cuts) - 1)
        self._last = self.cuts[1:] + np.arange(len(self.cuts) - 1)

    def _initial_scores(self) -> np.ndarray:
        scores = np.full(self.cuts[-1] + len(self.cuts), -np.inf)
        scores[self._first] = 0
        return scores

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        """Compute the log probability of reaching each node with the forward algorithm."""
        scores = self._initial_scores()
        for start, stop in pairwise(self._steps):
            incoming = (
                scores[self._sources[start:stop]] + weights[self.pieces[start:stop]]
            )
            targets = self._targets[start:stop]
            scores[targets] = np.logaddexp(scores[targets], incoming)
        return scores

    def _strings_of_stretches(self) -> np.ndarray:
        return offsets_to_group_ids(self.cuts.searchsorted(self._offsets))

    def log_marginals(self, weights: np.ndarray) -> np.ndarray:
        """Return each string's log probability, marginalised over all of its segmentations."""
        chunk_scores = self._forward(weights)[self._last]
        return np.bincount(
            self._strings_of_stretches(), chunk_scores, len(self._offsets) - 1
        )

    def expected_counts(
        self, weights: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting each string by its frequency."""
        scores = self._forward(weights)
        edge_counts = np.exp(
            scores[self._sources] + weights[self.pieces] - scores[self._targets]
        )
        node_counts = np.zeros(len(scores))
        node_counts[self._last] = frequencies[self._strings_of_stretches()]
        for stop, start in pairwise(self._steps[::-1]):
            edge_counts[start:stop] *= node_counts[self._targets[start:stop]]
            np.add.at(node_counts, self._sources[start:stop], edge_counts[start:stop])
        return np.bincount(self.pieces, edge_counts, len(weights))

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the best score and backpointer edge for each node. Ties go to the longer piece.

        One backpointer per node is enough even with merge rules, since any prefix of an encoding
        is itself the encoding of the text it covers.
        """
        scores = self._initial_scores()
        backpointers = np.full(len(scores), -1)
        pieces = np.append(self.pieces, NO_PIECE)
        for start, stop in pairwise(self._steps):
            sources = self._sources[start:stop]
            targets = self._targets[start:stop]
            incoming = (
                scores[sources] + self._vocabulary.path_scores[pieces[start:stop]]
            )
            better = np.flatnonzero(incoming > scores[targets])
            prev_pieces = pieces[backpointers[sources[better]]]
            better = better[
                self._vocabulary.may_follow(prev_pieces, pieces[start + better])
            ]
            scores[targets[better]], backpointers[targets[better]] = (
                incoming[better],
                start + better,
            )
        return scores, backpointers

    def best_scores(self) -> np.ndarray:
        """Return the score of the best path through each chunk."""
        return self._viterbi()[0][self._last]

    def best_paths(self) -> pa.Array:
        """Return the piece ids of each string's encoding."""
        _, backpointers = self._viterbi()
        piece_by_start = np.full(self.cuts[-1], -1, np.int32)
        edges = backpointers[self._last]
        while len(edges):
            piece_by_start[self.starts[edges]] = self.pieces[edges]
            edges = backpointers[self._sources[edges]]
            edges = edges[edges >= 0]
        starts = np.flatnonzero(piece_by_start >= 0)
        return list_array(piece_by_start[starts], starts.searchsorted(self._offsets))
