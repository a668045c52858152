"""BPE merges as a constraint on adjacent pieces, so that a BPE encoding is a lattice path.

BPE repeatedly merges the best-ranked adjacent pair, taking the leftmost on ties. A sequence of
pieces is a BPE encoding if and only if every adjacent pair is unchanged when encoded in isolation:
the first merge across any piece boundary in the full text would also happen in that pair alone.
"""

from itertools import pairwise

import numpy as np
import pandas as pd

from kerbside.llm.arrays import hash_integers, hash_slots

# Sentinel for a missing piece. Any piece may precede or follow it.
NO_PIECE = -1

_NO_MERGE_RANK = np.iinfo(np.int32).max
_MEMO_BITS = 19


class MergeRules:
    """The merge history that builds each piece from its characters.

    A history has one entry per merge, plus a terminal entry. Each entry holds the merge rank and
    the piece's first and last symbols just before that merge.
    """

    def __init__(self, ids: dict[str, int], ranks: dict[str, int], size: int) -> None:
        """``ids`` and ``ranks`` cover the non-special pieces of a vocabulary with ``size`` ids."""
        id_to_text = {piece_id: text for text, piece_id in ids.items()}
        steps = []
        self._history = np.zeros(size + 1, np.int64)
        self._is_formed = np.ones(size + 1, bool)
        for piece_id in range(size + 1):
            self._history[piece_id], symbols = len(steps), list(
                id_to_text.get(piece_id, [""])
            )
            while True:
                candidate_ranks = [
                    ranks.get(a + b, _NO_MERGE_RANK) for a, b in pairwise(symbols)
                ]
                rank = min(candidate_ranks, default=_NO_MERGE_RANK)
                steps.append(
                    (rank, ids.get(symbols[0], size), ids.get(symbols[-1], size))
                )
                if rank == _NO_MERGE_RANK:
                    break
                pos = candidate_ranks.index(rank)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._is_formed[piece_id] = len(symbols) == 1
        self._ranks, self._firsts, self._lasts = np.ascontiguousarray(
            np.transpose(steps)
        )

        splits = ((text[:i], text[i:]) for text in ids for i in range(1, len(text)))
        pairs = {
            ids[a] << 32 | ids[b]: ranks[a + b]
            for a, b in splits
            if a in ids and b in ids
        }
        self._pairs = pd.Index(list(pairs))
        self._pair_ranks = np.array([*pairs.values(), _NO_MERGE_RANK])
        self._memo = np.full(1 << _MEMO_BITS, -1)

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces encodes to itself. Recent results are cached."""
        keys = (left_ids + 1).astype(np.int64) << 32 | (right_ids + 1)
        slots = hash_slots(hash_integers(keys), _MEMO_BITS)
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            entries[misses] = keys[misses] << 1 | self._replay(
                left_ids[misses], right_ids[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay both merge histories, rejecting pairs where a cross-boundary merge comes first."""
        is_valid = self._is_formed[right_ids]
        active = np.arange(len(right_ids))
        left = self._history[left_ids]
        right = self._history[right_ids]
        while len(active):
            boundary_pair = self._pairs.get_indexer(
                self._lasts[left] << 32 | self._firsts[right]
            )
            boundary_rank = self._pair_ranks[boundary_pair]
            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_valid[active[crosses_boundary]] = False
            still_active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            active = active[still_active]
            left = left[still_active]
            right = right[still_active]
        return is_valid
