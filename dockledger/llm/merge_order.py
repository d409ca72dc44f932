"""Check whether two pieces can be adjacent in the output of byte-pair encoding (BPE).

A BPE encoder repeatedly merges the highest-scoring adjacent pair. Its output is the unique
segmentation in which every pair of adjacent pieces is unchanged when re-encoded in isolation
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoding is therefore a
path through a lattice of pieces, with a compatibility check at each step.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

# Up to this many pairs, individual cache lookups are cheaper than a vectorised replay.
SMALL_PAIR_COUNT = 256


class MergeOrder:
    """The merge sequence of each piece, with its first and last part before each merge."""

    def __init__(self, piece_ids: Mapping[str, int], scores: np.ndarray):
        self._size = len(scores)
        piece_scores = scores.tolist()
        shape = (self._size, max(map(len, piece_ids)))
        self._merges = np.full(shape, -np.inf, np.float32)
        self._first, self._last = np.zeros((2, *shape), np.int64)
        self.reachable = np.zeros(self._size, bool)
        merge_scores = {}
        for piece, piece_id in piece_ids.items():
            for split in range(1, len(piece)):
                if piece[:split] in piece_ids and piece[split:] in piece_ids:
                    merge_scores[
                        piece_ids[piece[:split]] * self._size + piece_ids[piece[split:]]
                    ] = piece_scores[piece_id]
            parts = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step], self._last[piece_id, step] = (
                    piece_ids[parts[0]],
                    piece_ids[parts[-1]],
                )
                pairs = enumerate(map("".join, pairwise(parts)))
                candidates = [
                    (-piece_scores[piece_ids[pair]], pos, pair)
                    for pos, pair in pairs
                    if pair in piece_ids
                ]
                if not candidates:
                    break
                cost, pos, pair = min(candidates)
                self._merges[piece_id, step], parts[pos : pos + 2] = -cost, [pair]
            self.reachable[piece_id] = len(parts) == 1
        self._joins = pd.Index(list(merge_scores), np.int64)
        self._join_scores = np.array([*merge_scores.values(), -np.inf], np.float32)

    def allows(
        self, left: np.ndarray, right: np.ndarray, cache: dict[int, bool]
    ) -> np.ndarray:
        """Return whether both pieces of each pair form before any merge across their boundary.

        A very long word queries the same few pairs at every position, so those results are
        memoised in ``cache`` across calls.
        """
        pairs = left.astype(np.int64) * self._size + right
        if len(pairs) > SMALL_PAIR_COUNT:
            inverse, distinct_pairs = pd.factorize(pairs)
            return self._replay(distinct_pairs)[inverse]
        pair_keys = pairs.tolist()
        if uncached := [pair for pair in pair_keys if pair not in cache]:
            cache.update(zip(uncached, self._replay(np.array(uncached)).tolist()))
        return np.array([cache[pair] for pair in pair_keys], bool)

    def _replay(self, pairs: np.ndarray) -> np.ndarray:
        """Replay the merges of both pieces in descending score order, leftmost first on ties."""
        allowed = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        left_step, right_step = (
            np.array(np.divmod(pairs, self._size)) * self._merges.shape[1]
        )
        while len(pending):
            left_scores = self._merges.take(left_step)
            right_scores = self._merges.take(right_step)
            boundary_pairs = self._last.take(left_step) * self._size + self._first.take(
                right_step
            )
            boundary_scores = self._join_scores[self._joins.get_indexer(boundary_pairs)]
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            allowed[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            left_step = (left_step + (left_scores >= right_scores))[is_active]
            right_step = (right_step + (left_scores < right_scores))[is_active]
            pending = pending[is_active]
        return allowed
