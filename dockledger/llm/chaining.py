"""Text alignment by collinear chaining of shared seeds (word n-grams)."""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from dockledger.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# Chain score penalty per word skipped in either text. Each matched word scores 1.
GAP_COST = 0.25

# Identity tolerance for bounds, so that rounding never drops a passage exactly at the threshold.
_EPSILON = 1e-6


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds that define a duplicate passage.

    A passage has at least ``min_words`` words, an identity of at least ``min_identity``, and no
    gap longer than ``max_gap`` words between matching seeds of ``seed_words`` words.
    """

    min_words: int = 50
    min_identity: float = 0.8
    max_gap: int = 25
    seed_words: int = 5

    def __post_init__(self):
        if not 0 < self.seed_words <= self.min_words:
            raise ValueError("a seed needs a word, and cannot be longer than a passage")

    @property
    def min_equal(self) -> int:
        """Minimum number of words that a passage shares with its source."""
        return max(1, int(self.min_words * self.min_identity))


class HashedText(NamedTuple):
    """Word hashes and seed hashes of a text."""

    words: np.ndarray
    seeds: np.ndarray


class Match(NamedTuple):
    """A run of ``count`` consecutive seeds that match between a text and its source."""

    start: int
    source_start: int
    count: int


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class PassageBounds(NamedTuple):
    """Sorted start positions of candidate passages, each with an upper bound on its end."""

    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, starts: np.ndarray, ends: np.ndarray, min_length: int) -> Self | None:
        """Return the ranges with at least ``min_length`` words, or None if there are none."""
        valid = (ends - starts >= min_length).nonzero()[0]
        return cls(starts[valid], ends[valid]) if len(valid) else None

    def select(self, mask: np.ndarray) -> np.ndarray:
        """Return the word positions that are set in ``mask`` and fall within a range."""
        range_ends = np.zeros(len(mask), np.int64)
        range_ends[self.starts] = self.ends
        return (
            mask & (np.maximum.accumulate(range_ends) > np.arange(len(mask)))
        ).nonzero()[0]


class SourceIndex:
    """A reusable index of a source text, for aligning many other texts against it."""

    def __init__(self, text: HashedText, config: MatchConfig):
        self._words, self._matching = text.words, config
        self._seeds = _OccurrenceIndex(text.seeds)

    def passages_in(self, text: HashedText) -> Iterator[Passage]:
        """Yield each chain's passages, skipping chains contained in a better chain's passage."""
        seed_words = self._matching.seed_words
        max_ends = np.zeros(len(text.words), np.int64)
        chains = build_chains(self._seeds.matches(text.seeds), seed_words)
        for chain in _bridge_gaps(chains, self._matching):
            start = chain[0].start
            end = chain[-1].start + chain[-1].count + seed_words - 1
            if end - start < self._matching.min_words or end <= max_ends[start]:
                continue
            for passage in self._align(text.words, chain):
                covered = max_ends[passage.start : passage.end]
                np.maximum(covered, passage.end, out=covered)
                yield passage

    def bounds_in(self, text: HashedText) -> PassageBounds | None:
        """Return ranges that contain every possible passage, based on seeds and word counts."""
        config, (ranks, shared) = self._matching, self._seeds.look_up(text.seeds)
        if (
            not len(shared)
            or shared[-1] - shared[0] + config.seed_words < config.min_words
        ):
            return None
        vocab, source_ranks = self._vocabulary
        text_ranks = vocab.searchsorted(text.words)
        is_shared = vocab.take(text_ranks, mode="clip") == text.words
        if not (
            bounds := _find_dense_ranges(is_shared, shared, config.min_words, config)
        ):
            return None

        text_counts = np.bincount(
            text_ranks[bounds.select(is_shared)], minlength=len(vocab)
        )
        is_shared = text_counts[source_ranks] > 0
        if not (
            source_bounds := _find_dense_ranges(
                is_shared, self._seeds.places(ranks), config.min_equal, config
            )
        ):
            return None
        source_counts = np.bincount(
            source_ranks[source_bounds.select(is_shared)], minlength=len(vocab)
        )
        max_length = int(
            (np.minimum(text_counts, source_counts).sum() + _EPSILON)
            / max(config.min_identity, _EPSILON)
        )
        seed_ends = np.append(0, shared + config.seed_words)
        ends = seed_ends[
            seed_ends.searchsorted(bounds.starts + max_length, side="right") - 1
        ]
        return PassageBounds.of(
            bounds.starts, np.minimum(bounds.ends, ends), config.min_words
        )

    @cached_property
    def _vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        return _sort_and_rank(self._words)

    def _align(self, words: np.ndarray, chain: Sequence[Match]) -> Iterator[Passage]:
        """Align a chain's gaps, then split at the costliest until the parts qualify as passages."""
        config = self._matching
        tail = self._matching.seed_words - 1
        edits = []
        for (start, source_start, count), next_match in pairwise(chain):
            text_gap = words[start + count : next_match.start]
            source_gap = self._words[source_start + count : next_match.source_start]
            within_limit = max(len(text_gap), len(source_gap)) <= config.max_gap + tail
            edits.append(
                edit_distance(text_gap.tolist(), source_gap.tolist())
                if within_limit
                else math.inf
            )

        stack = [(0, len(chain) - 1)]
        while stack:
            first, last = stack.pop()
            (start, source_start, _), (end, source_end, count) = (
                chain[first],
                chain[last],
            )
            end = end + count + tail
            source_end = source_end + count + tail
            if end - start < config.min_words:
                continue
            passage = Passage(
                start, end, source_start, source_end, sum(edits[first:last])
            )
            if passage.identity >= config.min_identity:
                yield passage
            else:
                worst_gap = edits.index(max(edits[first:last]), first)
                stack += [(first, worst_gap), (worst_gap + 1, last)]


def find_maximal_passages(
    text: HashedText, sources: Sequence[SourceIndex]
) -> Iterator[tuple[int, list[Passage]]]:
    """Yield ``(source index, passages)`` for the sources that may give a maximal passage in a text.

    A source is skipped if each of its candidate ranges is contained in a longer passage or is
    already an exact match of an earlier source. Sources with the longest candidates go first.
    """
    candidates = [
        (i, bounds)
        for i, source in enumerate(sources)
        if (bounds := source.bounds_in(text))
    ]
    candidates.sort(
        key=lambda candidate: (candidate[1].starts - candidate[1].ends).min()
    )
    # For each word position, the maximum end of the passages that start before it.
    max_ends = np.zeros(len(text.words) + 1, np.int64)
    exact_sources = {}
    for source_idx, (starts, ends) in candidates:
        is_maximal = (max_ends[starts] < ends) & (max_ends[starts + 1] <= ends)
        spans = zip(starts[is_maximal].tolist(), ends[is_maximal].tolist())
        if all(exact_sources.get(span, source_idx) < source_idx for span in spans):
            continue
        passages = list(sources[source_idx].passages_in(text))
        for start, end, _, _, edits in passages:
            if end > max_ends[start + 1]:
                max_ends[start + 1] = end
            if (
                not edits
                and exact_sources.setdefault((start, end), source_idx) > source_idx
            ):
                exact_sources[start, end] = source_idx
        np.maximum.accumulate(max_ends, out=max_ends)
        yield source_idx, passages


def _find_dense_ranges(
    is_shared: np.ndarray, starts: np.ndarray, min_length: int, config: MatchConfig
) -> PassageBounds | None:
    """Find the longest range from each shared seed to another with enough shared words.

    Ranges never cross a gap longer than ``config.max_gap``.
    """
    ends = starts + config.seed_words
    counts = is_shared.cumsum()
    threshold = config.min_identity - _EPSILON
    start_scores = counts[starts] - is_shared[starts] - threshold * starts
    end_scores = counts[ends - 1] - threshold * ends
    last_seeds = (
        len(ends)
        - 1
        - np.maximum.accumulate(end_scores[::-1]).searchsorted(start_scores)
    )
    if len(breaks := (starts[1:] - ends[:-1] > config.max_gap).nonzero()[0]):
        stops = np.append(breaks, len(ends))[breaks.searchsorted(np.arange(len(ends)))]
        last_seeds = np.minimum(last_seeds, stops)
    return PassageBounds.of(starts, ends[last_seeds] * (last_seeds >= 0), min_length)


def _sort_and_rank(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and the first index of each input hash in that array."""
    sorted_hashes = np.sort(hashes)
    return sorted_hashes, sorted_hashes.searchsorted(hashes)


def build_chains(matches: Sequence[Match], seed_words: int) -> Iterator[list[Match]]:
    """Partition matches, which must be sorted by start, into collinear chains.

    The highest-scoring chain is yielded first. Because the gap cost is additive over the two texts,
    a match's best predecessor is a prefix maximum over the source end positions of earlier matches.
    """
    tail = seed_words - 1
    source_ends = sorted({source_start + count for _, source_start, count in matches})
    pending = sorted(
        ((m.start + m.count, i) for i, m in enumerate(matches)), reverse=True
    )
    tree = _MaxFenwickTree(len(source_ends))
    scores, predecessors = [], []
    for start, source_start, count in matches:
        gain = 0
        if source_start >= source_ends[0]:
            while pending[-1][0] <= start:
                end, i = pending.pop()
                source_end = matches[i].source_start + matches[i].count
                adjusted_score = scores[i] + GAP_COST * (end + source_end + 2 * tail)
                tree.offer(bisect_right(source_ends, source_end), (adjusted_score, i))
            adjusted_score, i = tree.best(bisect_right(source_ends, source_start))
            gain = adjusted_score - GAP_COST * (start + source_start)
        scores.append(count + tail + (gain if gain > 0 else 0))
        predecessors.append(i if gain > 0 else None)

    visited = {None}
    for i in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while i not in visited:
            visited.add(i)
            chain.append(matches[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def _bridge_gaps(
    chains: Iterable[list[Match]], config: MatchConfig
) -> Iterator[list[Match]]:
    """Yield the input chains, then their segments merged across gaps within ``config.max_gap``.

    Where edits are dense, the gap penalty outweighs the seed score even though most words match.
    """
    limit = config.max_gap + config.seed_words
    segments = []
    for chain in chains:
        yield chain
        cutoff = source_cutoff = 0
        for match in chain:
            start, source_start, count = match
            if start < cutoff and source_start < source_cutoff:
                segments[-1].append(match)
            else:
                segments.append([match])
            cutoff = start + count + limit
            source_cutoff = source_start + count + limit
    if len(segments) < 2:
        return

    segments.sort(key=lambda segment: segment[0])
    successors = _find_successors(segments, limit)
    visited = set()
    for first in successors:
        if first not in visited:
            merged, last = [], first
            while last := next(
                (i for i in successors.get(last, ()) if i not in visited), None
            ):
                visited.add(last)
                merged += segments[last]
            if merged:
                yield segments[first] + merged


def _find_successors(
    segments: Sequence[list[Match]], limit: int
) -> dict[int, list[int]]:
    """Map each segment to those less than ``limit`` words after it in both texts, nearest first."""
    starts, source_starts, _ = np.array(
        list(zip(*(segment[0] for segment in segments)))
    )
    *last_starts, counts = np.array(list(zip(*(segment[-1] for segment in segments))))
    ends, source_ends = last_starts + counts

    # Bucket segments by ``limit`` words of the text, and sort each bucket by source position.
    stride = source_ends.max() + limit
    keys = starts // limit * stride + source_starts
    order = keys.argsort()
    min_keys = ((ends // limit * stride + source_ends)[:, None] + [0, stride]).ravel()
    lows, highs = keys[order].searchsorted([min_keys, min_keys + limit])
    predecessors, successors = (
        parent_indices(highs - lows) // 2,
        order[concat_ranges(lows, highs - lows)],
    )

    text_gaps = starts[successors] - ends[predecessors]
    in_range = (text_gaps >= 0) & (text_gaps < limit)
    predecessors, successors = predecessors[in_range], successors[in_range]
    gaps = np.maximum(
        text_gaps[in_range], source_starts[successors] - source_ends[predecessors]
    )
    successors = (
        np.sort((predecessors * limit + gaps) * len(segments) + successors)
        % len(segments)
    ).tolist()
    sizes = np.bincount(predecessors)
    offsets = lengths_to_offsets(sizes).tolist()
    return {
        i: successors[offsets[i] : offsets[i + 1]] for i in sizes.nonzero()[0].tolist()
    }


def edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute the Levenshtein distance with Myers' bit-vector algorithm."""
    if len(left) < len(right):
        left, right = right, left
    match_masks, full_mask = {}, (1 << len(left)) - 1
    for i, item in enumerate(left):
        match_masks[item] = match_masks.get(item, 0) | 1 << i
    vert_pos, vert_neg = full_mask, 0
    for item in right:
        equal = match_masks.get(item, 0) | vert_neg
        diag_zero = (((equal & vert_pos) + vert_pos) ^ vert_pos) | equal
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        vert_pos = ((vert_pos & diag_zero) << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


class _MaxFenwickTree:
    """A 1-indexed Fenwick tree for prefix maximum queries."""

    _NOTHING = (-math.inf, -1)

    def __init__(self, size: int):
        self._tree = [self._NOTHING] * (size + 1)

    def offer(self, index: int, value: tuple[float, int]) -> None:
        tree = self._tree
        while index < len(tree) and tree[index] < value:
            tree[index] = value
            index += index & -index

    def best(self, index: int) -> tuple[float, int]:
        tree, maximum = self._tree, self._NOTHING
        while index:
            if tree[index] > maximum:
                maximum = tree[index]
            index -= index & -index
        return maximum


class _OccurrenceIndex:
    """A positional index of a source's hashes, sorted by preceding hash and by following hash."""

    def __init__(self, hashes: np.ndarray):
        self._hashes, self._ranks = _sort_and_rank(hashes)
        # Reserve two sentinel ranks: out-of-bounds positions and hashes missing from the source.
        self._base = len(self._hashes) + 2

    @cached_property
    def _sides(self) -> list[tuple[np.ndarray, np.ndarray]]:
        neighbour_keys = self._with_neighbours(self._ranks, beyond=self._base - 2)
        return [
            (positions := keys.argsort(), keys[positions]) for keys in neighbour_keys
        ]

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ranks of another text's hashes and its positions of the shared ones."""
        ranks = self._hashes.searchsorted(hashes)
        in_source = self._hashes.searchsorted(hashes, side="right") > ranks
        return np.where(in_source, ranks, self._base - 1), in_source.nonzero()[0]

    def places(self, ranks: np.ndarray) -> np.ndarray:
        """Return the source positions where any of the given ranks occurs."""
        return np.bincount(ranks, minlength=self._base)[self._ranks].nonzero()[0]

    def matches(self, hashes: np.ndarray) -> list[Match]:
        """Return all maximal exact matches with another text, sorted by start.

        A match starts and ends where equal hashes have different neighbours. Only those pairs are
        enumerated, so the cost scales with the number of matches rather than their length.
        """
        (ranks, shared), missing_rank = self.look_up(hashes), self._base - 1
        min_keys = ranks[shared] * self._base
        boundaries = []
        for (positions, source_keys), text_keys in zip(
            self._sides, self._with_neighbours(ranks, missing_rank)
        ):
            lows = source_keys.searchsorted(
                np.concatenate((min_keys, text_keys[shared] + 1))
            )
            highs = source_keys.searchsorted(
                np.concatenate((text_keys[shared], min_keys + self._base))
            )
            text_pos = np.concatenate((shared, shared)).repeat(highs - lows)
            source_pos = positions[concat_ranges(lows, highs - lows)]
            order = np.lexsort((text_pos, source_pos - text_pos))
            boundaries.append((text_pos[order], source_pos[order]))
        (starts, source_starts), (last_seeds, _) = boundaries
        match_rows = np.array([starts, source_starts, last_seeds - starts + 1]).T
        return list(
            map(Match._make, match_rows[starts.argsort(kind="stable")].tolist())
        )

    def _with_neighbours(
        self, ranks: np.ndarray, beyond: int
    ) -> tuple[np.ndarray, np.ndarray]:
        padded = np.concatenate(([beyond], ranks, [beyond]))
        return ranks * self._base + padded[:-2], ranks * self._base + padded[2:]
