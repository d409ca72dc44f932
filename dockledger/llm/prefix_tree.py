"""A prefix tree over ordered sets for batched set similarity search."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np

from dockledger.llm.arrays import lengths_to_offsets, parent_indices

# Probes are batched so that their token membership matrix stays within this size.
MEMBERSHIP_BYTES = 32 << 20


@dataclass
class _Node:
    edge: np.ndarray
    smallest_size: int
    longest_rest: int
    ending: list[int]
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie over sets, each given as its tokens in ascending order.

    A set may omit tokens that occur in no other set; ``sizes`` must still count them.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._tokens = np.unique(np.concatenate(sets))
        self._sizes = sizes
        paths = [np.searchsorted(self._tokens, tokens) for tokens in sets]
        sorted_ids = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )

        self._top: list[_Node] = []
        stack = [(self._top, sorted_ids, 0)]
        while stack:
            siblings, set_ids, start = stack.pop()
            first_path = paths[set_ids[0]]
            depth = _common_prefix_length(first_path, paths[set_ids[-1]])
            terminal_ids = [i for i in set_ids if len(paths[i]) == depth]
            max_length = max(len(paths[i]) for i in set_ids)
            min_size = sizes[set_ids].min()
            siblings.append(
                _Node(
                    first_path[start:depth], min_size, max_length - depth, terminal_ids
                )
            )
            for _, branch in groupby(
                set_ids[len(terminal_ids) :], key=lambda i: paths[i][depth]
            ):
                stack.append((siblings[-1].children, list(branch), depth))

    def similar(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` with Jaccard similarity of at least ``threshold_pct``."""
        batch_size = max(1, MEMBERSHIP_BYTES // len(self._tokens))
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_id, matches in self._descend(
                probes[batch], sizes[batch], threshold_pct
            ):
                yield set_id, start + matches

    def _descend(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the tree in one pass, computing each prefix's overlap once for its whole subtree."""
        vocab_size = len(self._tokens)
        tokens = np.concatenate(probes)
        ranks = np.searchsorted(self._tokens, tokens).clip(max=vocab_size - 1)
        in_vocab = self._tokens[ranks] == tokens
        ranks = ranks[in_vocab]
        probe_ids = parent_indices([len(probe) for probe in probes])[in_vocab]
        membership = np.zeros((vocab_size, len(probes)), bool)
        membership[ranks, probe_ids] = True
        token_keys = probe_ids * vocab_size + ranks
        probe_ends = lengths_to_offsets(np.bincount(probe_ids, minlength=len(probes)))[
            1:
        ]

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return 100 * overlap >= threshold_pct * (sizes[active] + size - overlap)

        stack = [
            (self._top[0], np.arange(len(probes)), np.zeros(len(probes), np.int64))
        ]
        while stack:
            node, active, overlap = stack.pop()
            if len(node.edge):
                overlap = (
                    overlap + membership[node.edge].sum(axis=0, dtype=np.int32)[active]
                )
                suffix_starts = np.searchsorted(
                    token_keys, active * vocab_size + node.edge[-1], side="right"
                )
                max_overlap = overlap + np.minimum(
                    probe_ends[active] - suffix_starts, node.longest_rest
                )
                is_candidate = meets_threshold(max_overlap, active, node.smallest_size)
                active, overlap = active[is_candidate], overlap[is_candidate]
            if not len(active):
                continue
            for set_id in node.ending:
                matches = active[meets_threshold(overlap, active, self._sizes[set_id])]
                if len(matches):
                    yield set_id, matches
            stack += [(child, active, overlap) for child in node.children]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length
