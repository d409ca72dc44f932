"""Batched fuzzy matching of words against a lexicon by edit distance.

Each word is a bit-parallel Levenshtein automaton with one bit per letter (Wu and Manber, 1992).
All automata traverse the lexicon's trie together, and each prunes a branch as soon as it has no
active states there.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from dockledger.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from dockledger.llm.words import Words

MAX_EDITS = 2
LETTERS_PER_EDIT = 4

# Limited so that an automaton's states fit in one machine word.
MAX_TERM_LENGTH = 60

# Number of (word, node) pairs processed at once, which bounds memory use for any lexicon.
PAIRS_PER_BATCH = 8192


class FuzzyMatches(NamedTuple):
    words: np.ndarray
    terms: np.ndarray
    edits: np.ndarray


def allowed_edits(length: np.ndarray) -> np.ndarray:
    return np.minimum(length // LETTERS_PER_EDIT, MAX_EDITS)


class Lexicon:
    """An array-backed trie of distinct terms. The children of a node have consecutive ids."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term must have from 1 to {MAX_TERM_LENGTH} letters")
        prefixes = {
            "",
            *(term[:end] for term in terms for end in range(1, len(term) + 1)),
        }
        nodes = {
            prefix: n
            for n, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        parents = np.array([nodes[prefix[:-1]] for prefix in nodes if prefix], np.int64)
        self._letter = np.array(
            [ord(prefix[-1:] or "\0") for prefix in nodes], np.uint32
        )
        self._children = np.bincount(parents, minlength=len(nodes))
        self._first_child = lengths_to_offsets(self._children) + 1
        self._term = np.full(len(nodes), -1)
        self._alphabet = np.zeros(len(nodes), np.uint64)
        for term_id, term in enumerate(terms):
            self._term[nodes[term]] = term_id
            path = [nodes[term[:end]] for end in range(len(term) + 1)]
            self._alphabet[path] |= np.bitwise_or.reduce(
                _char_bitmasks(np.array([*map(ord, term)]))
            )

    def near(self, words: Words, word_indices: np.ndarray) -> FuzzyMatches:
        """Return all fuzzy matches as (position in ``word_indices``, term id, edit distance).

        A word and a term match if they are within ``allowed_edits`` for the shorter of the two.
        """
        matches = [(np.zeros(0, np.int64),) * 3]
        if not len(word_indices):
            return FuzzyMatches(*matches[0])
        starts = words.starts[word_indices]
        lengths = words.lengths[word_indices]
        edit_limits = allowed_edits(lengths).astype(np.uint8)
        char_masks = _char_bitmasks(words.letters[concat_ranges(starts, lengths)])
        word_masks = np.bitwise_or.reduceat(
            char_masks, lengths_to_offsets(lengths)[:-1]
        )

        # Bit i of states[e] is set if the word's first i letters are within e edits of the path.
        word = np.flatnonzero(lengths <= MAX_TERM_LENGTH + MAX_EDITS)
        initial_states = np.tile(
            (2 << np.arange(MAX_EDITS + 1))[:, None] - 1, len(word)
        )
        stack = _split_into_batches(word, np.zeros_like(word), initial_states, depth=0)
        while stack:
            word, node, states, depth = stack.pop()
            parent = parent_indices(self._children[node])
            word = word[parent]
            node = concat_ranges(self._first_child[node], self._children[node])
            # Prune early: each letter absent from every term in the branch costs at least one edit.
            is_candidate = (
                np.bitwise_count(word_masks[word] & ~self._alphabet[node])
                <= edit_limits[word]
            )
            word = word[is_candidate]
            node = node[is_candidate]
            parent = parent[is_candidate]

            match_mask = np.zeros_like(word)
            letter = self._letter[node]
            word_start = starts[word]
            for pos in range(max(depth - MAX_EDITS, 0), depth + MAX_EDITS + 1):
                match_mask |= (
                    words.letters.take(word_start + pos, mode="clip") == letter
                ) << (pos + 1)
            states = _advance_states(states[:, parent], match_mask) & (
                (2 << lengths[word]) - 1
            )
            is_active = states[edit_limits[word], np.arange(len(word))] != 0
            word = word[is_active]
            node = node[is_active]
            states = states[:, is_active]
            depth = depth + 1

            edits = MAX_EDITS + 1 - (states >> lengths[word]).sum(axis=0)
            pair_limits = allowed_edits(lengths[word].clip(max=depth))
            is_match = (self._term[node] >= 0) & (edits <= pair_limits)
            matches.append(
                (word[is_match], self._term[node[is_match]], edits[is_match])
            )
            stack += _split_into_batches(word, node, states, depth)
        return FuzzyMatches(*map(np.concatenate, zip(*matches)))


def _split_into_batches(
    word: np.ndarray, node: np.ndarray, states: np.ndarray, depth: int
) -> list[tuple]:
    batches = (
        slice(i, i + PAIRS_PER_BATCH) for i in range(0, len(word), PAIRS_PER_BATCH)
    )
    return [(word[batch], node[batch], states[:, batch], depth) for batch in batches]


def _char_bitmasks(code_points: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (code_points & 63).astype(np.uint64)


def _advance_states(states: np.ndarray, match_mask: np.ndarray) -> np.ndarray:
    """Advance by one trie letter. An insertion, substitution or deletion costs one edit."""
    next_states = (states << 1) & match_mask
    for edits in range(MAX_EDITS):
        next_states[edits + 1] |= (
            states[edits] | (states[edits] | next_states[edits]) << 1
        )
    return next_states
