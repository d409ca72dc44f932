"""Vectorised word tokenisation into offset and hash arrays, a few megabytes of text at a time."""

import unicodedata
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

from dockledger.llm.arrays import (
    MULTIPLIER,
    to_code_points,
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    from_code_points,
)

# Maps a character to its normalised code for comparison, or to 0 if it is a word separator.
Alphabet = Callable[[str], int]

_NUL_CODE = 0x110000


def between_spaces(char: str) -> int:
    """Treat everything except ASCII whitespace as a word character, lowercasing only A to Z."""
    if char in " \t\n\v\f\r":
        return 0
    return ord(char.lower() if char.isascii() else char) or _NUL_CODE


def letters(char: str) -> int:
    """Treat Unicode letters and combining marks as word characters, lowercasing them."""
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0


def letters_and_digits(char: str) -> int:
    return ord(char) if char.isdecimal() else letters(char)


class Words:
    """The tokenised words of a batch of texts, in order.

    ``codes`` holds the code points of the texts with a newline around each, and ``origins`` holds
    their start offsets. ``letters`` is ``codes`` mapped through the alphabet. Word ``i`` is
    ``letters[starts[i]:ends[i]]``, and text ``t`` spans words ``firsts[t]:firsts[t + 1]``. A
    character in ``joiners`` counts as a letter when it appears between two letters.
    """

    def __init__(self, texts: Sequence[str], alphabet: Alphabet, joiners: str = ""):
        self.codes = to_code_points("\n".join(["", *texts, ""]))
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1

        lookup = np.zeros(self.codes.max(initial=0) + 1, np.uint32)
        lookup[self.codes] = 1
        unique_codes = np.flatnonzero(lookup)
        lookup[unique_codes] = [alphabet(chr(code)) for code in unique_codes]
        self.letters = lookup.take(self.codes)
        if joiners:
            positions = self.places_of(joiners)
            positions = positions[
                (self.letters[positions - 1] != 0) & (self.letters[positions + 1] != 0)
            ]
            self.letters[positions] = self.codes[positions]

        in_word = self.letters != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.firsts)
        self.hashes = self._hash_words()

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def places_of(self, chars: str) -> np.ndarray:
        """Return the positions in ``codes`` where any of ``chars`` occurs."""
        is_target = np.zeros(max(self.codes.max(initial=0), *map(ord, chars)) + 1, bool)
        is_target[to_code_points(chars)] = True
        return np.flatnonzero(is_target.take(self.codes))

    def distinct(self, groups: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of one occurrence per distinct word and group, and the inverse mapping."""
        word_ids, unique_hashes = pd.factorize(self.hashes + groups)
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[word_ids] = np.arange(len(self))
        return unique_indices, word_ids

    def spelled(self, indices: np.ndarray) -> list[str]:
        char_positions = concat_ranges(self.starts[indices], self.lengths[indices] + 1)
        return from_code_points(self.letters[char_positions]).split("\0")[:-1]

    def windows(
        self, size: int, or_whole: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a rolling hash of every n-gram of ``size`` words, and the n-gram count per text.

        With ``or_whole``, a text with at least one but fewer than ``size`` words yields one n-gram.
        """
        sizes = (
            np.clip(self.counts, 1, size)
            if or_whole
            else np.full(len(self.counts), size)
        )
        counts = np.maximum(self.counts - sizes + 1, 0)
        starts = concat_ranges(self.firsts[:-1], counts)
        prefix_sums = lengths_to_offsets(self.hashes * _powers(MULTIPLIER, len(self)))
        window_sums = (
            prefix_sums[starts + np.repeat(sizes, counts)] - prefix_sums[starts]
        )
        return (
            mix(window_sums * _powers(pow(MULTIPLIER, -1, 2**64), len(self))[starts]),
            counts,
        )

    def _hash_words(self) -> np.ndarray:
        """Compute multilinear word hashes, weighting each letter by a random per-position factor."""
        if not len(self):
            return np.zeros(0, np.int64)
        strides = np.diff(self.starts, append=len(self.letters))
        factors = mix(np.arange(1, strides.max() + 1) * MULTIPLIER) | 1
        terms = factors.take(concat_ranges(0, strides))
        terms *= self.letters[self.starts[0] :]
        return mix(np.add.reduceat(terms, self.starts - self.starts[0]))


def hash_whitespace_tokens(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each word, as defined by ``between_spaces``, and the word count per text.

    This reads eight bytes at a time and keeps no positions, so it is much faster than ``Words``.
    Its hashes are not comparable with those of ``Words``.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b" ".join([b"", *encoded, b" " * 8]).lower(), np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[0::2] + 1
    lengths = boundaries[1::2] - boundaries[0::2]
    blocks = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return (
            mix(blocks[positions] << 8 * np.maximum(8 - remaining, 0))
            + remaining * MULTIPLIER
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_indices = long_words.repeat(extra_blocks)
    offsets = 8 * concat_ranges(1, extra_blocks)
    np.add.at(
        hashes,
        word_indices,
        mix(
            hash_blocks(starts[word_indices] + offsets, lengths[word_indices] - offsets)
        ),
    )
    text_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    return mix(hashes), np.diff(starts.searchsorted(text_offsets))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base % 2**64, np.uint64)).view(np.int64)
