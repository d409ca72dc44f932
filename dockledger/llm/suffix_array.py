"""Suffix array search for all occurrences of many short patterns in one text."""

import numpy as np

from dockledger.llm.arrays import parent_indices, concat_ranges

_MAX_CODE_POINT = chr(0x10FFFF)


def build_suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least the first ``depth`` code points.

    Uses prefix doubling. Ranks are recomputed only when two no longer fit in one integer.
    """
    present = np.zeros(codes.max() + 1, np.int64)
    present[codes] = 1
    # The end of the text sorts like NUL, matching NumPy's fixed-width strings.
    present[0] = 0
    keys, prefix_length = np.cumsum(present)[codes], 1
    while prefix_length < depth:
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1] + (keys.min() > 0)
        next_keys = keys[prefix_length:]
        keys = keys << int(keys.max()).bit_length()
        keys[: len(next_keys)] |= next_keys
        prefix_length *= 2
    return np.argsort(keys)


def find_occurrences(
    codes: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and pattern index of each occurrence. Patterns must not contain NUL.

    The suffixes that start with a pattern form a contiguous range of the suffix array, which is
    located with two binary searches.
    """
    depth = patterns.itemsize // codes.itemsize
    suffix_array = build_suffix_array(codes, depth)
    padded = np.pad(codes, (0, depth))
    suffixes = np.ndarray(len(codes), patterns.dtype, padded, strides=padded.strides)
    range_starts = np.searchsorted(suffixes, patterns, sorter=suffix_array)
    matched = np.flatnonzero(
        np.strings.startswith(
            suffixes[suffix_array.take(range_starts, mode="clip")], patterns
        )
    )
    if not len(matched):
        return matched, matched
    upper_bounds = np.strings.ljust(patterns[matched], depth, _MAX_CODE_POINT)
    counts = (
        np.searchsorted(suffixes, upper_bounds, side="right", sorter=suffix_array)
        - range_starts[matched]
    )
    return (
        suffix_array[concat_ranges(range_starts[matched], counts)],
        matched[parent_indices(counts)],
    )
