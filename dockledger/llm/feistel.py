"""A keyed permutation of an integer range of any size, computed without a lookup table."""

import numpy as np

from dockledger.llm.arrays import MULTIPLIER, mix

ROUNDS = 6


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Return each index's position in the permutation of ``range(size)`` defined by a 64-bit key.

    A balanced Feistel network permutes a domain up to four times as large. Out-of-range outputs
    are fed back through the network until they fall below ``size``, known as cycle-walking
    (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    round_keys = mix(mix(np.full(ROUNDS, key)) + np.arange(1, ROUNDS + 1) * MULTIPLIER)

    positions = indices.astype(np.int64)
    pending = np.arange(len(indices))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix(right + round_key) & mask)
        positions[pending] = left << half_bits | right
        pending = pending[positions[pending] >= size]
    return positions
