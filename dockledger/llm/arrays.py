"""NumPy helpers for hashing and for ragged arrays (variable-length lists in one flat array)."""

import numpy as np
import pyarrow as pa

# Odd hash multiplier with well-distributed bits: 2**64 divided by the golden ratio, as an int64.
MULTIPLIER = 0x9E3779B97F4A7C15 - 2**64


def mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    bits = values.astype(np.uint64)
    bits ^= bits >> 30
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    bits ^= bits >> 31
    return bits.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def split(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    return np.split(values, np.cumsum(lengths))[:-1]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def flatten_list_array(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of an Arrow list column with no nulls."""
    lists = lists.combine_chunks()
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().to_numpy(),
    )


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def from_code_points(code_points: np.ndarray) -> str:
    return code_points.astype(np.uint32, copy=False).tobytes().decode("utf-32-le")
