"""Compressed packs for entries that are mostly small integers, such as counts and common word ids.

Each value is split into three bytes, and each byte plane is compressed separately. Values that do
not fit are replaced by a sentinel and stored in full afterwards, so the encoding is lossless.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from dockledger.llm.packs import pack_entries, unpack_entries

_LARGE_VALUE_THRESHOLD = 0xFF0000
_PLAIN, _COMPRESSED = b"\0", b"\1"
# Below this many values, compression is not worth its fixed overhead.
_MIN_COMPRESS_SIZE = 1_024


def pack_compressed(
    kind: str, shards: np.ndarray | int, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Like ``pack_entries``, with compression. ``shards`` may be a scalar shared by all entries."""
    return pack_entries(
        kind, np.broadcast_to(shards, len(columns[0])), columns, _encode
    )


def unpack_compressed(packs: pa.Table, kind: str, width: int) -> np.ndarray:
    """Like ``unpack_entries``, for entries written by ``pack_compressed``."""
    return unpack_entries(packs, kind, width, _decode)


def _encode(entries: np.ndarray) -> bytes:
    values = entries.ravel()
    if len(values) < _MIN_COMPRESS_SIZE:
        return _PLAIN + values.tobytes()
    clipped = np.minimum(values.view(np.uint64), _LARGE_VALUE_THRESHOLD).astype(
        np.uint32
    )
    streams = [
        *((clipped >> shift).astype(np.uint8) for shift in (0, 8, 16)),
        values[clipped == _LARGE_VALUE_THRESHOLD],
    ]
    payloads = [
        pa.compress(stream.tobytes(), "zstd", asbytes=True) for stream in streams
    ]
    sizes = np.array(
        [(stream.nbytes, len(payload)) for stream, payload in zip(streams, payloads)],
        np.int64,
    )
    return b"".join([_COMPRESSED, sizes.tobytes(), *payloads])


def _decode(pack: pa.Buffer) -> np.ndarray:
    reader = pa.BufferReader(pack)
    if reader.read(1) == _PLAIN:
        return np.frombuffer(reader.read_buffer(), np.int64)
    low, middle, high, large_values = (
        np.frombuffer(
            pa.decompress(reader.read(compressed_size), raw_size, "zstd", asbytes=True),
            np.uint8,
        )
        for raw_size, compressed_size in np.frombuffer(reader.read(4 * 2 * 8), np.int64)
        .reshape(4, 2)
        .tolist()
    )
    values = (
        high.astype(np.uint32) << 16 | middle.astype(np.uint32) << 8 | low
    ).astype(np.int64)
    values[values == _LARGE_VALUE_THRESHOLD] = large_values.view(np.int64)
    return values
