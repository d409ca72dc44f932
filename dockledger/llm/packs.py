"""Shuffle one entry per word of a corpus without per-row overhead.

A Spark row of two numbers is mostly overhead, so all entries from one text chunk for one shard are
serialised into a single binary value (a *pack*). Spark then groups these packs by shard.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dockledger.llm.arrays import mix, parent_indices, concat_ranges, find_runs
from dockledger.llm.documents import iter_text_chunks

PACK_SCHEMA = "shard int, kind string, entries binary"
ENTRIES_PER_SHARD = 1_500_000

# Extracts keys from texts. For each key type, gives the flattened keys and the key count per text.
KeyExtractor = Callable[[list[str]], Iterable[tuple[np.ndarray, np.ndarray]]]


def shard_count(entries: float) -> int:
    return max(1, math.ceil(entries / ENTRIES_PER_SHARD))


def pack_entries(
    kind: str,
    shards: np.ndarray,
    columns: Sequence[np.ndarray],
    encode: Callable[[np.ndarray], bytes] = np.ndarray.tobytes,
) -> pa.RecordBatch:
    """Serialise entries with these 64-bit integer columns into one ``PACK_SCHEMA`` row per shard."""
    # Downcast because NumPy uses radix sort for narrow integer types.
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    entries = np.stack([column[order] for column in columns])
    shards = shards[order]
    starts, counts = find_runs(shards)
    packs = [
        encode(entries[:, start : start + count])
        for start, count in zip(starts, counts)
    ]
    return pa.record_batch(
        {
            "shard": pa.array(shards[starts], pa.int32()),
            "kind": pa.array([kind] * len(packs), pa.string()),
            "entries": pa.array(packs, pa.binary()),
        }
    )


def unpack_entries(
    packs: pa.Table,
    kind: str,
    num_columns: int,
    decode: Callable[[pa.Buffer], np.ndarray] = partial(np.frombuffer, dtype=np.int64),
) -> np.ndarray:
    """Deserialise all entries of one kind into an array of shape ``(num_columns, n)``."""
    values = packs["entries"].filter(pc.equal(packs["kind"], kind))
    parts = [decode(value.as_buffer()).reshape(num_columns, -1) for value in values]
    return np.concatenate([np.empty((num_columns, 0), np.int64), *parts], axis=1)


def find_shared_keys(
    texts: DataFrame, extract_keys: KeyExtractor, estimated_key_count: float
) -> DataFrame:
    """Return the distinct (``key``, ``doc_id``) pairs whose key occurs in more than one document.

    Most keys occur in only one, so the result is small enough for ordinary joins. ``doc_id`` must be
    unique, and ``estimated_key_count`` is the approximate number of keys across all texts.
    """
    shards = shard_count(estimated_key_count)

    def pack_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, chunk_texts in iter_text_chunks(batches):
            doc_ids = chunk["doc_id"].to_numpy()
            for keys, counts in extract_keys(chunk_texts):
                yield _pack_postings(
                    keys,
                    doc_ids[parent_indices(counts)],
                    shards,
                    spare=mix(doc_ids[:1])[0] % shards,
                )

    def filter_shared_keys(packs: pa.Table) -> pa.Table:
        keys, doc_ids = unpack_entries(packs, "posting", 2)
        is_shared = _is_duplicate(keys)
        return pa.table({"key": keys[is_shared], "doc_id": doc_ids[is_shared]})

    # Overflow shards depend on chunk boundaries, so sort to keep chunks deterministic on task retry.
    packs = texts.sortWithinPartitions("doc_id").mapInArrow(pack_by_shard, PACK_SCHEMA)
    return packs.groupBy("shard").applyInArrow(
        filter_shared_keys, "key bigint, doc_id bigint"
    )


def _pack_postings(
    keys: np.ndarray, doc_ids: np.ndarray, shards: int, spare: int
) -> pa.RecordBatch:
    """Pack a chunk's distinct postings, sending at most three per key to the key's hash shard.

    If a key has more, two go there and the rest go to the chunk's overflow shard, ``spare``. Both
    shards still detect the key as shared, and a hot key found in every document skews neither.
    """
    target_shards = mix(keys) % shards
    keep_mask = np.ones(len(keys), bool)
    dup_indices = np.flatnonzero(_is_duplicate(keys))
    dup_indices = dup_indices[np.argsort(keys[dup_indices], kind="stable")]
    keep_mask[dup_indices] = False
    dup_indices = dup_indices[find_runs(keys[dup_indices], doc_ids[dup_indices])[0]]
    keep_mask[dup_indices] = True

    _, doc_counts = find_runs(keys[dup_indices])
    target_shards[
        dup_indices[
            (concat_ranges(0, doc_counts) >= 2) & np.repeat(doc_counts > 3, doc_counts)
        ]
    ] = spare
    return pack_entries(
        "posting", target_shards[keep_mask], [keys[keep_mask], doc_ids[keep_mask]]
    )


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    return pd.Series(keys).duplicated(keep=False).to_numpy()
