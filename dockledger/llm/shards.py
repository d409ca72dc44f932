"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are tokenised, ordered by a keyed hash and packed into fixed-length sequences. A keyed
permutation assigns each sequence a slot, and each shard file stores a contiguous slot range as raw
little-endian integers. A trainer reads the files sequentially and can seek to resume at any slot.
The output depends on the documents and the key, not on how the input is partitioned.
"""

import base64
import json
import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockledger.errors import StoreError
from dockledger.execution import empty_dataframe, scratch_tables, written
from dockledger.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from dockledger.llm.documents import map_texts
from dockledger.llm.feistel import permute
from dockledger.sources.files import (
    FileSystem,
    write_file_atomically,
    resolve_arrow_filesystem,
)

# Pre-tokenisation regex for GPT-2-style byte-level BPE. Consuming whitespace in blocks of 256
# does not affect the matches; it prevents a stack overflow on very long whitespace runs.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
)

MANIFEST = "manifest.json"
INDEX_SCHEMA = "slot bigint, sequence bigint, file string, byte_offset bigint, n_tokens bigint, crc32 bigint"

# Documents are hashed into this many sorted runs. Only the run lengths are needed to convert
# offsets within a run to global offsets.
NUM_RUNS = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """Byte-level BPE ranks. The id after the highest rank is the end-of-text and padding token."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @property
    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "shards",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


@dataclass(frozen=True)
class ShardManifest:
    """Metadata needed to read a set of shards, stored in their manifest file."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def slots(self, shard: int) -> range:
        first_slot = shard * self.shard_sequences
        return range(first_slot, min(first_slot + self.shard_sequences, self.sequences))

    def file(self, shard: int) -> str:
        return f"shard-{shard:08d}.bin"


def write_shards(
    documents: DataFrame,
    vocabulary: Vocabulary,
    location: str,
    key: int = 0,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    passes: int = 3,
) -> DataFrame:
    """Write the shards and then their manifest to a new location; return one row per sequence.

    Each row has the ``slot``, the ``sequence`` number before permutation, its ``file`` and
    ``byte_offset``, ``n_tokens`` excluding padding, and the ``crc32`` of its bytes. Shards are
    written in ``passes`` to limit how many tokens are shuffled at once. An interrupted write can be
    retried at the same location.

    Every row is included regardless of its id; null and empty texts contribute no tokens. If there
    is no text, only the manifest is written.
    """
    if min(sequence_length, shard_sequences, passes) < 1:
        raise ValueError("sequence_length, shard_sequences and passes must be positive")
    spark = documents.sparkSession
    fs = FileSystem(spark, location)
    if fs.exists(f"{location}/{MANIFEST}"):
        raise StoreError(f"{location} already holds a finished set of shards")
    fs.make_folder(location)

    with scratch_tables(spark) as materialize:
        tokenised = materialize(
            _assign_runs(_tokenise_documents(documents, vocabulary), key),
            compression="zstd",
        )
        runs, sizes = tokenised.groupBy("run").sum("size").toArrow().columns
        run_sizes = np.zeros(NUM_RUNS, np.int64)
        run_sizes[runs.to_numpy()] = sizes.to_numpy()
        layout = ShardManifest(
            int(run_sizes.sum()),
            sequence_length,
            shard_sequences,
            vocabulary.dtype.str,
            vocabulary.end_of_text,
            key,
        )

        index_dfs = [empty_dataframe(spark, INDEX_SCHEMA)]
        shards_per_pass = max(1, math.ceil(layout.shards / passes))
        for first_shard in range(0, layout.shards, shards_per_pass):
            shards = range(
                first_shard, min(first_shard + shards_per_pass, layout.shards)
            )
            chunks = tokenised.mapInArrow(
                partial(
                    _split_at_sequence_boundaries,
                    layout,
                    lengths_to_offsets(run_sizes),
                    shards,
                ),
                "shard int, slot bigint, sequence bigint, place bigint, tokens binary",
            )
            write_partition = partial(_write_shard, layout, fs.qualified(location))
            partitioned = chunks.repartitionById(len(shards), "shard")
            index_dfs.append(
                written(partitioned.mapInArrow(write_partition, INDEX_SCHEMA))
            )
    fs.replace_text(f"{location}/{MANIFEST}", json.dumps(asdict(layout)))
    return reduce(DataFrame.union, index_dfs)


def read_sequences(location: str, start: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order from slot ``start``. No Spark session is required."""
    fs, directory = resolve_arrow_filesystem(location)
    with fs.open_input_stream(f"{directory}/{MANIFEST}") as manifest_file:
        layout = ShardManifest(**json.loads(manifest_file.read()))
    for shard in range(start // layout.shard_sequences, layout.shards):
        slots = layout.slots(shard)
        with fs.open_input_file(f"{directory}/{layout.file(shard)}") as shard_file:
            for slot in range(max(start, slots.start), slots.stop):
                content = shard_file.read_at(
                    layout.stride, (slot - slots.start) * layout.stride
                )
                yield np.frombuffer(content, layout.dtype)


def _tokenise_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_encoding = documents.sparkSession.sparkContext.broadcast(
        vocabulary.encoding()
    )
    dtype = vocabulary.dtype
    eot_bytes = np.array([vocabulary.end_of_text], dtype).tobytes()

    def tokenise(texts: list[str]) -> tuple[list[int], list[bytes]]:
        encode = partial(
            broadcast_encoding.value.encode_to_numpy, disallowed_special=()
        )
        tokens = [
            encode(text).astype(dtype).tobytes() + eot_bytes if text else b""
            for text in texts
        ]
        return [len(token_bytes) // dtype.itemsize for token_bytes in tokens], tokens

    return map_texts(documents, tokenise, "size bigint, tokens binary").filter(
        F.col("size") > 0
    )


def _assign_runs(tokenised: DataFrame, key: int) -> DataFrame:
    """Hash each document to a ``run`` and compute its starting token ``offset`` within that run."""
    hashed = tokenised.withColumn(
        "lot", F.xxhash64(F.lit(key).cast("bigint"), "doc_id", "tokens")
    )
    window = Window.partitionBy("run").orderBy("lot", "doc_id")
    end = F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0))
    bucketed = hashed.withColumn("run", F.pmod("lot", F.lit(NUM_RUNS)))
    return bucketed.select(
        "run", (end - F.col("size")).alias("offset"), "size", "tokens"
    )


def _split_at_sequence_boundaries(
    layout: ShardManifest,
    run_starts: np.ndarray,
    shards: range,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and yield the chunks that belong to ``shards``."""
    seq_len = layout.sequence_length
    itemsize = np.dtype(layout.dtype).itemsize
    for batch in batches:
        starts = run_starts[batch["run"].to_numpy()] + batch["offset"].to_numpy()
        ends = starts + batch["size"].to_numpy()
        counts = (ends - 1) // seq_len - starts // seq_len + 1
        sequence_ids = concat_ranges(starts // seq_len, counts)
        doc_indices = parent_indices(counts)
        starts = np.maximum(starts[doc_indices], sequence_ids * seq_len)
        ends = np.minimum(ends[doc_indices], (sequence_ids + 1) * seq_len)
        slots = permute(sequence_ids, layout.sequences, layout.key)

        # Chunks are contiguous in the documents' data buffer, so reuse it with new offsets.
        doc_tokens = batch["tokens"].cast(pa.large_binary())
        _, offsets, data = doc_tokens.buffers()
        chunk_offsets = np.frombuffer(offsets, np.int64)[
            doc_tokens.offset
        ] + itemsize * lengths_to_offsets(ends - starts)
        tokens = pa.Array.from_buffers(
            doc_tokens.type, len(slots), [None, pa.py_buffer(chunk_offsets), data]
        )
        shard_ids = (slots // layout.shard_sequences).astype(np.int32)
        chunks = pa.record_batch(
            [
                shard_ids,
                slots,
                sequence_ids,
                starts % seq_len,
                tokens.cast(pa.binary()),
            ],
            names=["shard", "slot", "sequence", "place", "tokens"],
        )
        yield chunks.filter((shard_ids >= shards.start) & (shard_ids < shards.stop))


def _write_shard(
    layout: ShardManifest, location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assemble this partition's chunks into one shard, write it and yield its index rows."""
    chunks = pa.Table.from_batches(batches)
    shard = chunks["shard"][0].as_py()
    slots = layout.slots(shard)
    content = np.full(
        (len(slots), layout.sequence_length), layout.end_of_text, layout.dtype
    )
    sequence_ids, token_counts = np.zeros((2, len(slots)), np.int64)

    rows = chunks["slot"].to_numpy() - slots.start
    sequence_ids[rows] = chunks["sequence"].to_numpy()
    for row, offset, chunk in zip(
        rows.tolist(), chunks["place"].to_pylist(), chunks["tokens"]
    ):
        tokens = np.frombuffer(chunk.as_buffer(), layout.dtype)
        content[row, offset : offset + len(tokens)] = tokens
        token_counts[row] += len(tokens)

    write_file_atomically(
        *resolve_arrow_filesystem(f"{location}/{layout.file(shard)}"), content.data
    )
    yield pa.record_batch(
        {
            "slot": np.array(slots),
            "sequence": sequence_ids,
            "file": [layout.file(shard)] * len(slots),
            "byte_offset": np.arange(len(slots)) * layout.stride,
            "n_tokens": token_counts,
            "crc32": [zlib.crc32(sequence) for sequence in content],
        }
    )
