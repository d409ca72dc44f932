import zlib
from pathlib import Path

import numpy as np
import pytest

from dockledger.errors import StoreError
from dockledger.llm.jobs import training_shards
from dockledger.llm.shards import Vocabulary, read_sequences, write_shards
from dockledger.llm.tables import BYTE_VOCABULARY, resolve_vocabulary_path
from tests.llm.support import documents, generate_random_words, read_table

DOCUMENT_ROWS = [
    (n, " ".join(generate_random_words(n * 7 % 90 + 1, n))) for n in range(60)
]
DOCUMENT_ROWS += [
    (60, None),
    (61, ""),
    (None, "no id 😀 <|endoftext|>"),
    (62, "long " * 50_000),
    *DOCUMENT_ROWS[:2],
]
SMALL_SHARD_OPTIONS = {"sequence_length": 100, "shard_sequences": 70}


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(resolve_vocabulary_path(None, BYTE_VOCABULARY))


def reconstruct_texts(index: list, shard_dir: str, vocabulary: Vocabulary) -> list[str]:
    """Validate the index against the shard files, then unshuffle, unpack and decode the texts."""
    sequences = list(read_sequences(shard_dir))
    assert sorted(row.slot for row in index) == list(range(len(sequences)))
    assert all(zlib.crc32(sequences[row.slot]) == row.crc32 for row in index)
    sorted_index = sorted(index, key=lambda row: row.sequence)
    stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in sorted_index]
    )
    *encoded_texts, remainder = np.split(
        stream, np.flatnonzero(stream == vocabulary.end_of_text) + 1
    )
    assert not len(remainder)
    return sorted(
        vocabulary.encoding().decode_batch([ids[:-1].tolist() for ids in encoded_texts])
    )


def read_shard_bytes(shard_dir: str) -> list[bytes]:
    return [path.read_bytes() for path in sorted(Path(shard_dir).glob("*.bin"))]


def test_shards_store_all_texts_at_fixed_stride_and_support_resumed_reads(
    spark, vocabulary, output
):
    index = write_shards(
        documents(spark, DOCUMENT_ROWS), vocabulary, output, **SMALL_SHARD_OPTIONS
    ).collect()
    assert reconstruct_texts(index, output, vocabulary) == sorted(
        text for _, text in DOCUMENT_ROWS if text
    )
    assert {len(content) for content in read_shard_bytes(output)[:-1]} == {70 * 100 * 2}

    (row,) = (row for row in index if row.slot == 333)
    resumed_bytes = b"".join(read_sequences(output, start=333))
    assert resumed_bytes == b"".join(read_shard_bytes(output))[333 * 200 :]
    assert (
        resumed_bytes[:200]
        == Path(output, row.file).read_bytes()[row.byte_offset :][:200]
    )
    with pytest.raises(StoreError, match="finished"):
        write_shards(documents(spark, DOCUMENT_ROWS), vocabulary, output)


def test_shard_bytes_depend_on_key_but_not_partitioning(spark, vocabulary, tmp_path):
    def write_and_read_shards(df, key: int, passes: int) -> list[bytes]:
        shard_dir = f"{tmp_path}/{key}-{passes}"
        write_shards(
            df, vocabulary, shard_dir, key, **SMALL_SHARD_OPTIONS, passes=passes
        )
        return read_shard_bytes(shard_dir)

    baseline = write_and_read_shards(documents(spark, DOCUMENT_ROWS), key=1, passes=1)
    assert baseline == write_and_read_shards(
        documents(spark, DOCUMENT_ROWS[::-1]).repartition(7), key=1, passes=2
    )
    assert baseline != write_and_read_shards(
        documents(spark, DOCUMENT_ROWS), key=2, passes=1
    )


def test_large_vocabulary_uses_four_bytes_per_token(spark, output):
    large_vocabulary = Vocabulary({bytes([byte]): 70_000 + byte for byte in range(256)})
    write_shards(
        documents(spark, [(1, "ab")]), large_vocabulary, output, sequence_length=4
    )
    assert [ids.tolist() for ids in read_sequences(output)] == [
        [70_097, 70_098, 70_256, 70_256]
    ]


def test_whitespace_splitting_matches_gpt2_pattern(vocabulary):
    gpt2_pattern = (
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    )
    texts = [
        f"a{whitespace * length}{suffix}"
        for whitespace in (" ", "\n", "\n\u00a0 ")
        for length in (1, 2, 3, *range(254, 261), *range(511, 516))
        for suffix in ("", "b", " 1")
    ]
    expected = (
        Vocabulary(vocabulary.ranks, gpt2_pattern)
        .encoding()
        .encode_ordinary_batch(texts)
    )
    assert vocabulary.encoding().encode_ordinary_batch(texts) == expected


def test_preserves_very_long_whitespace_run(spark, vocabulary, output):
    text = "a" + " " * 1_100_000 + "b"
    index = write_shards(documents(spark, [(1, text)]), vocabulary, output).collect()
    assert reconstruct_texts(index, output, vocabulary) == [text]


def test_empty_input_writes_no_shards(spark, vocabulary, output):
    assert write_shards(documents(spark, []), vocabulary, output).isEmpty()
    assert list(read_sequences(output)) == []


def test_job_writes_entire_sample_corpus(spark, sample, vocabulary, output):
    index = training_shards(spark, sample, output).collect()
    texts = sorted(row["text"] for row in read_table(sample, "documents"))
    assert reconstruct_texts(index, output, vocabulary) == texts
