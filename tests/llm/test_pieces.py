"""Test that encoding matches the SentencePiece library and round-trips losslessly."""

import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from dockledger.errors import InputError
from dockledger.llm.jobs import sentence_pieces
from dockledger.llm.piece_model import load_piece_model
from dockledger.llm.pieces import decode_pieces, encode_pieces
from dockledger.llm.tables import PIECE_VOCABULARY, resolve_vocabulary_path
from tests.llm.support import (
    documents,
    generate_random_words,
    read_table,
    collect_texts_by_id,
)
from tests.support import assert_rows_equal

# Synthetic inputs that exercise tokenizer edge cases.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces\n\tand a tab ",
    "nul \0 and emoji 👩‍🔬 and 𝔤𝔬𝔱𝔥𝔦𝔠 ꙮꙮ",
    "<s>control</s> <unk> <0x41>",
    "日本語の文章には空白がありません。Привет, мир! 1234567",
    "a" * 301 + " " * 70 + "=" * 133 + "abab" * 40,
]


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_vocabulary_path(None, PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def model(path):
    return load_piece_model(path)


def concatenate_random_pieces(processor: SentencePieceProcessor) -> list[str]:
    """Build texts by concatenating random pieces. Most re-encode to a different segmentation."""
    rng = random.Random(7)
    id_ranges = [range(259, 900), range(259, processor.vocab_size())] * 1_500
    return [processor.decode(rng.choices(ids, k=6)) for ids in id_ranges]


def variant(path: str, output_dir: Path, modify_proto) -> str:
    proto = ModelProto.FromString(Path(path).read_bytes())
    modify_proto(proto)
    (output_dir / "variant.model").write_bytes(proto.SerializeToString())
    return str(output_dir / "variant.model")


def test_bpe_ids_match_sentencepiece(path, model):
    processor = SentencePieceProcessor(model_file=path)
    texts = [*EDGE_CASE_TEXTS, "a ▁ mark", *concatenate_random_pieces(processor)]
    assert model.encode(texts).to_pylist() == processor.encode(texts)
    for text in EDGE_CASE_TEXTS:
        assert model.encode([text]).to_pylist() == [processor.encode(text)]


@pytest.mark.parametrize("letters", [" ", "a", "ab", "ACGT"])
def test_long_word_encoding_matches_sentencepiece(path, model, letters):
    text = "".join(random.Random(9).choices(letters, k=50_000))
    expected = SentencePieceProcessor(model_file=path).encode(text)
    assert model.encode([text]).to_pylist() == [expected]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_ids_match_sentencepiece(path, tmp_path, byte_fallback):
    def convert_to_unigram(proto):
        rng = random.Random(8)
        proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
        proto.trainer_spec.byte_fallback = byte_fallback
        for piece in proto.pieces:
            piece.score = -rng.randint(4, 60) / 4
            if piece.type == piece.BYTE and not byte_fallback:
                piece.type = piece.CONTROL

    unigram_path = variant(path, tmp_path, convert_to_unigram)
    processor = SentencePieceProcessor(model_file=unigram_path)
    texts = [*EDGE_CASE_TEXTS, *concatenate_random_pieces(processor)]
    assert load_piece_model(unigram_path).encode(texts).to_pylist() == processor.encode(
        texts
    )


def test_rejects_model_with_pieces_spanning_word_boundaries(path, tmp_path):
    with pytest.raises(InputError, match="inside words"):
        load_piece_model(
            variant(path, tmp_path, lambda proto: proto.pieces.add(piece="of▁the"))
        )


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (None, "no id"),
        (21, " ".join(generate_random_words(200_000, 1))),
    ]
    rows += rows[2:4]
    encoded_df = encode_pieces(
        documents(spark, [*rows, (22, "a ▁ mark")]), model
    ).cache()
    assert_rows_equal(decode_pieces(encoded_df, model), [*rows, (22, "a   mark")])
    assert_rows_equal(encoded_df.filter("NOT lossless").select("doc_id"), [(22,)])
    assert_rows_equal(
        encoded_df.filter("doc_id IN (0, 20)"), [(0, [], 0, True), (20, None, 0, True)]
    )
    assert encode_pieces(documents(spark, []), model).isEmpty()


def test_decode_skips_control_ids_and_replaces_invalid_ids(spark, model):
    rows = [(1, [1, 264, 2]), (2, [264, None, 10**6]), (3, [264, 3 + 0xFF])]
    encoded_df = spark.createDataFrame(rows, "doc_id bigint, token_ids array<int>")
    assert_rows_equal(
        decode_pieces(encoded_df, model), [(1, "a"), (2, "a ⁇  ⁇ "), (3, "a�")]
    )


def test_sample_corpus_encoding_matches_sentencepiece(spark, sample, path, model):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample, "documents")}
    processor = SentencePieceProcessor(model_file=path)
    encoded_df = sentence_pieces(spark, sample).cache()
    actual = dict(encoded_df.select("doc_id", "token_ids").collect())
    assert actual == {doc_id: processor.encode(text) for doc_id, text in texts.items()}
    assert collect_texts_by_id(decode_pieces(encoded_df, model)) == texts
