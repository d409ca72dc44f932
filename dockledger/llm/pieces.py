"""Encode documents as SentencePiece token ids and decode them back to text.

Both directions map over partitions with a broadcast vocabulary and require no shuffle. Rows are
processed independently, regardless of ``doc_id``, and a null text yields null token ids.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.llm.documents import (
    broadcast_model,
    select_id_and_text,
    iter_text_chunks,
)
from dockledger.llm.piece_model import PieceModel

_DECODE_BATCH_SIZE = 256


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if decoding the ids reproduces the text. The round trip is lossy when the
    model's normaliser changes the text, or when the text itself contains the space marker U+2581.
    """
    model_bc = broadcast_model(documents.sparkSession, model)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            ids = model_bc.value.encode(texts)
            lossless = [
                text == decoded
                for text, decoded in zip(texts, _decode_in_batches(ids, model_bc.value))
            ]
            nullable_ids = pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=chunk["text"].is_null()
            )
            yield pa.record_batch(
                [
                    chunk["doc_id"],
                    nullable_ids,
                    pc.list_value_length(ids).cast(pa.int64()),
                    lossless,
                ],
                names=["doc_id", "token_ids", "n_tokens", "lossless"],
            )

    schema = "doc_id bigint, token_ids array<int>, n_tokens bigint, lossless boolean"
    return select_id_and_text(documents).mapInArrow(encode_partition, schema)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``.

    Control ids produce no text, out-of-vocabulary ids decode as the model's unknown token, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_bc = broadcast_model(encoded.sparkSession, model)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(
                _decode_in_batches(batch["token_ids"], model_bc.value), pa.string()
            )
            yield pa.record_batch([batch["doc_id"], texts], names=["doc_id", "text"])

    rows = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("token_ids").cast("array<int>")
    )
    return rows.mapInArrow(decode_partition, "doc_id bigint, text string")


def _decode_in_batches(ids: pa.ListArray, model: PieceModel) -> Iterator[str | None]:
    for start in range(0, len(ids), _DECODE_BATCH_SIZE):
        yield from model.decode(ids.slice(start, _DECODE_BATCH_SIZE))
