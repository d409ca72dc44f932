"""Shared helpers for corpus operators: batched text processing, document keys and deduplication."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockledger.execution import Materializer, broadcast_if_small
from dockledger.llm.arrays import lengths_to_offsets, find_runs
from dockledger.operators.ranking import get_top_n_per_group

# Approximate amount of text a task processes at once. A longer text is processed whole, on its own.
CHUNK_BYTES = 2 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES``, unless the session already sets a batch size.

    Batches default to 64 MB, and several copies of each are held outside the JVM heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)


def text_key() -> Column:
    """Return the SHA-256 digest of the ``text`` column, treating null as empty."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def select_id_and_text(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra_cols
    )


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", by: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop null ids and deduplicate by id, keeping the row with the greatest ``by`` values.

    If there are no duplicates, only the ids are shuffled.
    """
    df = df.where(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().where(F.col("count") > 1).count() == 0:
        return df
    wrapped = df.select(F.struct("*").alias("row"))
    order_by = [F.desc(f"row.{name}") for name in by]
    return get_top_n_per_group(wrapped, 1, order_by, [f"row.{id_col}"]).select("row.*")


def filter_by_ids(
    documents: DataFrame, ids: DataFrame, materialize: Materializer, how: str = "semi"
) -> DataFrame:
    """Keep documents whose id is in the first column of ``ids``, or drop them with ``anti``."""
    doc_ids = materialize(ids.select(F.col(ids.columns[0]).alias("doc_id")))
    return documents.join(
        broadcast_if_small(doc_ids), documents["doc_id"] == doc_ids["doc_id"], how
    )


def with_duplicate_stats(profiles: DataFrame, materialize: Materializer) -> DataFrame:
    """Replace ``digest`` with its group's minimum id (``first_id``) and row count (``copies``)."""
    profiles = materialize(profiles)
    duplicate_stats = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    return materialize(
        profiles.join(materialize(duplicate_stats), "digest").drop("digest")
    )


def total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model via cloudpickle, so executors need not have its classes."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def chunk_ranges(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Return the offset and row count of consecutive slices of about ``limit`` bytes."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return zip(*find_runs(lengths_to_offsets(sizes)[:-1] // limit))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Split batches into chunks and yield each with its decoded texts, treating null as empty."""
    # Workers are reused, and both memory pools would otherwise retain earlier tasks' peak memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    for batch in batches:
        for start, count in chunk_ranges(batch["text"], limit):
            chunk = batch.slice(start, count)
            encoded = chunk["text"].cast(pa.binary()).to_pylist()
            yield chunk, [(text or b"").decode(errors="replace") for text in encoded]


def map_texts(
    documents: DataFrame,
    func: Callable[[list[str]], Sequence],
    columns_ddl: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the texts, returning each row's ``doc_id`` and ``columns_ddl`` columns."""
    schema = StructType.fromDDL(f"doc_id bigint, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches, limit):
            yield pa.record_batch([chunk["doc_id"], *func(texts)], schema=arrow_schema)

    return select_id_and_text(documents).mapInArrow(map_batches, schema)


def filter_texts(
    documents: DataFrame, predicate: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, unchanged and without a shuffle."""

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            yield chunk.filter(predicate(texts))

    columns = documents.columns
    renamed = documents.toDF(
        *(name if name == "text" else f"_{i}" for i, name in enumerate(columns))
    )
    return renamed.mapInArrow(filter_batches, renamed.schema).toDF(*columns)
