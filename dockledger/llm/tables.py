"""Input table definitions and vocabulary paths for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from dockledger.errors import InputError
from dockledger.execution import parallelize_scan
from dockledger.llm.documents import use_small_batches
from dockledger.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    required=("doc_id", "text"),
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int", required=("doc_id",))
BENCHMARK = Table(
    "benchmark", "item_id bigint, text string", required=("item_id", "text")
)
EMBEDDINGS = Table(
    "embeddings",
    "vec_id bigint, embedding array<float>",
    required=("vec_id", "embedding"),
)

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``documents`` table and configure the session to process text in small batches."""
    use_small_batches(spark)
    return parallelize_scan(DOCUMENTS.read(spark, tables_dir))


def resolve_vocabulary_path(path: str | None, filename: str) -> str:
    """Return ``path`` if provided, otherwise the path of ``filename`` under ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            f"name a vocabulary file, or set TOKENIZER_DIR to a folder with {filename}"
        )
    return path or os.path.join(os.environ["TOKENIZER_DIR"], filename)
