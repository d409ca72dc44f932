"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, mask, encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Null and empty texts pass through every
stage, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.execution import parallelize_scan, written
from dockledger.llm import decontamination, jaccard, pieces, privacy, toxicity
from dockledger.llm.piece_model import load_piece_model
from dockledger.llm.tables import (
    BENCHMARK,
    LABELS,
    PIECE_VOCABULARY,
    read_documents,
    resolve_vocabulary_path,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = toxicity.train_toxicity_model(
        read_documents(spark, sf_dir), LABELS.read(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (5-word shingle Jaccard similarity >= 0.8)."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return decontamination.drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, then recompute ``n_chars``."""
    masked = privacy.sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked
    length = F.coalesce(F.length("text"), "n_chars").cast(
        docs.schema["n_chars"].dataType
    )
    return masked.withColumn("n_chars", length)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to its text."""
    return pieces.encode_pieces(
        docs, load_piece_model(resolve_vocabulary_path(None, PIECE_VOCABULARY))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = parallelize_scan(written(stage(spark, docs, sf_dir)))
    _, last_stage = STAGES[-1]
    return written(last_stage(spark, docs, sf_dir))
