"""Jobs that each run one corpus operator over the full tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.execution import new_temp_path
from dockledger.llm import (
    decontamination,
    graph_search,
    jaccard,
    kneser_ney,
    language,
    passages,
    pieces,
    privacy,
    quality,
    shards,
    toxicity,
)
from dockledger.llm.neighbour_graph import build_graph
from dockledger.llm.piece_model import load_piece_model
from dockledger.llm.tables import (
    BENCHMARK,
    BYTE_VOCABULARY,
    EMBEDDINGS,
    LABELS,
    PIECE_VOCABULARY,
    read_documents,
    resolve_vocabulary_path,
)


def nearest_neighbours(
    spark: SparkSession, tables: str, count: int = 20, every: int = 20
) -> DataFrame:
    """Find inner-product nearest neighbours for embeddings whose id is a multiple of ``every``.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """
    embeddings = EMBEDDINGS.read(spark, tables)
    queries = embeddings.filter(F.col("vec_id") % every == 0)
    return graph_search.search_nearest(build_graph(embeddings), queries, count)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and identify the matching items.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (a hash of the
    comma-separated item ids) and ``contaminated``.
    """
    benchmark = BENCHMARK.read(spark, tables)
    contamination = decontamination.compute_contamination(
        read_documents(spark, tables), benchmark
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def training_shards(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    vocabulary: str | None = None,
    key: int = 0,
) -> DataFrame:
    """Write all documents as binary token shards, in a training order determined by ``key``.

    Returns one row per sequence, with its slot and its location in the shard files.
    """
    return shards.write_shards(
        read_documents(spark, tables),
        shards.Vocabulary.load(resolve_vocabulary_path(vocabulary, BYTE_VOCABULARY)),
        output or new_temp_path(spark, "training_shards"),
        key,
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and the ``spans`` of each language.
    """
    documents = read_documents(spark, tables)
    held_out = _is_in_fold(2, of=4)
    profiles = language.train_language_profiles(documents.filter(~held_out))
    predictions = language.identify_languages(documents, profiles)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Detect personal identifiers (PII) in each document, and terms that could reveal them.

    Returns ``doc_id``, a count per identifier kind, ``base_sha256`` (a hash of their spans), all
    ``spans`` as comma-separated ``kind:start:end``, and ``sanitised_text`` if any were found.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return privacy.personal_data(read_documents(spark, tables)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in privacy.PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*privacy.PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        "sanitised_text",
    )


def near_duplicates(
    spark: SparkSession, tables: str, shingle_words: int = 4, percent: int = 85
) -> DataFrame:
    """Cluster documents by word-shingle Jaccard similarity, with ``percent`` as the threshold.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.
    """
    return jaccard.find_similarity_components(
        read_documents(spark, tables), shingle_words, percent
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """List the passages of 50 words or more that a document shares with an earlier one.

    Returns one row per passage: ``doc_id``, ``source_doc_id``, its position in each, and its edits.
    """
    return passages.find_repeated_passages(read_documents(spark, tables))


def perplexity_quality(
    spark: SparkSession, tables: str, order: int = 3, keep_percent: int = 85
) -> DataFrame:
    """Flag the lowest-perplexity documents per language, training on those labelled as good.

    Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``keep``.
    """
    documents = read_documents(spark, tables)
    model = kneser_ney.train(
        quality.select_reference_texts(documents, LABELS.read(spark, tables)), order
    )
    return quality.score_quality(documents, model, keep_percent)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document for toxicity with a model trained on 80% of the labels.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``.
    """
    documents = read_documents(spark, tables)
    held_out = _is_in_fold(0, of=5)
    model = toxicity.train_toxicity_model(
        documents, LABELS.read(spark, tables).filter(~held_out)
    )
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def sentence_pieces(
    spark: SparkSession, tables: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and decode it to verify the round trip.

    Returns ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``.
    """
    model = load_piece_model(resolve_vocabulary_path(vocabulary, PIECE_VOCABULARY))
    return pieces.encode_pieces(read_documents(spark, tables), model)


def _is_in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
