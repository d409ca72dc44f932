"""Train a lexicon of abusive terms on labelled documents and score a corpus with it.

Training learns four things. The terms are words that occur in toxic documents far more often than
chance. The weight of a term's misspellings is estimated from the rare words that resemble it, so a
term with many benign neighbours only matches exactly. Each ``Context`` is weighted by the toxic
rate of the documents whose most severe hit has that context. Finally, long documents with few hits
determine how much sparse hits are discounted.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.execution import Materializer, scratch_tables
from dockledger.llm.documents import (
    broadcast_model,
    filter_texts,
    select_id_and_text,
    map_texts,
    deduplicate_by_id,
    iter_text_chunks,
    text_key,
)
from dockledger.llm.lexicon import MAX_TERM_LENGTH, Lexicon
from dockledger.llm.toxic_terms import (
    STRAY_WORDS,
    Context,
    ToxicityModel,
    classify_contexts,
    tokenise_words,
)

TOXICITY_THRESHOLD = 0.5

# Priors: the expected number of terms, the toxic rate of documents containing a term by edit
# distance (0, 1, 2) and by context, and the weight of those rates as a document pseudocount.
EXPECTED_TERMS = 100
PRIOR_BY_EDITS = np.array([0.95, 0.85, 0.65])
PRIOR_BY_CONTEXT = np.array([0.15, 0.95, 1.0])
PRIOR_DOCUMENTS = 1.0

# Minimum posterior probability for a word to be accepted as a term.
MIN_PROBABILITY = 0.3

# Each benign neighbour of a term penalises its misspellings as much as this many clean documents.
CROWDING_DOCUMENTS = 0.25


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_examples: int = 500_000,
    max_terms: int = 20_000,
    max_allowlist_size: int = 500_000,
) -> ToxicityModel:
    """Fit a model to the documents whose ``toxic`` label is 0 or 1.

    At most ``max_examples`` labelled IDs are sampled. The model, which is broadcast, holds the
    ``known_terms``, up to ``max_terms`` learned terms, and up to ``max_allowlist_size`` benign
    words that resemble a term. Duplicate texts count as one example, which is toxic if any copy is
    labelled toxic. Unless both classes have examples, only the known terms are used.
    """
    known_tokens = tokenise_words(known_terms)
    known_words = known_tokens.spelled(known_tokens.distinct()[0])
    with scratch_tables(documents.sparkSession) as materialize:
        examples, toxic_rate = _sample_examples(
            documents, labels, max_examples, materialize
        )
        vocabulary = materialize(_count_words_by_label(examples))
        prior_odds = EXPECTED_TERMS / (vocabulary.count() + 10 * EXPECTED_TERMS)
        min_evidence = math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY) / prior_odds)
        candidates = _select_predictive_words(
            vocabulary, toxic_rate, min_evidence, max_terms
        )

        occurrences = materialize(
            _count_term_occurrences(examples, candidates.index.tolist())
        )
        evidence = (
            candidates.evidence
            * _count_independent_examples(occurrences, len(candidates))
            / candidates.toxic
        )
        posteriors = 1 / (1 + np.exp(-evidence[evidence >= min_evidence]) / prior_odds)
        term_probs = posteriors.to_dict() | dict.fromkeys(known_words, 1.0)
        model = _fit_spelling_weights(
            term_probs,
            known_words,
            vocabulary,
            toxic_rate,
            max_allowlist_size,
            materialize,
        )

        strong_terms = np.compress(
            model.strengths[:, 0] >= TOXICITY_THRESHOLD, model.terms
        )
        is_strong = F.col("term").isin(
            candidates.index.get_indexer(strong_terms).tolist()
        )
        return _fit_context_weights(model, examples, occurrences.where(is_strong))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

    Rows are scored independently, regardless of ID. Null and empty texts get the background score.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    scored = map_texts(
        documents, lambda texts: [model_broadcast.value.scores(texts)], "score double"
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows predicted to be toxic, leaving the rest unchanged."""
    model_broadcast = broadcast_model(documents.sparkSession, model)
    return filter_texts(
        documents,
        lambda texts: model_broadcast.value.scores(texts) < TOXICITY_THRESHOLD,
    )


def _sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int,
    materialize: Materializer,
) -> tuple[DataFrame, float]:
    """Return a deduplicated sample (``doc_id``, ``text``, ``toxic``) and its toxic rate."""
    texts = deduplicate_by_id(select_id_and_text(documents))
    any_toxic = F.max("toxic").alias("toxic")
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    sampled = materialize(
        valid_labels.groupBy("doc_id")
        .agg(any_toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    by_text = texts.join(F.broadcast(sampled), "doc_id").groupBy(
        text_key().alias("key")
    )
    deduplicated = materialize(
        by_text.agg(F.min("doc_id").alias("doc_id"), any_toxic).drop("key")
    )
    return (
        texts.join(F.broadcast(deduplicated), "doc_id"),
        deduplicated.agg(F.avg("toxic")).first()[0] or 0.0,
    )


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``word``."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            words = tokenise_words(texts)
            unique_indices, word_ids = words.distinct()
            text_indices, text_word_ids = np.divmod(
                pd.unique(words.owners * len(words) + word_ids), len(words) or 1
            )
            label_counts = np.zeros((2, len(unique_indices)), np.int64)
            is_toxic = chunk["toxic"].to_numpy()[text_indices]
            np.add.at(
                label_counts.reshape(-1),
                is_toxic * len(unique_indices) + text_word_ids,
                1,
            )
            unique_words = pa.array(words.spelled(unique_indices), pa.string())
            yield pa.record_batch(
                [unique_words, *label_counts], names=["word", "clean", "toxic"]
            )

    counts = examples.mapInArrow(
        count_words, "word string, clean bigint, toxic bigint"
    ).groupBy("word")
    return counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _select_predictive_words(
    vocabulary: DataFrame, toxic_rate: float, min_evidence: float, max_terms: int
) -> pd.DataFrame:
    """Return the words with the highest ``evidence``, along with their ``toxic`` example counts.

    Evidence is the log-likelihood ratio of a word's labels if it is a term versus by chance.
    """
    prior_rate = PRIOR_BY_EDITS[0]
    evidence = F.lit(0.0)
    if 0 < toxic_rate < prior_rate:
        evidence = F.col("toxic") * math.log(prior_rate / toxic_rate)
        evidence += F.col("clean") * math.log((1 - prior_rate) / (1 - toxic_rate))
    scored = vocabulary.where(F.length("word") <= MAX_TERM_LENGTH).withColumn(
        "evidence", evidence
    )
    ranked = scored.where(F.col("evidence") >= min_evidence).orderBy(
        F.desc("evidence"), "word"
    )
    return ranked.limit(max_terms).toArrow().to_pandas().set_index("word")


def _fit_spelling_weights(
    term_probs: dict[str, float],
    known_words: list[str],
    vocabulary: DataFrame,
    toxic_rate: float,
    max_allowlist_size: int,
    materialize: Materializer,
) -> ToxicityModel:
    """Build a model with a fitted strength for each term and edit distance.

    Words seen only once serve as a proxy for unseen words. A term's neighbour is benign if it
    occurs mostly in clean documents. The most frequent benign neighbours are allowlisted, and every
    benign neighbour makes it more likely that an unseen neighbour is benign too.
    """
    terms = list(term_probs)
    lexicon = Lexicon(list(term_probs))

    def match_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = lexicon.near(
                tokenise_words(batch["word"].to_pylist()), np.arange(len(batch))
            )
            columns = [*batch.take(matches.words).columns, matches.terms, matches.edits]
            yield pa.record_batch(columns, names=[*batch.schema.names, "term", "edits"])

    schema = "word string, toxic bigint, clean bigint, term bigint, edits bigint"
    neighbours = materialize(vocabulary.mapInArrow(match_terms, schema))
    is_benign = F.expr("edits > 0 AND clean > toxic")
    is_exact_or_singleton = F.expr("edits = 0 OR toxic + clean = 1").cast("int")
    summary = neighbours.groupBy("term", "edits").agg(
        *(F.sum(is_exact_or_singleton * F.col(label)) for label in ("toxic", "clean")),
        F.count_if(is_benign),
    )
    totals = np.zeros((3, len(terms), len(PRIOR_BY_EDITS)))
    for term, edits, *counts in summary.collect():
        totals[:, term, edits] = (
            0 if edits == 0 and terms[term] in known_words else counts
        )
    toxic, clean, benign_penalty = totals
    benign_penalty[:, 1:] = CROWDING_DOCUMENTS * benign_penalty.sum(
        axis=1, keepdims=True
    )
    excess_toxic = toxic - clean * toxic_rate / max(1 - toxic_rate, 1e-9)
    smoothed_toxic = (excess_toxic + PRIOR_DOCUMENTS * PRIOR_BY_EDITS).clip(min=0)
    rates = smoothed_toxic / (toxic + clean + benign_penalty + PRIOR_DOCUMENTS)

    nearest = neighbours.groupBy("word", "toxic", "clean").agg(
        F.min("edits").alias("edits")
    )
    benign_by_frequency = nearest.where(is_benign).orderBy(F.desc("clean"), "word")
    allowlist = [row.word for row in benign_by_frequency.take(max_allowlist_size)]
    strengths = np.array(list(term_probs.values()))[:, None] * rates
    return ToxicityModel(terms, lexicon, strengths, tokenise_words(allowlist).hashes)


def _count_term_occurrences(examples: DataFrame, terms: list[str]) -> DataFrame:
    """Count occurrences (``times``) per example, ``term`` index and ``context``."""
    term_hashes = pd.Index(tokenise_words(terms).hashes)

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            words = tokenise_words(texts)
            term_indices = term_hashes.get_indexer(words.hashes)
            positions = np.flatnonzero(term_indices >= 0)
            hits = classify_contexts(words, positions).assign(
                term=term_indices[positions]
            )
            counts = hits.value_counts().reset_index(name="times")
            doc_labels = chunk.select(["doc_id", "toxic"]).take(
                counts.pop("text").to_numpy()
            )
            columns = [
                *doc_labels.columns,
                *(counts[name].to_numpy() for name in counts),
            ]
            yield pa.record_batch(columns, names=[*doc_labels.schema.names, *counts])

    schema = "doc_id bigint, toxic int, words bigint, context bigint, term bigint, times bigint"
    return examples.mapInArrow(count_terms, schema)


def _count_independent_examples(occurrences: DataFrame, num_terms: int) -> np.ndarray:
    """Count the independent toxic examples of each term. Terms are indexed strongest first.

    Examples dominated by the same stronger term count as one. This excludes the rare words of a
    toxic text with many near-duplicates, which only ever co-occur with its actual abusive terms.
    """
    by_example = occurrences.where(F.col("toxic") == 1).groupBy("doc_id")
    example_terms = by_example.agg(
        F.min("term").alias("leader"), F.collect_set("term").alias("terms")
    )
    exploded = example_terms.withColumn("term", F.explode("terms"))
    dedup_key = F.struct(
        "leader", F.when(F.col("term") == F.col("leader"), F.col("doc_id"))
    )
    counts = dict(exploded.groupBy("term").agg(F.count_distinct(dedup_key)).collect())
    return np.array([counts.get(term, 0) for term in range(num_terms)])


def _fit_context_weights(
    model: ToxicityModel, examples: DataFrame, occurrences: DataFrame
) -> ToxicityModel:
    """Fit context and sparse-hit weights on examples with hits, and the background on the rest."""
    is_sparse = (F.max("words") > STRAY_WORDS * F.sum("times")).cast("int")
    doc_contexts = occurrences.groupBy("doc_id").agg(
        F.max("context").alias("context"), is_sparse.alias("stray")
    )
    with_context = examples.join(doc_contexts, "doc_id", "left").fillna(
        {"context": len(Context), "stray": 0}
    )
    summary = with_context.groupBy("stray", "context").agg(F.sum("toxic"), F.count("*"))
    totals = np.zeros((2, 2, len(Context) + 1))
    for sparse, context, *counts in summary.collect():
        totals[:, sparse, context] = counts

    toxic, doc_counts = totals.sum(axis=1)
    rates = (toxic + PRIOR_DOCUMENTS * np.append(PRIOR_BY_CONTEXT, 0)) / (
        doc_counts + PRIOR_DOCUMENTS
    )
    # Normalise by the overall rate, which the term strengths already account for.
    overall_rate = (toxic[:-1].sum() + PRIOR_DOCUMENTS) / (
        doc_counts[:-1].sum() + PRIOR_DOCUMENTS
    )
    factors = np.minimum(rates[:-1] / overall_rate, 1)

    sparse_toxic, sparse_total = totals[:, 1].sum(axis=1)
    prior_rate = PRIOR_BY_EDITS[0]
    sparse_rate = (sparse_toxic + PRIOR_DOCUMENTS * prior_rate) / (
        sparse_total + PRIOR_DOCUMENTS
    )
    return replace(
        model,
        context_factors=tuple(factors.tolist()),
        stray_odds=float(
            min(sparse_rate / (1 - sparse_rate) * (1 - prior_rate) / prior_rate, 1)
        ),
        background=float(rates[-1]),
    )
