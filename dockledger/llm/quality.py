"""Score document quality per language, using perplexity under a model of reference text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.execution import written
from dockledger.llm.documents import deduplicate_by_id, text_key, filter_by_ids
from dockledger.llm.kneser_ney import LanguageModel, compute_perplexities
from dockledger.operators.ranking import compute_order_statistics


def select_reference_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents labelled with ``quality`` 1, keeping the lowest ``doc_id`` for each text."""
    documents = deduplicate_by_id(documents)
    approved = filter_by_ids(
        documents, labels.filter(F.col("quality") == 1).select("doc_id"), written
    )
    first_ids = approved.groupBy(text_key()).agg(F.min("doc_id").alias("doc_id"))
    return filter_by_ids(documents, first_ids.select("doc_id"), written)


def score_quality(
    documents: DataFrame, model: LanguageModel, keep_percent: int = 85
) -> DataFrame:
    """Score each document's perplexity and flag whether to keep it.

    Returns ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``keep``.

    The threshold is an exact per-language quantile: the smallest perplexity with at least
    ``keep_percent`` percent of the values at or below it, so ties are kept together. Null ``lang``
    values form their own group. A null or empty text has no perplexity and is not kept. Rows with
    a null id are dropped, and rows that share an id are deduplicated to the one with the greatest
    text, then language.
    """
    deduplicated = deduplicate_by_id(
        documents.select("doc_id", "text", "lang"), by=["text", "lang"]
    )
    scored = written(
        compute_perplexities(deduplicated, model).join(
            deduplicated.drop("text"), "doc_id"
        )
    )
    histogram = scored.dropna(subset="perplexity").groupBy("lang", "perplexity").count()
    ranks = {"threshold": lambda count: F.ceil(count * keep_percent / 100)}
    thresholds = written(
        compute_order_statistics(histogram, ["lang"], "perplexity", ranks)
    )

    joined = scored.join(
        thresholds, scored["lang"].eqNullSafe(thresholds["lang"]), "left"
    )
    keep = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)).alias(
        "keep"
    )
    return joined.select(
        "doc_id", scored["lang"], "n_words", "perplexity", "threshold", keep
    )
