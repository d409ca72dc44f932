"""Detect and remove benchmark contamination in training documents, without Python UDFs.

A word is a run of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased.
A window is an n-gram of ``window_words`` words from a benchmark item; a shorter item with at least
one word forms a single window. A document word is a hit if it falls within a matching window.

Every document window is looked up in a broadcast set of the benchmark's window hashes, and the few
candidates are then verified word by word. If the benchmark is too large to broadcast, a shuffle
join is used instead.

Results depend only on a row's text, so duplicate rows and null ids get no special handling. A null
text has no words. An item with a null id still causes contamination but is omitted from ``items``.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.execution import (
    Materializer,
    broadcast_if_small,
    scratch_tables,
    written,
)
from dockledger.llm.documents import text_key
from dockledger.llm.spans import (
    collect_edits,
    apply_edits,
    drop_nested_spans,
    replace_text,
)

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5


def compute_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` for each row.

    ``items`` lists the ids of benchmark items with a matching window, sorted as strings. A document
    is contaminated if it has hits and they cover at least ``threshold_percent`` of its words.
    """
    with scratch_tables(documents.sparkSession) as materialize:
        windows = materialize(_extract_benchmark_windows(benchmark, window_words))
        matches = materialize(_find_window_matches(documents, windows, materialize))
        item_matches = (
            matches.select("key", "window").distinct().join(windows, "window")
        )
        items = item_matches.groupBy("key").agg(
            F.sort_array(F.collect_set("item_id")).alias("items")
        )
        match_stats = written(_count_matched_words(matches).join(items, "key"))

    word_counts = documents.select(
        "doc_id", text_key().alias("key"), _word_count().alias("n_words")
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return word_counts.join(match_stats, "key", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
        _is_contaminated(n_hit, F.col("n_words"), threshold_percent).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that ``compute_contamination`` would flag, leaving the rest unchanged."""
    with scratch_tables(documents.sparkSession) as materialize:
        windows = materialize(_extract_benchmark_windows(benchmark, window_words))
        hit_counts = written(
            _count_matched_words(_find_window_matches(documents, windows, materialize))
        )
    keyed_documents = documents.select(
        F.struct("*").alias("row"), text_key().alias("own_key")
    )
    is_contaminated = _is_contaminated(
        F.col("n_hit"), _word_count("row.text"), threshold_percent
    )
    join_condition = (F.col("own_key") == F.col("key")) & is_contaminated
    return keyed_documents.join(
        broadcast_if_small(hit_counts), join_condition, "anti"
    ).select("row.*")


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each matching window from the text, from first word to last, keeping all rows."""
    with scratch_tables(documents.sparkSession) as materialize:
        matches = _find_window_matches(
            documents,
            materialize(_extract_benchmark_windows(benchmark, window_words)),
            materialize,
        )
        # Texts are split into alternating separators and words, so word n is token 2n + 1.
        spans = matches.select(
            "key",
            (2 * F.col("start") + 1).alias("start"),
            (2 * F.col("end")).alias("end"),
            F.lit("").alias("replacement"),
        )
        edits = written(collect_edits(spans, "key"))
    separators = F.split("text", WORD)
    words = F.regexp_extract_all("text", F.lit(WORD), 0)
    tokens = F.flatten(
        F.zip_with(separators, words, lambda sep, word: F.array(sep, word))
    )
    return replace_text(
        documents, text_key(), edits, apply_edits(F.col("text"), F.col("edits"), tokens)
    )


def _words() -> Column:
    text = F.coalesce("text", F.lit(""))
    text = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def _word_count(text_col: str = "text") -> Column:
    return F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(WORD)).cast("bigint")


def _is_contaminated(n_hit: Column, n_words: Column, threshold_percent: int) -> Column:
    return (n_hit > 0) & (100 * n_hit >= threshold_percent * n_words)


def _extract_windows(texts: DataFrame, id_col: str) -> DataFrame:
    """Explode texts into one row per ``window`` of ``length`` words, with its ``start`` offset."""
    last_start = F.size("words") - F.col("length")
    exploded = texts.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    window = F.slice("words", F.col("start") + 1, F.col("length"))
    return exploded.select(id_col, "start", window.alias("window"))


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), _words().alias("words"))
    length = F.greatest(F.least(F.size("words"), F.lit(window_words)), F.lit(1))
    return (
        _extract_windows(items.withColumn("length", length), "item_id")
        .drop("start")
        .distinct()
    )


def _find_window_matches(
    documents: DataFrame, windows: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the word span and ``window`` of every match in each distinct text."""
    lengths = [row[0] for row in windows.select(F.size("window")).distinct().collect()]
    hashes = materialize(windows.select(F.xxhash64("window").alias("hash")).distinct())

    texts = documents.select(text_key().alias("key"), _words().alias("words"))
    window_length = F.explode(F.lit(lengths).cast("array<int>"))
    document_windows = _extract_windows(
        texts.withColumn("length", window_length), "key"
    )
    join_condition = F.xxhash64("window") == F.col("hash")
    candidates = document_windows.join(
        broadcast_if_small(hashes), join_condition, "semi"
    )
    verified = materialize(candidates.distinct()).join(windows, "window", "semi")
    return verified.withColumn("end", F.col("start") + F.size("window"))


def _count_matched_words(matches: DataFrame) -> DataFrame:
    maximal_spans = drop_nested_spans(matches.select("key", "start", "end"), "key")
    return maximal_spans.groupBy("key").agg(
        F.sum(F.col("end") - F.col("new_start")).alias("n_hit")
    )
