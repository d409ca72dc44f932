"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) stored in a table.

A text's log-probability decomposes into a sum. Every token contributes the unknown-word
log-probability. Every occurrence of a known n-gram adds its gain over backing off to its suffix,
plus its log back-off weight as the context of the next token. Scoring is a single sharded join of
the texts' token windows with the model. The table stores counts, which take far less space than
the weights that each shard derives from them.

Text is split on ASCII whitespace, with A to Z lowercased, and words are compared by 64-bit hashes.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.execution import Materializer, scratch_tables, written
from dockledger.llm.arrays import mix, concat_ranges, find_runs
from dockledger.llm.compact_packs import pack_compressed, unpack_compressed
from dockledger.llm.documents import (
    chunk_ranges,
    select_id_and_text,
    deduplicate_by_id,
    iter_text_chunks,
    total,
)
from dockledger.llm.ngram_counts import (
    Sharding,
    take_ngrams,
    find_frequent_words,
    extended,
    coalesce_entries,
    ngram_keys,
    count_top_order_ngrams,
)
from dockledger.llm.packs import PACK_SCHEMA, shard_count
from dockledger.llm.smoothing import (
    COUNT_STATS_COLUMNS,
    WEIGHT_UNIT,
    Smoothing,
    WeightLookup,
    answers_of,
    counts_of,
    compute_shard_statistics,
)

# Token windows are larger than the source text, so they are shuffled in sequential passes. This
# does not affect results. A pass needs at least PASS_WORDS words to justify its fixed overhead.
SCORING_PASSES = 8
PASS_WORDS = 8_000_000
BYTES_PER_WORD = 6

# Number of most frequent unigrams to broadcast and shuffle as short codes. The rest use hashes.
COMMON_NGRAMS = 1 << 18

# To limit skew, a shard with more windows than this is replicated and its documents are spread out.
WINDOWS_PER_COPY = 3_000_000

# Discounts for counts of 1, 2, and 3 or more, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_SUM_COLUMNS = ("doc_id", "windows", "weight")
_BYTES_PER_LOOKUP = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Packed n-gram ``counts`` with their sharding scheme and smoothing parameters.

    ``hot_weights`` holds the unigram weights of the hot tokens, which every shard needs.
    """

    counts: DataFrame
    sharding: Sharding
    smoothing: Smoothing
    hot_weights: WeightLookup

    @property
    def order(self) -> int:
        return self.smoothing.order

    @property
    def window(self) -> int:
        """Tokens per lookup window. At least 2, as even unigrams are looked up as contexts."""
        return max(self.order, 2)

    @property
    def unknown(self) -> float:
        """The log-probability of an unknown word."""
        return math.log(self.smoothing.unknown)


def train(
    corpus: DataFrame, order: int = 3, prune_singletons: bool = False
) -> LanguageModel:
    """Train a model on the ``text`` column, ignoring texts that are null or have no words.

    All n-grams are counted and stored, so training texts score better than similar unseen texts.
    ``prune_singletons`` gives a coarser model: an n-gram seen only once still contributes to
    discounts and continuation counts, but its probability mass goes to the back-off. With an
    empty corpus, every token has probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = corpus.sparkSession
    texts = corpus.select("text")
    min_uses = 1 + prune_singletons
    num_shards = shard_count(
        order * total(texts, F.octet_length("text")) / BYTES_PER_WORD
    )
    with scratch_tables(spark) as materialize:
        frequent_words = spark.sparkContext.broadcast(
            find_frequent_words(texts, COMMON_NGRAMS, materialize)
        )
    sharding = Sharding(num_shards, frequent_words)

    def emit_statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                pack = pa.table(batch.slice(row, 1))
                yield from compute_shard_statistics(
                    pack, order, min_uses, sharding
                ).to_batches()

    ngrams = count_top_order_ngrams(texts, order, sharding)
    counts = written(
        _apply_per_shard(ngrams, num_shards, partial(counts_of, order=order))
    )
    build_responses = partial(
        answers_of, order=order, min_uses=min_uses, sharding=sharding
    )
    responses = written(
        _apply_per_shard(
            counts.mapInArrow(emit_statistics, PACK_SCHEMA), num_shards, build_responses
        )
    )

    is_count_stats = F.col("kind") == "census"
    smoothing = _estimate_smoothing(responses.where(is_count_stats), order, min_uses)
    hot_words = responses.where(
        (F.col("shard") == num_shards) & ~is_count_stats
    ).toArrow()
    hot_weights = WeightLookup(smoothing.word_terms(hot_words))
    return LanguageModel(counts.union(responses), sharding, smoothing, hot_weights)


def compute_perplexities(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``perplexity`` (including the end token) per document.

    Perplexity is null for texts that are null or have no words. Rows with a null id are dropped,
    and duplicate ids are deduplicated by keeping the maximum text.
    """
    spark = documents.sparkSession
    texts = deduplicate_by_id(select_id_and_text(documents))
    sharding, shard = model.sharding, F.col("shard")
    with scratch_tables(spark) as materialize:
        loads = _compute_shard_loads(texts, sharding, model.window, materialize)
        passes = min(
            SCORING_PASSES, sharding.shards, total(loads, "windows") // PASS_WORDS + 1
        )
        loads_table = loads.toArrow()
        copies = np.ones(sharding.shards, np.int64)
        copies[loads_table["shard"].to_numpy()] = loads_table["copies"].to_numpy()
        tasks = math.ceil(copies.sum() / passes)
        score_shard = partial(
            _score_shard,
            sharding,
            model.smoothing,
            model.hot_weights,
            model.window,
            tasks,
        )

        replica_ids = F.expr(
            f"sequence(shard, copies * {sharding.shards} - 1, {sharding.shards})"
        )
        pass_sums = []
        for part in range(passes):
            pass_counts = model.counts.where(shard % passes == part)
            replicated_counts = pass_counts.join(F.broadcast(loads), "shard").select(
                F.explode(replica_ids).alias("shard"), "kind", "entries"
            )
            build_requests = partial(
                _build_score_requests, sharding, model.window, copies, part, passes
            )
            partial_scores = _apply_per_shard(
                texts.mapInArrow(build_requests, PACK_SCHEMA).union(replicated_counts),
                tasks,
                score_shard,
            )
            pass_sums.append(
                materialize(
                    _apply_per_shard(
                        partial_scores,
                        tasks,
                        _sum_partial_scores,
                        _bigint_schema(_SUM_COLUMNS),
                    )
                )
            )

        # A text has one window per word, plus one each for the start and end tokens.
        n_words = F.col("windows") - 2
        mean_log_prob = WEIGHT_UNIT * F.col("weight") / (n_words + 1) + model.unknown
        perplexity = F.when(n_words > 0, F.exp(-mean_log_prob)).alias("perplexity")
        by_document = reduce(DataFrame.union, pass_sums).groupBy("doc_id")
        scored = by_document.agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS[1:])
        )
        return written(scored.select("doc_id", n_words.alias("n_words"), perplexity))


def discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the three discounts for one n-gram order from its count-of-counts."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _bigint_schema(names: Iterable[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _apply_per_shard(
    packs: DataFrame,
    tasks: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str = PACK_SCHEMA,
) -> DataFrame:
    """Apply ``func`` per shard. ``tasks`` sets parallelism, as packed size understates the work."""
    grouped = packs.repartition(tasks, "shard").groupBy("shard")
    return grouped.applyInArrow(lambda shard_packs: func(shard_packs), schema)


def _estimate_smoothing(packs: DataFrame, order: int, min_uses: int) -> Smoothing:
    """Estimate the discounts and unknown-word probability from n-gram count statistics."""

    def unpack_count_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(
                    unpack_compressed(
                        pa.table(batch), "census", len(COUNT_STATS_COLUMNS)
                    )
                ),
                COUNT_STATS_COLUMNS,
            )

    count_stats = (
        packs.mapInArrow(unpack_count_stats, _bigint_schema(COUNT_STATS_COLUMNS))
        .groupBy("length", "band", "kept")
        .agg(F.sum("types").alias("types"), F.sum("mass").alias("mass"))
        .toPandas()
    )
    count_of_counts = count_stats.groupby(["length", "band"]).types.sum()
    discounts_by_order = np.array(
        [[0, *discounts(count_of_counts.get(n, {}))] for n in range(order + 1)]
    )
    unigrams = count_stats[count_stats.length == 1]
    unigram_total = int(unigrams.mass.sum()) or 1
    unigram_discounts = np.take(
        discounts_by_order[1], unigrams.band.clip(upper=3).to_numpy(int)
    )
    retained_mass = (
        (unigrams.mass - unigrams.types * unigram_discounts) * unigrams.kept
    ).sum()
    unknown_prob = float(
        (1 - retained_mass / unigram_total) / (unigrams.types.sum() + 1)
    )
    return Smoothing(order, min_uses, discounts_by_order, unigram_total, unknown_prob)


def _compute_shard_loads(
    texts: DataFrame, sharding: Sharding, size: int, materialize: Materializer
) -> DataFrame:
    """Count the ``windows`` routed to each ``shard`` and the replicas (``copies``) it needs."""

    def count_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(sharding.shards, np.int64)
        for _, chunk in iter_text_chunks(batches):
            windows, doc_starts, word_counts = sharding.windows(chunk, size)
            shard_ids = sharding.homes(windows)[
                concat_ranges(doc_starts, word_counts + 2)
            ]
            loads += np.bincount(shard_ids, minlength=len(loads))
        yield pa.record_batch(
            {"shard": loads.nonzero()[0], "windows": loads[loads > 0]}
        )

    partial_counts = texts.mapInArrow(count_windows, "shard bigint, windows bigint")
    total_windows = F.sum("windows")
    copies = F.ceil(total_windows / WINDOWS_PER_COPY).cast("int")
    return materialize(
        partial_counts.groupBy("shard").agg(
            total_windows.alias("windows"), copies.alias("copies")
        )
    )


def _build_score_requests(
    sharding: Sharding,
    size: int,
    copies: np.ndarray,
    part: int,
    passes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route the windows for pass ``part`` to their shard replicas, tagged with document ids."""
    in_pass = np.arange(sharding.shards) % passes == part

    def route_windows(chunk: pa.RecordBatch, texts: list[str]) -> np.ndarray:
        windows, doc_starts, word_counts = sharding.windows(texts, size)
        shard_ids = sharding.homes(windows)
        positions = concat_ranges(doc_starts, word_counts + 2)
        positions = positions[in_pass[shard_ids][positions].nonzero()[0]]
        window_counts = np.diff(
            positions.searchsorted(doc_starts), append=len(positions)
        )
        doc_ids = chunk["doc_id"].to_numpy().repeat(window_counts)
        shard_ids = shard_ids[positions]
        replica_ids = shard_ids + mix(doc_ids) % copies[shard_ids] * sharding.shards
        return np.vstack([replica_ids, take_ngrams(windows, positions), doc_ids])

    for replica_ids, *columns in coalesce_entries(
        route_windows(*text_chunk) for text_chunk in iter_text_chunks(batches)
    ):
        yield pack_compressed("request", replica_ids, columns)


def _score_shard(
    sharding: Sharding,
    smoothing: Smoothing,
    hot: WeightLookup,
    size: int,
    tasks: int,
    packs: pa.Table,
) -> pa.Table:
    """Score a shard's windows and emit per-document partial sums, partitioned by document id."""
    context_weights, suffix_weights = smoothing.weights(packs, sharding)
    requests = packs.filter(pc.field("kind") == "request")
    chunk_sums = []
    for start, count in chunk_ranges(requests["entries"], _BYTES_PER_LOOKUP):
        *context_tokens, last_tokens, doc_ids = unpack_compressed(
            requests.slice(start, count), "request", size + 1
        )
        weights = hot.of(last_tokens)
        for length in range(1, size):
            context_keys = ngram_keys(context_tokens[-length:])
            weights += context_weights.of(context_keys) + suffix_weights.of(
                extended(context_keys, last_tokens)
            )
        run_starts, window_counts = find_runs(doc_ids)
        chunk_sums.append(
            np.stack(
                [
                    doc_ids[run_starts],
                    window_counts,
                    np.add.reduceat(weights, run_starts),
                ]
            )
        )
    partial_scores = np.hstack(chunk_sums)
    return pa.table(
        pack_compressed("sum", mix(partial_scores[0]) % tasks, partial_scores)
    )


def _sum_partial_scores(packs: pa.Table) -> pa.Table:
    partial_scores = pd.DataFrame(
        unpack_compressed(packs, "sum", len(_SUM_COLUMNS)).T, columns=_SUM_COLUMNS
    )
    return pa.table(partial_scores.groupby("doc_id", as_index=False).sum())
