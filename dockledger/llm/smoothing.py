"""Per-shard steps that convert n-gram counts into Kneser-Ney weights.

Two aggregates cannot be computed within a shard: global unigram counts, and sums over all
continuations of contexts that end in a hot token. Each shard sends its partial aggregates to the
shard that owns the word or context, which sums them and responds with the totals. Responses
preserve request order, so they need no keys.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from dockledger.llm.compact_packs import pack_compressed, unpack_compressed
from dockledger.llm.ngram_counts import (
    NgramLevel,
    Sharding,
    distinct,
    build_ngram_levels,
    sum_by_key,
)

# Fixed-point resolution in nats. Integer weights make sums independent of summation order.
WEIGHT_UNIT = 2.0**-24

# Count-of-counts columns: the number of n-grams and their total count, grouped by length,
# count (capped at 5) and whether they survive pruning.
COUNT_STATS_COLUMNS = ("length", "band", "kept", "types", "mass")

# Number of aggregates per key. A word has its count and uses. A context has the total and pruned
# counts of its continuations, and the number of unpruned continuations with count 1, 2 and 3+.
_WORD_SUMS, _CONTEXT_SUMS = 2, 5


class WeightLookup:
    """Lookup table of weights summed by key. Missing keys have weight 0."""

    def __init__(self, terms: Iterable[tuple[np.ndarray, np.ndarray]]):
        _, keys, weights = sum_by_key(*np.hstack([np.empty((2, 0), np.int64), *terms]))
        self._keys = pd.Index(keys)
        self._weights = np.append(weights, 0)

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self._weights[self._keys.get_indexer(keys)]


def counts_of(packs: pa.Table, order: int) -> pa.Table:
    """Aggregate a shard's highest-order n-gram counts, sorted to improve compression."""
    entries = unpack_compressed(packs, "ngram", order + 1)
    _, _, ngrams, uses = distinct(entries[:-1], entries[-1])
    sort_order = np.lexsort(ngrams[-2:][::-1])
    columns = [column[sort_order] for column in (*ngrams, uses)]
    return pa.table(pack_compressed("ngram", packs["shard"][0].as_py(), columns))


def compute_shard_statistics(
    packs: pa.Table, order: int, min_uses: int, sharding: Sharding
) -> pa.Table:
    """Return a shard's partial sums for words and hot contexts, and count-of-counts for n > 1."""
    shard = packs["shard"][0].as_py()
    unigrams, *higher_levels = build_ngram_levels(
        unpack_compressed(packs, "ngram", order + 1)
    )

    def build_request(
        kind: str, keys: np.ndarray, ngrams: np.ndarray, *partials: np.ndarray
    ) -> pa.RecordBatch:
        key_order = keys.argsort()
        columns = [np.full(len(keys), shard), keys, *partials]
        return pack_compressed(
            kind,
            sharding.homes(ngrams)[key_order],
            [column[key_order] for column in columns],
        )

    batches = [
        build_request(
            "word",
            unigrams.keys,
            unigrams.grams,
            unigrams.counts,
            np.minimum(unigrams.uses, min_uses),
        )
    ]
    for length, level in enumerate(higher_levels, start=2):
        _, keys, ngrams, sums = _aggregate_contexts(level, min_uses)
        hot_idx = sharding.is_hot(ngrams[-1]).nonzero()[0]
        batches.append(
            build_request(
                f"context {length}",
                keys[hot_idx],
                ngrams.take(hot_idx, 1),
                *sums.take(hot_idx, 1),
            )
        )
        histogram = _count_histogram(length, level.counts, level.uses >= min_uses)
        batches.append(pack_compressed("census", shard, histogram))
    return pa.Table.from_batches(batches)


def answers_of(
    packs: pa.Table, order: int, min_uses: int, sharding: Sharding
) -> pa.Table:
    """Merge the partial sums sent to a shard and return the totals to the requesting shards.

    The shard also retains the totals for the words and contexts it owns. All shards need the
    count-of-counts and hot-word totals, so these go to the reserved shard id ``sharding.shards``.
    """
    shard = packs["shard"][0].as_py()
    global_shard = sharding.shards
    batches = []

    def respond(
        kind: str, requesters: np.ndarray, inverse: np.ndarray, keys: np.ndarray, *sums
    ) -> None:
        responses = [
            np.full(len(requesters), shard),
            *(column[inverse] for column in sums),
        ]
        owners = np.where(sharding.is_hot(keys), global_shard, shard)
        batches.append(pack_compressed(kind, requesters, responses))
        batches.append(pack_compressed(f"own {kind}", owners, [keys, *sums]))

    requesters, *partials = unpack_compressed(packs, "word", 2 + _WORD_SUMS)
    inverse, keys, counts, uses = sum_by_key(*partials)
    respond("word", requesters, inverse, keys, counts, np.minimum(uses, min_uses))
    histograms = _count_histogram(1, counts, uses >= min_uses), unpack_compressed(
        packs, "census", len(COUNT_STATS_COLUMNS)
    )
    batches.append(pack_compressed("census", global_shard, np.hstack(histograms)))

    for length in range(2, order + 1):
        requesters, *partials = unpack_compressed(
            packs, f"context {length}", 2 + _CONTEXT_SUMS
        )
        respond(f"context {length}", requesters, *sum_by_key(*partials))
    return pa.Table.from_batches(batches)


@dataclass(frozen=True)
class Smoothing:
    """Global smoothing parameters. ``discounts`` is indexed by length, then count (capped at 3)."""

    order: int
    min_uses: int
    discounts: np.ndarray
    word_total: int
    unknown: float

    def weights(
        self, packs: pa.Table, sharding: Sharding
    ) -> tuple[WeightLookup, WeightLookup]:
        """Build the context and suffix weight lookups from a shard's counts and responses.

        A word's gain is applied in the window where it is the context. The back-off weight of a
        context that ends in a hot token is applied one window earlier, where it is the suffix.
        """

        def read_responses(
            kind: str, keys: np.ndarray, ngrams: np.ndarray, num_sums: int
        ) -> np.ndarray:
            entries = unpack_compressed(packs, kind, 1 + num_sums)
            key_order = keys.argsort()
            request_order = key_order[
                _argsort_by_shard(sharding.homes(ngrams)[key_order], sharding.shards)
            ]
            response_idx = np.empty_like(request_order)
            response_idx[request_order] = _argsort_by_shard(entries[0], sharding.shards)
            return entries[1:].take(response_idx, axis=1)

        lower_level, *higher_levels = build_ngram_levels(
            unpack_compressed(packs, "ngram", self.order + 1)
        )
        discounted = self._masses(
            1, *read_responses("word", lower_level.keys, lower_level.grams, _WORD_SUMS)
        )
        probabilities = (discounted / self.word_total + self.unknown).astype(np.float32)
        context_terms = self.word_terms(packs)
        suffix_terms = [
            self._own_backoffs(packs, length) for length in range(3, self.order + 1)
        ]
        for length, level in enumerate(higher_levels, start=2):
            inverse, keys, ngrams, sums = _aggregate_contexts(level, self.min_uses)
            is_hot = sharding.is_hot(ngrams[-1])
            hot_contexts = keys[is_hot], ngrams.compress(is_hot, axis=1)
            sums[:, is_hot] = read_responses(
                f"context {length}", *hot_contexts, _CONTEXT_SUMS
            )
            backoffs = self._backoffs(length, *sums)
            discounted = (
                self._masses(length, level.counts, level.uses) / sums[0][inverse]
            )
            backoff_probs = backoffs[inverse] * probabilities[lower_level.suffixes]
            context_terms.append(
                (keys[~is_hot], _to_fixed_point(np.log(backoffs[~is_hot], dtype=float)))
            )
            suffix_terms.append(
                (level.keys, _to_fixed_point(np.log1p(discounted / backoff_probs)))
            )
            lower_level = level
            probabilities = (discounted + backoff_probs).astype(np.float32)
        return WeightLookup(context_terms), WeightLookup(suffix_terms)

    def word_terms(self, packs: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each owned word's log-probability gain over unknown words and back-off weight."""
        keys, *sums = unpack_compressed(packs, "own word", 1 + _WORD_SUMS)
        gains = keys, _to_fixed_point(
            np.log1p(self._masses(1, *sums) / self.word_total / self.unknown)
        )
        return [gains, self._own_backoffs(packs, 2)] if self.order > 1 else [gains]

    def _own_backoffs(
        self, packs: pa.Table, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, *sums = unpack_compressed(
            packs, f"own context {length}", 1 + _CONTEXT_SUMS
        )
        return keys, _to_fixed_point(np.log(self._backoffs(length, *sums), dtype=float))

    def _backoffs(
        self, length: int, totals: np.ndarray, pruned: np.ndarray, *buckets
    ) -> np.ndarray:
        retained_mass = (
            totals - pruned - sum(map(np.multiply, self.discounts[length, 1:], buckets))
        )
        return (1 - retained_mass / totals).astype(np.float32)

    def _masses(self, length: int, counts: np.ndarray, uses: np.ndarray) -> np.ndarray:
        return (counts - self.discounts[length].take(counts, mode="clip")) * (
            uses >= self.min_uses
        )


def _aggregate_contexts(level: NgramLevel, min_uses: int) -> tuple[np.ndarray, ...]:
    """Group n-grams by context using ``distinct``, and stack the resulting sums into one array."""
    counts = level.counts
    keep_mask = level.uses >= min_uses
    buckets = (np.minimum(counts, 3) * keep_mask == bucket for bucket in (1, 2, 3))
    inverse, keys, ngrams, *sums = distinct(
        level.grams[:-1], counts, counts * ~keep_mask, *buckets
    )
    return inverse, keys, ngrams, np.stack(sums)


def _count_histogram(
    length: int, counts: np.ndarray, keep_mask: np.ndarray
) -> np.ndarray:
    bins = 2 * np.minimum(counts, 5) + keep_mask
    _, bins, num_types, totals = sum_by_key(bins, np.ones(len(bins)), counts)
    return np.stack([np.full(len(bins), length), *divmod(bins, 2), num_types, totals])


def _argsort_by_shard(shard_ids: np.ndarray, num_shards: int) -> np.ndarray:
    return shard_ids.astype(np.min_scalar_type(num_shards)).argsort(kind="stable")


def _to_fixed_point(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats / WEIGHT_UNIT).astype(np.int64)
