"""Count the word n-grams of a corpus, including the continuation counts for Kneser-Ney smoothing.

Each text is padded with start markers and one end marker. Only the highest-order n-grams are
shuffled: they are pre-aggregated within each task and sharded by their second-to-last token. Each
shard derives their suffixes and contexts, so its counts are complete for every order except
unigrams. A hot token is salted with the next token to spread its n-grams over all shards, which
leaves its context counts partial.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.execution import Materializer
from dockledger.llm.arrays import (
    MULTIPLIER,
    mix,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from dockledger.llm.compact_packs import pack_compressed
from dockledger.llm.documents import iter_text_chunks
from dockledger.llm.packs import PACK_SCHEMA
from dockledger.llm.words import hash_whitespace_tokens

START, END, FIRST_CODE = 1, 2, 3

# Batch entries from several chunks to avoid producing many tiny packs.
_ENTRIES_PER_BATCH = 400_000


class NgramLevel(NamedTuple):
    """A shard's distinct n-grams of one order, with one row of ``grams`` per token position.

    ``counts`` holds raw frequencies (``uses``) at the highest order, and continuation counts (the
    number of distinct preceding tokens) at lower orders. ``suffixes`` maps each n-gram of the next
    higher order to the index of its suffix in this level.
    """

    suffixes: np.ndarray
    keys: np.ndarray
    grams: np.ndarray
    counts: np.ndarray
    uses: np.ndarray


@dataclass(frozen=True)
class Sharding:
    """Converts texts to n-grams and assigns each n-gram to a shard.

    ``common`` holds an index of word hashes in descending frequency order. An indexed word's token
    is its position plus ``FIRST_CODE``; any other word's token is its hash.
    """

    shards: int
    common: Broadcast

    @property
    def hot_tokens(self) -> int:
        """Hot token cutoff: the markers plus one word per shard. Rarer words cannot fill a shard."""
        return FIRST_CODE + self.shards

    def is_hot(self, tokens: np.ndarray) -> np.ndarray:
        return tokens.view(np.uint64) < self.hot_tokens

    def homes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard. A unigram is co-located with the n-grams that continue it."""
        shard_keys = ngrams[-2:][0]
        return extended(shard_keys, ngrams[-1] * self.is_hot(shard_keys)) % self.shards

    def windows(
        self, texts: list[str], size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all windows of ``size`` tokens, and each text's first window index and word count.

        A text has two more windows than words: the first is all start markers, and the last
        contains the end marker.
        """
        hashes, word_counts = hash_whitespace_tokens(texts)
        ranks = self.common.value.get_indexer(hashes)
        offsets = lengths_to_offsets(word_counts + size + 1)
        tokens = np.full(offsets[-1], START)
        starts = offsets[:-1]
        tokens[concat_ranges(starts + size, word_counts)] = np.where(
            ranks < 0, hashes, ranks + FIRST_CODE
        )
        tokens[offsets[1:] - 1] = END
        return sliding_window_view(tokens, size).T, starts, word_counts


def find_frequent_words(
    texts: DataFrame, max_words: int, materialize: Materializer
) -> pd.Index:
    """Return the hashes of the most frequent words, among those seen more than twice in a batch."""

    def count_repeated_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for hashes in coalesce_entries(
            hash_whitespace_tokens(chunk)[0] for _, chunk in iter_text_chunks(batches)
        ):
            hashes.sort()
            starts, counts = find_runs(hashes)
            yield pa.record_batch(
                {"word": hashes[starts[counts > 2]], "uses": counts[counts > 2]}
            )

    by_word = texts.mapInArrow(
        count_repeated_words, "word bigint, uses bigint"
    ).groupBy("word")
    sort_keys = F.desc("uses"), "word"
    top_words = materialize(
        by_word.agg(F.sum("uses").alias("uses")).orderBy(*sort_keys).limit(max_words)
    )
    return pd.Index(
        top_words.orderBy(*sort_keys).select("word").toArrow()["word"].to_numpy()
    )


def count_top_order_ngrams(
    texts: DataFrame, order: int, sharding: Sharding
) -> DataFrame:
    """Return packs of the n-grams of ``order`` tokens with their per-batch frequencies."""

    def extract_ngrams(chunk: list[str]) -> np.ndarray:
        windows, starts, word_counts = sharding.windows(chunk, order)
        return take_ngrams(
            windows,
            concat_ranges(starts + 1, np.where(word_counts > 0, word_counts + 1, 0)),
        )

    def pack_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams in coalesce_entries(
            extract_ngrams(chunk) for _, chunk in iter_text_chunks(batches)
        ):
            group_ids, _, ngrams = distinct(ngrams)
            yield pack_compressed(
                "ngram", sharding.homes(ngrams), [*ngrams, np.bincount(group_ids)]
            )

    return texts.mapInArrow(pack_by_shard, PACK_SCHEMA)


def build_ngram_levels(entries: np.ndarray) -> list[NgramLevel]:
    """Build the levels for one shard of ``count_top_order_ngrams`` from suffixes, unigrams first."""
    ngrams = entries[:-1]
    counts = entries[-1]
    frequencies = entries[-1]
    levels = []
    while len(ngrams):
        levels.append(level := NgramLevel(*distinct(ngrams, counts, frequencies)))
        ngrams = level.grams[1:]
        counts = np.ones(len(level.keys))
        frequencies = level.uses
    return levels[::-1]


def coalesce_entries(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate entry arrays along their last axis into batches large enough to pack."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        if (size := size + part.shape[-1]) >= _ENTRIES_PER_BATCH:
            batch, buffer, size = np.hstack(buffer), [], 0
            yield batch
    if buffer:
        yield np.hstack(buffer)


def take_ngrams(ngrams: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return np.stack([tokens.take(indices) for tokens in ngrams])


def extended(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the hash keys of n-grams extended by one token."""
    return mix(keys * MULTIPLIER + tokens)


def ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return the hash key of each n-gram. A unigram's key is the token itself."""
    return reduce(extended, ngrams)


def distinct(ngrams: np.ndarray, *value_columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Apply ``sum_by_key`` to n-grams, returning group ids, keys, distinct n-grams and sums."""
    group_ids, keys, *sums = sum_by_key(ngram_keys(ngrams), *value_columns)
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    return group_ids, keys, take_ngrams(ngrams, unique_indices), *sums


def sum_by_key(keys: np.ndarray, *value_columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each key's group id, the distinct keys, and the per-key sums of each value column."""
    group_ids, keys = pd.factorize(keys)
    return (
        group_ids,
        keys,
        *(np.bincount(group_ids, values).astype(np.int64) for values in value_columns),
    )
