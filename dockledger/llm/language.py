"""Language identification for whole texts and for spans of mixed-language texts.

A word's script determines its candidate languages. Each candidate is scored with naive Bayes over
the word and its character n-grams. The Viterbi algorithm then labels all words, with a penalty for
every language switch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.errors import InputError
from dockledger.llm.arrays import (
    MULTIPLIER,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from dockledger.llm.documents import (
    CHUNK_BYTES,
    broadcast_model,
    map_texts,
    iter_text_chunks,
)
from dockledger.llm.viterbi import viterbi_decode
from dockledger.llm.words import Words, letters

UNDETERMINED = "und"

# The first code point of each run of Unicode blocks that belong to one script.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "other",
    0x0750: "Arabic",
    0x0780: "other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "other",
    0x1780: "Khmer",
    0x1800: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "other",
    0x3400: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "other",
    0x20000: "Han",
}
SCRIPTS, _SCRIPT_OF_RANGE = np.unique(list(SCRIPT_RANGES.values()), return_inverse=True)

# A language is a candidate for a script if at least this fraction of its words use that script.
SCRIPT_SHARE = 0.02
MAX_NGRAM_LENGTH = 3

# Feature hashing uses the largest bit width that keeps the model within ``MODEL_CELLS`` weights.
MODEL_CELLS = 1 << 22
FEATURE_BITS = range(10, 19)

# Scores are integers in units of 1/16 nat. Each word's evidence is capped at ``WORD_EVIDENCE`` nats.
UNIT = 16
WORD_EVIDENCE = 8


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashed-feature log-probabilities and candidate scripts for each language."""

    languages: list[str]
    bits: int
    weights: np.ndarray
    candidates: np.ndarray

    def word_scores(self, words: Words, ruled_out: int) -> np.ndarray:
        """Score each word in every language, relative to its most likely language."""
        distinct_indices, inverse = words.distinct()
        features, feature_counts = _extract_features(words, distinct_indices, self.bits)
        starts = lengths_to_offsets(feature_counts)[:-1]
        log_likelihoods = np.stack(
            [np.add.reduceat(row.take(features), starts) for row in self.weights]
        )
        is_candidate = self.candidates[:, _detect_scripts(words, distinct_indices)]
        log_likelihoods -= log_likelihoods.max(
            axis=0, where=is_candidate, initial=-np.inf
        )
        # Scale down because n-grams of different lengths count the same evidence several times.
        scores = np.rint(
            UNIT * np.maximum(log_likelihoods / MAX_NGRAM_LENGTH, -WORD_EVIDENCE)
        )
        return (
            np.where(is_candidate, scores, ruled_out)
            .astype(np.int16)
            .take(inverse, axis=1)
        )


def train_language_profiles(documents: DataFrame) -> LanguageProfiles:
    """Train profiles on all texts with a non-null ``lang``. Rows are not deduplicated."""
    examples = documents.select("text", "lang").filter(F.col("lang").isNotNull())
    max_languages = MODEL_CELLS >> FEATURE_BITS[0]
    languages = sorted(
        row.lang for row in examples.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise InputError(
            f"lang has over {max_languages} values, so it cannot be a column of languages"
        )
    bits = max(bits for bits in FEATURE_BITS if len(languages) << bits <= MODEL_CELLS)
    shape = (len(languages), (1 << bits) + len(SCRIPTS))

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(shape[0] * shape[1], np.int64)
        for chunk, texts in iter_text_chunks(batches):
            words = Words(texts, letters)
            language_ids = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()[
                words.owners
            ]
            distinct_indices, inverse = words.distinct(language_ids)
            word_counts = np.bincount(inverse)
            row_offsets = language_ids[distinct_indices] * shape[1]
            features, feature_counts = _extract_features(words, distinct_indices, bits)
            np.add.at(
                partial_counts,
                row_offsets.repeat(feature_counts) + features,
                word_counts.repeat(feature_counts),
            )
            np.add.at(
                partial_counts,
                row_offsets + (1 << bits) + _detect_scripts(words, distinct_indices),
                word_counts,
            )
        flat_indices = np.flatnonzero(partial_counts)
        yield pa.record_batch(
            {"cell": flat_indices, "uses": partial_counts[flat_indices]}
        )

    totals = (
        examples.mapInArrow(count_features, "cell bigint, uses bigint")
        .groupBy("cell")
        .sum("uses")
    )
    flat_indices, counts = (column.to_numpy() for column in totals.toArrow().columns)
    count_matrix = np.zeros(shape)
    count_matrix.flat[flat_indices] = counts
    return _build_profiles(languages, count_matrix, bits)


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 12.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for every row.

    A span has ``start``, ``end`` (in code points, exclusive) and ``lang``. ``lang_pred`` is the
    language whose spans cover the most letters, with ties broken by name. ``score`` is its fraction
    of the letters times the probability that they are in that language. ``switch_penalty`` is in
    nats.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Rows are classified independently, regardless of their ids.
    """
    if not 0 <= switch_penalty <= 500:
        raise ValueError("switch_penalty must be from 0 to 500")
    broadcast_profiles = broadcast_model(documents.sparkSession, profiles)
    return map_texts(
        documents,
        lambda texts: _predict_languages(
            texts, broadcast_profiles.value, round(UNIT * switch_penalty)
        ),
        "lang_pred string, score double, spans array<struct<start:bigint,end:bigint,lang:string>>",
        limit=min(CHUNK_BYTES, 16 * CHUNK_BYTES // len(profiles.languages or [0])),
    )


def _build_profiles(
    languages: list[str], count_matrix: np.ndarray, bits: int
) -> LanguageProfiles:
    has_data = count_matrix.any(axis=1)
    feature_counts, script_counts = np.split(
        count_matrix[has_data], [1 << bits], axis=1
    )
    frequencies = feature_counts / feature_counts.sum(axis=1, keepdims=True)
    # Smooth towards the mean of all languages so that an unseen feature favours none of them.
    smoothed = (
        frequencies + 0.01 * frequencies.sum(axis=0) / max(len(frequencies), 1) + 1e-9
    )
    candidates = script_counts >= SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    candidates |= ~candidates.any(axis=0)
    names = [
        language for language, is_trained in zip(languages, has_data) if is_trained
    ]
    return LanguageProfiles(
        names, bits, np.log(smoothed).astype(np.float32), candidates
    )


def _detect_scripts(words: Words, word_indices: np.ndarray) -> np.ndarray:
    first_letters = words.letters[words.starts[word_indices]]
    return _SCRIPT_OF_RANGE[
        np.searchsorted(list(SCRIPT_RANGES), first_letters, side="right") - 1
    ]


def _extract_features(
    words: Words, word_indices: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of the selected words and the feature count per word.

    Features are the character n-grams ending at each letter and at the end-of-word marker. The
    unigram containing only that marker is replaced by the hash of the whole word.
    """
    lengths = words.lengths[word_indices] + 1
    code_points = words.letters[
        concat_ranges(words.starts[word_indices], lengths)
    ].astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    ngrams = np.empty((len(code_points), MAX_NGRAM_LENGTH), np.int64)
    prefix_hashes = np.zeros(len(code_points), np.int64)
    for prefix_length in range(MAX_NGRAM_LENGTH):
        ngrams[:, prefix_length] = hashes = (prefix_hashes + code_points) * MULTIPLIER
        prefix_hashes = np.roll(hashes ^ (hashes >> 32), 1)
        prefix_hashes[offsets[:-1]] = (prefix_length + 1) << 32
    ngrams[offsets[1:] - 1, 0] = words.hashes[word_indices]
    return (ngrams.ravel() >> (64 - bits)) + (
        1 << (bits - 1)
    ), lengths * MAX_NGRAM_LENGTH


def _predict_languages(
    texts: list[str], profiles: LanguageProfiles, penalty: int
) -> tuple:
    words = Words(
        [text if any(map(str.isalpha, text)) else "" for text in texts], letters
    )
    if not (len(words) and profiles.languages):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
    scores = profiles.word_scores(words, ruled_out=-2 * penalty - UNIT * WORD_EVIDENCE)
    labels = viterbi_decode(scores, words.firsts, penalty)
    text_indices = words.owners

    span_starts, span_lengths = find_runs(text_indices, labels)
    span_text_indices = text_indices[span_starts]
    span_labels = labels[span_starts]
    letter_counts = np.zeros((len(texts), len(scores)))
    np.add.at(
        letter_counts,
        (span_text_indices, span_labels),
        np.add.reduceat(words.lengths, span_starts),
    )
    top_labels = letter_counts.argmax(axis=1)

    is_top_label = span_labels == top_labels[span_text_indices]
    log_likelihoods = np.zeros(letter_counts.shape)
    span_scores = np.add.reduceat(scores, span_starts, axis=1, dtype=np.int64).T
    np.add.at(
        log_likelihoods,
        span_text_indices[is_top_label],
        span_scores[is_top_label] / UNIT,
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    probability = odds[np.arange(len(texts)), top_labels] / odds.sum(axis=1)
    coverage = letter_counts.max(axis=1) / np.maximum(letter_counts.sum(axis=1), 1)

    names = pa.array(profiles.languages)
    text_offsets = words.origins[span_text_indices]
    bounds = (
        words.starts[span_starts] - text_offsets,
        words.ends[span_starts + span_lengths - 1] - text_offsets,
    )
    spans = pa.StructArray.from_arrays(
        [*bounds, names.take(span_labels)], ["start", "end", "lang"]
    )
    predicted = pc.if_else(words.counts > 0, names.take(top_labels), UNDETERMINED)
    span_counts = np.bincount(span_text_indices, minlength=len(texts))
    return predicted, coverage * probability, to_list_array(spans, span_counts)
