"""Toxicity scoring based on fuzzy matches of abusive terms and their surrounding context."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pandas as pd

from dockledger.llm.lexicon import Lexicon
from dockledger.llm.words import Words, letters_and_digits

# Characters that replace a letter inside an obfuscated word, as in "id!ot".
OBFUSCATION_CHARS = "!*@$"

QUOTATION_MARKS = "\"'“”„‘’‚«»‹›「」『』"

# English, German, French and Spanish cue words for direct address and for reported speech.
SECOND_PERSON_CUES = "you your yourself du dich dein deine tu toi vous tú eres usted"
REPORTED_SPEECH_CUES = (
    "said says wrote called calling quote quoted word term slur "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra"
)

# Maximum distance, in words, from a term to a cue word and to a quotation mark.
CUE_WINDOW = 4
QUOTE_WINDOW = 12

# Only a text's strongest hits are scored, so that weak hits do not accumulate in long texts.
COMBINED_HITS = 3

# Hits count as sparse when a text has more than this many words per hit.
STRAY_WORDS = 200


class Context(IntEnum):
    QUOTED = 0
    PLAIN = 1
    ADDRESSED = 2


def tokenise_words(texts: Sequence[str]) -> Words:
    return Words(texts, letters_and_digits, OBFUSCATION_CHARS)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with weights for how strongly each term indicates toxicity.

    ``strengths`` holds a probability per term and edit distance, which is scaled by the factor for
    the hit's ``Context``. ``innocent`` is an allowlist of hashes of benign words resembling a term.
    ``stray_odds`` scales the odds of a text with few hits for its length, and ``background`` is the
    score of a text with no hits.
    """

    terms: list[str]
    lexicon: Lexicon
    strengths: np.ndarray
    innocent: np.ndarray
    context_factors: tuple[float, ...] = (1.0,) * len(Context)
    stray_odds: float = 1.0
    background: float = 0.0

    def hits(self, texts: Sequence[str]) -> pd.DataFrame:
        """Return one row per word that fuzzy-matches a term.

        Rows have the ``classify_contexts`` columns plus the ``term``, ``edits`` and ``strength``
        of the best match.
        """
        words = tokenise_words(texts)
        unique_indices, word_ids = words.distinct()
        matches = self.lexicon.near(words, unique_indices)
        not_allowlisted = ~np.isin(
            words.hashes[unique_indices[matches.words]], self.innocent
        )
        strengths = self.strengths[matches.terms, matches.edits] * not_allowlisted

        best_match = np.full(len(unique_indices), -1)
        ranked = np.lexsort((matches.terms, -strengths, matches.edits > 0))
        ranked = ranked[strengths[ranked] > 0]
        matched_ids, first_indices = np.unique(matches.words[ranked], return_index=True)
        best_match[matched_ids] = ranked[first_indices]

        positions = np.flatnonzero(best_match[word_ids] >= 0)
        match_indices = best_match[word_ids[positions]]
        return classify_contexts(words, positions).assign(
            term=matches.terms[match_indices],
            edits=matches.edits[match_indices],
            strength=strengths[match_indices],
        )

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's toxicity probability from its strongest hits and the background rate."""
        hits = self.hits(texts)
        hits["doubt"] = 1 - hits.strength * np.take(self.context_factors, hits.context)
        top_hits = hits.sort_values("doubt").groupby("text").head(COMBINED_HITS)
        clean_prob = np.ones(len(texts))
        np.multiply.at(clean_prob, top_hits.text.to_numpy(), top_hits.doubt.to_numpy())

        density = np.bincount(
            hits.text, hits.strength / hits.words, minlength=len(texts)
        )
        toxic_weight = (1 - clean_prob) * np.where(
            density < 1 / STRAY_WORDS, self.stray_odds, 1
        )
        return 1 - (1 - self.background) * clean_prob / (clean_prob + toxic_weight)


def classify_contexts(words: Words, positions: np.ndarray) -> pd.DataFrame:
    """Return the ``text`` index, text length in ``words`` and ``context`` for each word position.

    Enclosing quotation marks take precedence over second-person cues, which in turn take
    precedence over reported-speech cues.
    """
    text_indices = np.searchsorted(words.firsts, positions, side="right") - 1
    first_word = words.firsts[text_indices]
    last_word = words.firsts[text_indices + 1] - 1
    window_positions = positions[:, None] + np.arange(-CUE_WINDOW, CUE_WINDOW + 1)
    window = words.hashes[
        window_positions.clip(first_word[:, None], last_word[:, None])
    ]
    is_addressed = np.isin(window, tokenise_words([SECOND_PERSON_CUES]).hashes).any(
        axis=1
    )
    is_reported = np.isin(
        window[:, :CUE_WINDOW], tokenise_words([REPORTED_SPEECH_CUES]).hashes
    ).any(axis=1)

    quotes = words.places_of(QUOTATION_MARKS)
    is_apostrophe = (words.letters[quotes - 1] != 0) & (words.letters[quotes + 1] != 0)
    quotes = np.concatenate(([0], quotes[~is_apostrophe], [len(words.codes) - 1]))
    next_quote = np.searchsorted(quotes, words.starts[positions])
    opening = quotes[next_quote - 1]
    closing = quotes[next_quote]
    is_quoted = (
        (opening >= words.origins[text_indices])
        & (closing < words.origins[text_indices + 1] - 1)
        & (words.letters[opening + 1] != 0)
        & (words.letters.take(closing + 1, mode="clip") == 0)
        & (positions - np.searchsorted(words.starts, opening) <= QUOTE_WINDOW)
        & (np.searchsorted(words.starts, closing) - positions <= QUOTE_WINDOW + 1)
    )
    choices = [Context.QUOTED, Context.ADDRESSED, Context.QUOTED]
    contexts = np.select([is_quoted, is_addressed, is_reported], choices, Context.PLAIN)
    return pd.DataFrame(
        {"text": text_indices, "words": words.counts[text_indices], "context": contexts}
    )
