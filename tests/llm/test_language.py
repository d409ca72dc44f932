"""Test language identification on synthetic languages built from a few syllables each."""

import random
import zlib

import pytest

from dockledger.llm.jobs import document_languages
from dockledger.llm.language import identify_languages, train_language_profiles
from tests.llm.support import documents, read_table
from tests.support import assert_rows_equal

SYLLABLES = {
    "soft": "la mi no le ma ni lo".split(),
    "hard": "krz brk tsch pf ok ür gst".split(),
    "east": "ра то ни ско ве до жи".split(),
}


def generate_language_text(language: str, word_count: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(word_count)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (n, generate_language_text(language, 200, n), language)
        for n, language in enumerate(SYLLABLES, 1)
    ]
    rows += [
        (7, generate_language_text("soft", 500), None),
        (8, None, "mute"),
        (9, "123", "mute"),
        rows[0],
    ]
    return train_language_profiles(documents(spark, rows))


def collect_language_predictions(spark, profiles, *texts: str) -> list:
    predictions_df = identify_languages(documents(spark, enumerate(texts)), profiles)
    return predictions_df.orderBy("doc_id").collect()


def test_splits_mixed_text_at_language_boundaries(spark, profiles):
    word_counts = {"soft": 20, "hard": 60, "east": 9}
    parts = [
        (language, generate_language_text(language, count))
        for language, count in word_counts.items()
    ]
    text = "😀 " + ". ".join(part for _, part in parts)
    (row,) = collect_language_predictions(spark, profiles, text)
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == parts
    assert row.lang_pred == "hard" and 0.6 < row.score < 0.8


def test_single_foreign_word_forms_span_only_if_script_differs(spark, profiles):
    context = generate_language_text("soft", 20)
    rows = collect_language_predictions(
        spark, profiles, f"{context} krzbrkpf {context}", f"{context} щщщ {context}"
    )
    languages = [[span.lang for span in row.spans] for row in rows]
    assert languages == [["soft"], ["soft", "east", "soft"]]


def test_handles_edge_case_texts(spark, profiles):
    assert profiles.languages == ["east", "hard", "soft"]
    long_text = generate_language_text("hard", 100_000).upper()
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀 ́"),
        (None, "ελληνικά"),
        (5, long_text),
        (5, long_text),
    ]
    predictions_df = identify_languages(documents(spark, rows), profiles).drop("spans")
    undetermined = [(n, "und", 0.0) for n in (1, 2, 3)]
    assert_rows_equal(
        predictions_df.where("doc_id > 0"),
        [*undetermined, (5, "hard", 1.0), (5, "hard", 1.0)],
    )
    assert predictions_df.where("doc_id IS NULL").first().lang_pred in SYLLABLES


def test_handles_empty_input_or_training_data(spark, profiles):
    assert collect_language_predictions(spark, profiles) == []
    empty_profiles = train_language_profiles(documents(spark, []))
    assert_rows_equal(
        collect_language_predictions(spark, empty_profiles, "words"),
        [(0, "und", 0.0, [])],
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table(sample, "documents")
    }
    predictions = document_languages(spark, sample).toPandas()
    assert (
        len(predictions) == len(true_labels) and predictions.score.between(0, 1).all()
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.doc_id.map(true_labels))[
        predictions.held_out
    ].mean() > 0.95
