"""Test toxicity scoring and filtering. The insults and surrounding texts are synthetic."""

import random
import zlib

import pytest

from dockledger.llm.jobs import toxic_documents
from dockledger.llm.toxicity import drop_toxic, train_toxicity_model, score_toxicity
from tests.llm.support import documents, generate_random_words, read_table
from tests.support import assert_rows_equal

INSULTS = ["idiot", "nincompoop", "dolt"]
NON_TOXIC_WORDS = [*generate_random_words(300, 1), "idiom", "bolt", "what", "a", "such"]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    texts = [
        rng.choices(NON_TOXIC_WORDS, k=30) + [INSULTS[n % 3]] * (n < 60)
        for n in range(400)
    ]
    texts += [["idiot", "bystander", str(n)] for n in range(10)]
    doc_rows = [
        *enumerate(map(" ".join, texts)),
        (500, None),
        (501, "idiot"),
        (None, "dolt"),
    ]
    label_rows = [(n, int(n < 60 or n >= 400)) for n in range(410)] + [
        (500, 0),
        (501, None),
        (0, 1),
    ]
    return train_toxicity_model(
        documents(spark, doc_rows + doc_rows[:5]), labels(spark, label_rows)
    )


def test_lexicon_includes_insults_but_not_cooccurring_words(model):
    assert sorted(model.terms) == sorted(INSULTS)


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("What an IDIOT!!", True),
        ("such a nincompoop", True),
        ("what an idi0t", True),
        ("what an id!ot", True),
        ("such a ninkompop", True),
        ("such a ninkumpop", False),
        ("an idiom about a bolt", False),
        ('The note read "you idiot" in red.', False),
        ("Somebody called the referee an idiot.", False),
        ("I said you are an idiot.", True),
        ('"Fine" then, idiot, it\'s "fine".', True),
        ("idiot" * 50, False),
    ],
)
def test_flags_misspellings_but_not_quotations(model, text, toxic):
    assert (model.scores(['an open "quote', text, 'you close"'])[1] >= 0.5) == toxic


def test_scores_edge_case_rows_and_preserves_clean_rows(spark, model):
    long_text = " ".join(generate_random_words(100_000, 3))
    clean_rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "fine"),
        (4, "fine"),
        (4, "fine"),
    ]
    input_df = documents(spark, [*clean_rows, (5, f"{long_text} dolt"), (4, "idiot")])
    scored_df = score_toxicity(input_df, model)
    assert_rows_equal(
        scored_df.drop("score"),
        [*((doc_id, 0) for doc_id, _ in clean_rows), (5, 1), (4, 1)],
    )
    assert_rows_equal(
        drop_toxic(input_df, model), documents(spark, clean_rows).collect()
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_downweights_isolated_match_of_term_seen_in_long_clean_texts(spark):
    rng = random.Random(4)
    texts = [
        [*rng.choices(NON_TOXIC_WORDS, k=30), "idiot" if n % 2 else "rubbish"]
        for n in range(80)
    ]
    texts += [[*rng.choices(NON_TOXIC_WORDS, k=900), "rubbish"] for _ in range(8)]
    texts += [rng.choices(NON_TOXIC_WORDS, k=30) for _ in range(400)]
    labels_df = labels(spark, [(n, int(n < 80)) for n in range(len(texts))])
    model = train_toxicity_model(
        documents(spark, enumerate(map(" ".join, texts))), labels_df
    )

    long_text = " ".join(generate_random_words(1_000, 5))
    eval_texts = [
        "such rubbish",
        f"{long_text} rubbish",
        f"{long_text} idiot",
        long_text + " rubbish" * 20,
    ]
    assert (model.scores(eval_texts) >= 0.5).tolist() == [True, False, True, True]


@pytest.mark.parametrize("known", [[], ["Dolt"]])
def test_flags_only_known_terms_without_training_data(spark, known):
    model = train_toxicity_model(documents(spark, []), labels(spark, []), known)
    assert (model.scores(["a d0lt", "an idiot", ""]) >= 0.5).tolist() == [
        bool(known),
        False,
        False,
    ]


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    predictions = toxic_documents(spark, input_dir).toPandas()
    assert predictions.score.between(0, 1).all()
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in predictions.doc_id
    ]
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table(input_dir, "labels")
    }
    predictions["toxic"] = predictions.doc_id.map(true_labels)
    flag_rates = predictions[predictions.held_out].groupby("toxic").predicted.mean()
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01
