"""Test the Kneser-Ney model against a reference model, and the quality filter on held-out labels."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dockledger.llm import kneser_ney, packs
from dockledger.llm.compact_packs import pack_compressed, unpack_compressed
from dockledger.llm.jobs import perplexity_quality
from dockledger.llm.quality import score_quality, select_reference_texts
from dockledger.llm.tables import DOCUMENTS, LABELS
from dockledger.llm.words import hash_whitespace_tokens
from tests.llm.support import documents, generate_random_words, read_table
from tests.support import assert_rows_equal, measured


class ReferenceNgramModel:
    def __init__(self, texts: list[str], order: int, min_uses: int):
        self.order = order
        self.uses = Counter()
        self.min_uses = min_uses
        for text in texts:
            self.uses.update(
                ngram[start:] for ngram in self.grams(text) for start in range(order)
            )
        counts = Counter(ngram[1:] for ngram in self.uses if len(ngram) > 1)
        counts.update(
            {
                ngram: frequency
                for ngram, frequency in self.uses.items()
                if len(ngram) == order
            }
        )
        self.following = defaultdict(dict)
        self.discounts = {}
        for ngram, count in counts.items():
            self.following[ngram[:-1]][ngram[-1]] = count
        for length in range(1, order + 1):
            counts_of_counts = Counter(
                count for ngram, count in counts.items() if len(ngram) == length
            )
            self.discounts[length] = kneser_ney.discounts(counts_of_counts)

    def grams(self, text: str) -> list[tuple[str, ...]]:
        tokens = ["<s>"] * (self.order - 1) + text.split() + ["</s>"]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram: tuple[str, ...]) -> float:
        if not ngram:
            return 1 / (len(self.following[()]) + 1)
        counts = self.following.get(ngram[:-1], {})
        backoff_prob = self.probability(ngram[1:])
        discounted_probs = {
            word: (count - self.discounts[len(ngram)][min(count, 3) - 1])
            / sum(counts.values())
            for word, count in counts.items()
            if self.uses[(*ngram[:-1], word)] >= self.min_uses
        }
        return (
            discounted_probs.get(ngram[-1], 0)
            + (1 - sum(discounted_probs.values())) * backoff_prob
        )

    def perplexity(self, text: str) -> float:
        ngram_counts = Counter(self.grams(text))
        log_likelihood = sum(
            count * math.log(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )
        return math.exp(-log_likelihood / ngram_counts.total())


def generate_zipf_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    sizes = [rng.randint(1, 40) for _ in range(count)]
    return [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(size))
        for size in sizes
    ]


def test_computes_discounts_from_counts_of_counts():
    assert kneser_ney.discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert kneser_ney.discounts({1: 100, 2: 50}) == kneser_ney.FALLBACK_DISCOUNTS


@pytest.mark.parametrize(("order", "prune"), [(3, True), (4, False), (1, False)])
def test_perplexities_match_reference_model(spark, monkeypatch, order, prune):
    monkeypatch.setattr(kneser_ney, "COMMON_NGRAMS", 20)
    monkeypatch.setattr(kneser_ney, "PASS_WORDS", 1_000)
    monkeypatch.setattr(kneser_ney, "SCORING_PASSES", 2)
    monkeypatch.setattr(packs, "ENTRIES_PER_SHARD", 1_500)
    train_texts = generate_zipf_texts(150, 1)
    texts = [
        *generate_zipf_texts(30, 2),
        *train_texts[:5],
        "never seen before",
        "w1 w2 w1 " * 30_000,
    ]
    reference_model = ReferenceNgramModel(train_texts, order, min_uses=1 + prune)
    context = ("w1",) * (order - 1)
    words = [*reference_model.following[()], "unknown"]
    assert sum(
        reference_model.probability((*context, word)) for word in words
    ) == pytest.approx(1)

    model = kneser_ney.train(
        documents(spark, enumerate([*train_texts, None, " "])), order, prune
    )
    scored_df = kneser_ney.compute_perplexities(
        documents(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    expected = [reference_model.perplexity(text) for text in texts]
    assert [row.perplexity for row in scored_df.collect()] == pytest.approx(
        expected, rel=1e-6
    )


def test_each_language_has_its_own_threshold(spark):
    rows = [(1, "a b", "en"), (2, "a b", "en"), (3, "a b", "en"), (4, "x y", "en")]
    rows += [(5, "a y", "de"), (6, "x y", "de"), (7, "x y", None)]
    rows += [(8, None, "en"), (9, "", "fr"), (None, "a b", "en"), rows[0]]
    model = kneser_ney.train(documents(spark, rows[:3]))
    scored_df = score_quality(documents(spark, rows), model, keep_percent=50)
    assert_rows_equal(
        scored_df.select("doc_id", "keep"),
        [(n, n in (1, 2, 3, 5, 7)) for n in range(1, 10)],
    )


def test_handles_empty_input_or_training_data(spark):
    model = kneser_ney.train(documents(spark, []))
    assert_rows_equal(
        kneser_ney.compute_perplexities(documents(spark, [(1, "a b")]), model),
        [(1, 2, 1.0)],
    )
    assert score_quality(documents(spark, []), model).isEmpty()


def test_filter_separates_low_and_high_quality_held_out_documents(spark, sample):
    corpus_df = DOCUMENTS.read(spark, sample)
    labels_df = LABELS.read(spark, sample)
    is_held_out = F.col("doc_id") % 3 == 0
    model = kneser_ney.train(
        select_reference_texts(corpus_df, labels_df.where(~is_held_out))
    )
    scored_df = score_quality(corpus_df, model).join(
        labels_df.where(is_held_out), "doc_id"
    )
    keep_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.9 and keep_rates[0] < 0.3


def test_job_scores_every_document(spark, sample):
    scored_pdf = perplexity_quality(spark, sample).toPandas()
    assert sorted(scored_pdf.doc_id) == sorted(
        row["doc_id"] for row in read_table(sample, "documents")
    )
    assert scored_pdf.groupby("lang").keep.mean().between(0.85, 0.88).all()


def test_job_does_not_prune_singleton_ngrams(spark, tmp_path):
    train_texts = list(dict.fromkeys(generate_zipf_texts(60, 1)))
    texts = [*train_texts, *generate_zipf_texts(20, 2)]
    doc_rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    label_rows = [(n, 1, 0) for n in range(len(train_texts))]
    for table, rows in ((DOCUMENTS, doc_rows), (LABELS, label_rows)):
        spark.createDataFrame(rows, table.schema).write.parquet(table.path(tmp_path))

    actual = perplexity_quality(spark, str(tmp_path)).orderBy("doc_id").collect()
    expected = list(
        map(ReferenceNgramModel(train_texts, order=3, min_uses=1).perplexity, texts)
    )
    assert [row.perplexity for row in actual] == pytest.approx(expected, rel=1e-6)


def test_training_and_scoring_shuffle_packed_rows_instead_of_individual_ngrams(spark):
    docs_df = documents(
        spark, [(n, " ".join(generate_random_words(2_000, n))) for n in range(20)]
    )
    with measured(spark) as metrics:
        assert (
            kneser_ney.compute_perplexities(docs_df, kneser_ney.train(docs_df)).count()
            == 20
        )
    assert metrics["shuffled_rows"] < 2_000


def test_shuffle_bytes_per_word_are_bounded(spark):
    rng = random.Random(3)
    words = generate_random_words(3_000, 1)
    docs_df = documents(
        spark, [(n, " ".join(rng.choices(words, k=2_000))) for n in range(100)]
    )
    with measured(spark) as metrics:
        assert (
            kneser_ney.compute_perplexities(docs_df, kneser_ney.train(docs_df)).count()
            == 100
        )
    assert metrics["shuffled_bytes"] < 25 * 200_000


@pytest.mark.parametrize("order", [2, 3])
def test_perplexities_match_reference_model_with_replicated_hot_shards(
    spark, monkeypatch, order
):
    monkeypatch.setattr(kneser_ney, "WINDOWS_PER_COPY", 500)
    monkeypatch.setattr(packs, "ENTRIES_PER_SHARD", 1_500)
    train_texts = generate_zipf_texts(150, 1)
    texts = [*generate_zipf_texts(60, 2), *["quite unknown " * 50] * 20]
    model = kneser_ney.train(documents(spark, enumerate(train_texts)), order)
    input_df = documents(
        spark, [((n - 40) << 40, text) for n, text in enumerate(texts)]
    )
    actual = (
        kneser_ney.compute_perplexities(input_df, model).orderBy("doc_id").collect()
    )
    expected = list(
        map(ReferenceNgramModel(train_texts, order, min_uses=1).perplexity, texts)
    )
    assert [row.n_words for row in actual] == [len(text.split()) for text in texts]
    assert [row.perplexity for row in actual] == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize("copies", [0, 1, 1_000])
def test_compressed_packs_round_trip(copies):
    numbers = np.tile(
        [0, 255, 256, 0xFEFFFF, 0xFF0000, 1 << 24, -1, 2**63 - 1, -(2**63)], copies
    )
    for columns in ([numbers, numbers[::-1]], [numbers & 1]):
        packed_table = pa.table(pack_compressed("numbers", 7, columns))
        assert np.array_equal(
            unpack_compressed(packed_table, "numbers", len(columns)), columns
        )


def test_token_hashes_match_iff_tokens_match():
    permuted_blocks = " ".join(
        "".join(blocks) for blocks in permutations(["a" * 8, "b" * 8, "c" * 8])
    )
    runs = " ".join("a" * size for size in range(1, 40))
    texts = [
        "",
        "One\tone\vÉ é\xa0é 😀\r\n",
        " ",
        "a a\0 \0a \0 \0\0 \x1c",
        permuted_blocks,
        runs,
        runs,
    ]
    hashes, counts = hash_whitespace_tokens(texts)
    words = [text.encode().lower().split() for text in texts]
    assert counts.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes))
    assert len(pairs) == len(set(hashes)) == len(dict(pairs))
