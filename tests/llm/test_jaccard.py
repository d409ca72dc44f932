import itertools
import random
from collections import Counter

import pytest

from dockledger.llm import jaccard, packs
from dockledger.llm.duckdb_sql import NEAR_DUPLICATES
from dockledger.llm.jobs import near_duplicates
from tests import brute_force
from tests.llm.support import assert_equals_sql, documents, generate_random_words
from tests.support import assert_rows_equal

LONG_DOCUMENT_WORDS = generate_random_words(100_000, 1)
EDGE_CASE_ROWS = [
    (-5, "One two"),
    (1, " one\tTWO\n"),
    (2, "one two é"),
    (3, "one two É"),
    (4, None),
    (5, ""),
    (6, " \n"),
    (7, " ".join(LONG_DOCUMENT_WORDS)),
    (7, " ".join(LONG_DOCUMENT_WORDS)),
    (8, " ".join(LONG_DOCUMENT_WORDS[500:])),
    (None, "one two"),
    # Sharing 16 of 20 shingles exactly meets the 80% threshold; 15 of 20 falls below it.
    (9, " ".join(generate_random_words(24, 2))),
    (10, " ".join(generate_random_words(20, 2))),
    (11, " ".join(generate_random_words(24, 3))),
    (12, " ".join(generate_random_words(19, 3))),
]


def test_handles_edge_cases_and_threshold_boundary(spark):
    assert_rows_equal(
        jaccard.find_similarity_components(documents(spark, EDGE_CASE_ROWS)),
        [
            *((doc_id, 1, -5, 1) for doc_id in (-5, 1)),
            *((doc_id, 1, doc_id, 0) for doc_id in (2, 3)),
            *((doc_id, 0, doc_id, 0) for doc_id in (4, 5, 6)),
            (7, 99_996, 7, 1),
            (8, 99_496, 7, 1),
            (9, 20, 9, 1),
            (10, 16, 9, 1),
            (11, 20, 11, 0),
            (12, 15, 12, 0),
        ],
    )


def test_keeps_one_unchanged_row_per_component(spark):
    result_df = jaccard.drop_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    expected = [row for row in dict(EDGE_CASE_ROWS).items() if row[0] not in (1, 8, 10)]
    assert_rows_equal(result_df, documents(spark, expected).collect())


def test_empty_input_returns_empty_result(spark):
    assert jaccard.find_similarity_components(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("size", "percent"), [(3, 70), (1, 50)])
def test_near_duplicates_across_many_cells_match_brute_force(
    spark, monkeypatch, size, percent
):
    monkeypatch.setattr(jaccard, "CELL_LOAD", 3_000)
    monkeypatch.setattr(packs, "ENTRIES_PER_SHARD", 2_000)
    rng = random.Random(4)
    texts = [
        generate_random_words(rng.randint(5, 60), seed) + generate_random_words(8, -1)
        for seed in range(20, 32)
    ]
    while len(texts) < 400:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = str(rng.randrange(300))
        texts.append(words)
    rng.shuffle(texts)

    shingle_sets = [
        {*zip(*(words[offset:] for offset in range(size)))} for words in texts
    ]
    edges = [
        (i, j)
        for i, j in itertools.combinations(range(len(shingle_sets)), 2)
        if 100 * len(shingle_sets[i] & shingle_sets[j])
        >= percent * len(shingle_sets[i] | shingle_sets[j])
    ]
    components = brute_force.find_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(itertools.chain(*edges))
    input_df = documents(spark, enumerate(map(" ".join, texts)))
    assert_rows_equal(
        jaccard.find_similarity_components(input_df, size, percent),
        [
            (doc_id, len(shingles), min(components[doc_id]), degrees[doc_id])
            for doc_id, shingles in enumerate(shingle_sets)
        ],
    )


def test_job_matches_reference_sql(spark, sample):
    assert_equals_sql(near_duplicates(spark, sample), NEAR_DUPLICATES, sample)
