import pytest

from dockledger import execution
from dockledger.llm.decontamination import (
    compute_contamination,
    remove_contaminated_spans,
    drop_contaminated,
)
from dockledger.llm.duckdb_sql import BENCHMARK_CONTAMINATION
from dockledger.llm.jobs import benchmark_contamination
from dockledger.llm.tables import BENCHMARK
from tests.llm.support import (
    assert_equals_sql,
    documents,
    generate_random_words,
    collect_texts_by_id,
)
from tests.support import assert_rows_equal

BENCHMARK_WORDS = [f"w{n}" for n in range(15)]
BENCHMARK_ROWS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (9, ", ".join(BENCHMARK_WORDS[2:]).upper()),
    (9, "Éclair?"),
    (None, "no id here"),
    (11, "two words"),
    (11, "two words"),
    (12, "?!"),
    (13, None),
]
DOCUMENT_ROWS = [
    (1, "Before: " + " -- ".join(BENCHMARK_WORDS).upper() + "; after."),
    (2, " ".join(BENCHMARK_WORDS[:12])),
    (3, "Éclair éclair ÉCLAIR 😀Éclair"),
    (4, " ".join(["Two", "words", *generate_random_words(38, 1)])),
    (5, " ".join(["Two", "words", *generate_random_words(39, 1)])),
    (6, "No id here"),
    (6, "No id here"),
    (None, "two words two words"),
    (7, None),
    (8, ""),
    (9, " ".join([*generate_random_words(100_000, 2), *BENCHMARK_WORDS[:13]])),
]


@pytest.fixture
def items(spark):
    return spark.createDataFrame(BENCHMARK_ROWS, BENCHMARK.schema)


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_matches_long_short_and_edge_case_benchmark_items(
    spark, items, monkeypatch, configure, broadcast_rows
):
    monkeypatch.setattr(execution, "BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_rows_equal(
        compute_contamination(documents(spark, DOCUMENT_ROWS), items),
        [
            (1, 17, 15, ["10", "9"], True),
            (2, 12, 0, [], False),
            (3, 4, 2, ["9"], True),
            (4, 40, 2, ["11"], True),
            (5, 41, 2, ["11"], False),
            (6, 3, 3, [], True),
            (6, 3, 3, [], True),
            (None, 4, 4, ["11"], True),
            (7, 0, 0, [], False),
            (8, 0, 0, [], False),
            (9, 100_013, 13, ["10"], False),
        ],
    )


def test_drops_contaminated_documents_and_preserves_others(spark, items):
    input_df = documents(spark, DOCUMENT_ROWS)
    result_df = drop_contaminated(input_df, items)
    assert result_df.columns == input_df.columns
    assert_rows_equal(result_df, input_df.filter("doc_id IN (2, 5, 7, 8, 9)").collect())


def test_removes_spans_from_first_to_last_matched_word(spark, items):
    input_df = documents(spark, DOCUMENT_ROWS)
    result_df = remove_contaminated_spans(input_df, items)
    assert result_df.columns == input_df.columns
    assert collect_texts_by_id(result_df) == dict(DOCUMENT_ROWS) | {
        1: "Before: ; after.",
        3: " éclair  😀Éclair",
        4: " ".join(["", *generate_random_words(38, 1)]),
        5: " ".join(["", *generate_random_words(39, 1)]),
        6: "",
        None: " ",
        9: " ".join([*generate_random_words(100_000, 2), ""]),
    }


def test_handles_empty_documents_or_benchmark(spark, items):
    assert compute_contamination(documents(spark, []), items).isEmpty()
    assert_rows_equal(
        compute_contamination(documents(spark, DOCUMENT_ROWS[:1]), items.limit(0)),
        [(1, 17, 0, [], False)],
    )


def test_job_matches_reference_sql(spark, sample):
    assert_equals_sql(
        benchmark_contamination(spark, sample), BENCHMARK_CONTAMINATION, sample
    )
