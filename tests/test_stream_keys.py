"""Tests for streaming deduplication keys and their shuffle cost. All data is synthetic."""

import sys
from collections.abc import Callable
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from dockledger.sources.tables import MANIFEST_ROWS
from dockledger.streaming.records import STORED_COLUMNS, append_records
from dockledger.streaming.totals import refresh_totals
from tests.support import build_arrow_table, assert_rows_equal, build_manifest_lines

JOBS = [refresh_totals, append_records]

PICKUP = ("2024-10-05", "North", "Sharps", "7", "M1")
EDGE_CASE_LINES = [
    (1, 2, *PICKUP),
    (1, 2, *PICKUP),
    (None, None, *PICKUP),
    (1, 2, *PICKUP, ""),
    (1, 3, *PICKUP, None, ""),
    (1, None, "10/31/2024 23:59", " North", "Sharps", "1,200"),
    (1, 4, "9999-12-31", None, "", "-3", " M2"),
    (1, 5, "2024-02-30", "North"),
    (1, 6),
]


@pytest.fixture
def take_in(spark, tmp_path, output):
    """Return a helper that writes lines to a new landing file and runs a job incrementally."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_lines(job: Callable[..., DataFrame], lines: list[tuple]) -> DataFrame:
        path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(build_arrow_table(MANIFEST_ROWS, lines), path)
        return job(spark, str(landing_dir), output)

    return ingest_lines


def get_total_shuffle_bytes(spark: SparkSession) -> int:
    """Return session-wide shuffle write bytes, since streams run outside the caller's job group."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.mark.parametrize("job", JOBS)
def test_shuffle_bytes_per_line_are_below_full_digest_size(spark, take_in, job):
    lines = build_manifest_lines((*PICKUP, f"hauler {n}") for n in range(5_000))
    bytes_before = get_total_shuffle_bytes(spark)
    take_in(job, lines)
    assert 16 < (get_total_shuffle_bytes(spark) - bytes_before) / len(lines) < 32


@pytest.mark.parametrize("job", JOBS)
def test_stream_started_with_full_length_keys_still_deduplicates(
    take_in, monkeypatch, job
):
    with monkeypatch.context() as patch:
        patch.setattr(sys.modules[job.__module__], "with_short_keys", lambda df, _: df)
        expected = take_in(job, EDGE_CASE_LINES).collect()
    assert_rows_equal(take_in(job, EDGE_CASE_LINES), expected)


def test_monthly_totals_deduplicate_edge_case_lines(take_in):
    lines = [*EDGE_CASE_LINES, (2, 2, "1000-1-1"), (2, 3, "1582-10-10")]
    assert take_in(refresh_totals, []).isEmpty()
    take_in(refresh_totals, lines[::2])
    expected = [
        ("1000-01", "nan", "nan", 1, 0),
        ("1582-10", "nan", "nan", 1, 0),
        ("2024-10", "North", "Sharps", 4, 21),
        ("9999-12", "nan", "", 1, -3),
    ]
    assert_rows_equal(take_in(refresh_totals, lines), expected)


def test_edge_case_lines_are_deduplicated_and_stored_with_month(spark, take_in, output):
    assert take_in(append_records, []).isEmpty()
    take_in(append_records, EDGE_CASE_LINES[::2])
    expected = [
        *[(date(2024, 10, 5), "2024-10", "North", "Sharps", 7, "M1")] * 3,
        (date(2024, 10, 31), "2024-10", "North", "Sharps", 0, None),
        (date(9999, 12, 31), "9999-12", "nan", "", -3, " M2"),
    ]
    assert_rows_equal(take_in(append_records, EDGE_CASE_LINES), expected)
    assert spark.read.parquet(f"{output}/records").columns == list(STORED_COLUMNS)
