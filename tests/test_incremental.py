"""Stored tables end up the same however their loads are cut, ordered, repeated or interrupted."""

from datetime import datetime
from pathlib import Path

import pytest

from dockledger.incremental import current_lines, facility_index, monthly_records
from dockledger.operators.records import RECORD_COLUMNS
from dockledger.plans import duckdb_sql
from dockledger.plans.history import jobs
from dockledger.sources import store
from dockledger.sources.store import Draft, get_current_version
from dockledger.sources.tables import BIOWASTE_LOG, DELIVERIES, MANIFEST_ROWS, OR_CASES
from tests.support import (
    build_arrow_table,
    assert_equals_sql,
    log_rows,
    build_manifest_lines,
)

STATEMENTS = duckdb_sql.build_statements()


@pytest.fixture
def frame(spark):
    return lambda table, rows: spark.createDataFrame(
        build_arrow_table(table, rows), table.schema
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.current_records_upsert,
        jobs.records_month_refresh,
        jobs.efficiency_series_upsert,
    ],
)
def test_running_a_backfill_again_changes_nothing(spark, odd, output, job):
    job(spark, odd, output)
    assert_equals_sql(job(spark, odd, output), STATEMENTS[job.__name__], odd)


@pytest.mark.parametrize(
    "job", [jobs.current_records_upsert, jobs.efficiency_series_upsert]
)
def test_a_backfill_resumes_after_a_stop(spark, odd, output, monkeypatch, job):
    commit = Draft.commit

    def stop_at_the_second(draft, **facts):
        if draft.base.number == 1:
            raise KeyboardInterrupt
        return commit(draft, **facts)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Draft, "commit", stop_at_the_second)
        job(spark, odd, output)
    assert_equals_sql(job(spark, odd, output), STATEMENTS[job.__name__], odd)


def test_a_file_is_replaced_removed_and_restored(spark, frame, output, monkeypatch):
    monkeypatch.setattr(store, "MERGED_PARTS", 4)
    lines = frame(MANIFEST_ROWS, [(delivery_id, 2) for delivery_id in range(1, 6)])

    def land(delivery_id: int, day: int, removed: bool = False) -> list[int]:
        delivery = (delivery_id, "a.xlsx", datetime(2026, 1, day), removed)
        current_lines.apply_deliveries(lines, frame(DELIVERIES, [delivery]), output)
        current = current_lines.read_current_lines(spark, output)
        return [row.delivery_id for row in current.collect()]

    assert land(2, day=5) == [2]
    assert land(5, day=4) == [2]
    assert land(3, day=5) == [3]
    assert land(4, day=6, removed=True) == []
    assert land(3, day=5) == []
    assert land(1, day=7) == [1]
    assert get_current_version(spark, output).table(current_lines.LINES).count() == 1


def test_a_late_record_leaves_the_files_of_other_months_untouched(spark, frame, output):
    def files() -> set[tuple]:
        return {
            (path, path.stat().st_mtime_ns) for path in Path(output).glob("*/*.parquet")
        }

    first = [("2024-01-05", "A", "B", "1"), ("2024-02-05", "A", "B", "2")]
    monthly_records.load_lines(
        frame(MANIFEST_ROWS, build_manifest_lines(first)), output, "first"
    )
    before = files()
    second = build_manifest_lines(
        [*first, ("2024-01-05", "A ", "B", "1")], delivery_id=2
    )
    monthly_records.load_lines(frame(MANIFEST_ROWS, second), output, "second")

    assert before < files()
    assert {path.parent.name for path, _ in files() - before} == {"month_year=2024-01"}
    assert monthly_records.read_monthly_records(spark, output).count() == 3


def test_a_partly_written_load_is_completed_and_not_doubled(spark, odd, output):
    lines = MANIFEST_ROWS.read(spark, odd)
    monthly_records.load_lines(lines.filter("row_no < 9"), output, "load")
    monthly_records.load_lines(lines, output, "load")
    stored = monthly_records.read_monthly_records(spark, output).select(*RECORD_COLUMNS)
    assert_equals_sql(stored, STATEMENTS["waste_records"], odd)


def test_early_rows_count_once_the_other_log_has_their_period(spark, frame, output):
    def merge(name: str, pounds: list[str], hours: list[str]) -> list[tuple]:
        biowaste = frame(
            BIOWASTE_LOG, log_rows(("2024", "May", cell) for cell in pounds)
        )
        cases = frame(OR_CASES, log_rows(("2024", "May", cell) for cell in hours))
        facility_index.merge_logs(biowaste, cases, output, name)
        return [
            row[-2:]
            for row in facility_index.read_facility_index(spark, output).collect()
        ]

    # A row's id is its place in the list, so these loads overlap.
    assert merge("first", ["10", "10"], []) == []
    assert merge("second", [], ["7"]) == [(2, "inserted")]
    assert merge("second", ["10", "10"], ["7"]) == [(2, "inserted")]
    assert merge("empty", [], []) == [(2, "unchanged")]
    assert merge("third", ["10", "10", "0"], []) == [(2, "updated")]
    assert merge("fourth", ["10", "10", "0", "10"], ["7"]) == [(3, "updated")]
