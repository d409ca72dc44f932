"""Streams equal their batch counterparts, across batches, restarts and crashes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dockledger.operators.records import MONTH_SITE_CLASS, aggregate_records
from dockledger.plans.ingest.jobs import load_report, waste_workbook_ingest
from dockledger.plans.inputs import load_records
from dockledger.plans.surgical.jobs import surgical_efficiency
from dockledger.sources import store
from dockledger.sources.publications import SERIES
from dockledger.sources.store import Draft, get_current_version
from dockledger.sources.tables import (
    BIOWASTE_LOG,
    DELIVERIES,
    MANIFEST_ROWS,
    OR_CASES,
    WORKBOOKS,
)
from dockledger.streaming.efficiency import refresh_efficiency
from dockledger.streaming.freshness import refresh_site_status
from dockledger.streaming.records import STORED_COLUMNS, append_records
from dockledger.streaming.totals import (
    MONTH_CLASS,
    read_totals,
    refresh_totals,
    refresh_workbook_totals,
)
from tests.support import (
    LANDED_AT,
    build_arrow_table,
    assert_rows_equal,
    read_published_json,
    read_rows,
)
from tests.xlsx_writer import workbook


@pytest.fixture
def land(tmp_path):
    """Adds one file of rows to a table's landing folder, and returns that folder."""

    def add(table, rows, modified: int | None = None) -> str:
        folder = Path(table.path(str(tmp_path)))
        folder.mkdir(exist_ok=True)
        path = folder / f"{len(list(folder.iterdir()))}.parquet"
        pq.write_table(build_arrow_table(table, rows), tmp_path / "unfinished")
        (tmp_path / "unfinished").rename(path)
        if modified:
            os.utime(path, (modified, modified))
        return str(folder)

    return add


def split_into_overlapping_batches(rows: list) -> list[list]:
    return [rows[start::3] + rows[:50] for start in range(3)]


def test_totals_and_records_ignore_repeats_across_restarts(
    spark, odd, land, output, monkeypatch
):
    monkeypatch.setattr(store, "MERGED_PARTS", 3)
    *early, late = split_into_overlapping_batches(read_rows(MANIFEST_ROWS, odd))

    def run(landing: str) -> list:
        jobs = (refresh_totals, append_records)
        return [
            job(spark, landing, f"{output}/{job.__name__}", files_per_batch=1)
            for job in jobs
        ]

    run([land(MANIFEST_ROWS, rows) for rows in early][0])
    totals, records = run(land(MANIFEST_ROWS, late, modified=86_400))

    expected = load_records(spark, odd)
    assert_rows_equal(totals, aggregate_records(expected, MONTH_SITE_CLASS).collect())
    assert_rows_equal(records, expected.select(*STORED_COLUMNS).collect())


@pytest.mark.parametrize("after_commit", [False, True])
def test_a_crash_neither_loses_nor_doubles_a_batch(
    spark, odd, land, output, monkeypatch, after_commit
):
    for rows in split_into_overlapping_batches(read_rows(MANIFEST_ROWS, odd)):
        landing = land(MANIFEST_ROWS, rows)
    commit = Draft.commit

    def crash_in_the_second_batch(draft, batch_id):
        if batch_id == 0 or after_commit:
            commit(draft, batch_id=batch_id)
        if batch_id == 1:
            raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Draft, "commit", crash_in_the_second_batch)
        refresh_totals(spark, landing, output, files_per_batch=1)
    totals = refresh_totals(spark, landing, output, files_per_batch=1)
    assert_rows_equal(
        totals, aggregate_records(load_records(spark, odd), MONTH_SITE_CLASS).collect()
    )


def test_a_stream_with_an_interval_keeps_watching(spark, land, output):
    def wait_for(record_count: int) -> None:
        deadline = time.monotonic() + 120
        while read_totals(spark, output, by=[]).first().record_count != record_count:
            assert time.monotonic() < deadline and not watching.done()
            time.sleep(0.2)

    landing = land(MANIFEST_ROWS, [(1, 2, "2024-1-1")])
    with ThreadPoolExecutor(1) as pool:
        watching = pool.submit(refresh_totals, spark, landing, output, every="1 second")
        try:
            wait_for(1)
            land(MANIFEST_ROWS, [(2, 2, "2024-1-1"), (2, 3, "2024-1-2")])
            wait_for(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_rows_equal(watching.result(), [("2024-01", "nan", "nan", 2, 0)])


def test_a_period_waits_for_both_logs(spark, odd, land, output):
    biowaste = read_rows(BIOWASTE_LOG, odd)
    cases = read_rows(OR_CASES, odd)
    folders = land(BIOWASTE_LOG, biowaste[::2]), land(OR_CASES, [])
    assert refresh_efficiency(spark, *folders, output).isEmpty()

    land(BIOWASTE_LOG, biowaste[1::2])
    land(OR_CASES, cases[::2])
    land(OR_CASES, cases[1::2])
    result = refresh_efficiency(spark, *folders, output, files_per_batch=1)

    expected = [row[1:] for row in sorted(surgical_efficiency(spark, odd).collect())]
    assert_rows_equal(result.drop("year", "month"), expected)
    series = read_published_json(get_current_version(spark, output), SERIES)
    assert [tuple(point.values()) for point in series] == expected


def test_a_site_goes_overdue_when_only_others_report(spark, tmp_path, land, output):
    def report(delivery_id: int, month: int, day: int, lines: list[tuple]) -> dict:
        land(
            DELIVERIES,
            [
                (
                    delivery_id,
                    "a",
                    LANDED_AT.replace(month=month, day=day, hour=9),
                    False,
                )
            ],
        )
        landing = (
            land(MANIFEST_ROWS, lines) if lines else MANIFEST_ROWS.path(str(tmp_path))
        )
        status = refresh_site_status(spark, landing, str(tmp_path), output)
        return {
            row[0]: (row.last_service_day.year, *row[3:]) for row in status.collect()
        }

    lines = [(1, 2, "2099-1-1", "A"), (1, 3, "TBD", "B"), (1, 4, "2025-1-1")]
    of_unknown_delivery = (9, 2, "2025-1-1", "C")
    assert report(1, 1, 1, [*lines, of_unknown_delivery]) == {"A": (2099, 0, False)}
    assert report(2, 4, 1, [(2, 2, "2026-1-1", " B")])["A"] == (2099, 90, False)
    status = report(3, 4, 2, [(3, 2, "2020-1-1", "B")])
    assert status == {"A": (2099, 91, True), "B": (2026, 0, False)}
    assert report(9, 4, 1, [])["C"] == (2025, 1, False)


def test_workbook_totals_from_a_table_equal_the_batch_ingest(
    spark, sample, tmp_path, land, output
):
    files = read_rows(WORKBOOKS, sample)
    for half in (files[::2], files[1::2]):
        land(WORKBOOKS, half)
        totals = refresh_workbook_totals(spark, str(tmp_path), output)

    assert_rows_equal(
        totals,
        aggregate_records(waste_workbook_ingest(spark, sample), MONTH_CLASS).collect(),
    )
    skipped = (
        load_report(spark, sample)
        .filter("status <> 'loaded'")
        .select("file_path", "message")
    )
    assert_rows_equal(
        get_current_version(spark, output).table("skipped_files"), skipped.collect()
    )


def test_a_watched_inbox_reads_each_file_once_and_accepts_new_columns(
    spark, tmp_path, output
):
    inbox = tmp_path / "inbox"
    (inbox / "archive").mkdir(parents=True)
    headers = ["Date", "Site", "Class", "Weight"]
    pickup = ["2024-10-05", "North", "Sharps", 7]
    (inbox / "a.xlsx").write_bytes(workbook({"RawData": [headers, pickup]}))
    (inbox / "archive/old.xlsx").write_bytes(
        workbook({"RawData": [headers, ["2020-1-1"]]})
    )
    refresh_workbook_totals(spark, str(tmp_path), output)

    (inbox / "a.xlsx").write_bytes(workbook({"RawData": [headers, ["2021-1-1"]]}))
    wider = [["Form", *headers], [None, *pickup], ["M1", *pickup]]
    (inbox / "_b.xlsx").write_bytes(workbook({"RawData": wider}))
    (inbox / ".c.xlsx").touch()
    totals = refresh_workbook_totals(spark, str(tmp_path), output)
    assert_rows_equal(totals, [("2024-10", "Sharps", 2, 14)])
    skipped = get_current_version(spark, output).table("skipped_files")
    assert_rows_equal(skipped.select("file_path"), [("inbox/.c.xlsx",)])


def test_streams_over_empty_landing_folders_give_no_rows(
    spark, tmp_path, empty, output
):
    landing = tmp_path / "inbox"
    landing.mkdir()
    results = [
        refresh_totals(spark, str(landing), f"{output}/totals"),
        append_records(spark, str(landing), f"{output}/records"),
        refresh_efficiency(spark, str(landing), str(landing), f"{output}/index"),
        refresh_site_status(spark, str(landing), empty, f"{output}/status"),
        refresh_workbook_totals(spark, str(tmp_path), f"{output}/workbooks"),
    ]
    assert [result.collect() for result in results] == [[]] * 5
