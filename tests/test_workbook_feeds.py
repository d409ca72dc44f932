"""End-to-end tests from workbook ingestion to reports. The corrupt files are synthetic."""

import os
from pathlib import Path

import pytest

from dockledger.errors import InputError, MissingColumnsError
from dockledger.plans.dashboard.jobs import workbook_dashboard
from dockledger.plans.ingest import jobs as ingest
from dockledger.plans.quality.jobs import delivery_funnel
from dockledger.plans.surgical.jobs import surgical_efficiency
from dockledger.sources.publications import read_records
from dockledger.sources.store import get_current_version
from dockledger.sources.tables import MANIFEST_ROWS, OR_CASES, SHEET_ROWS
from tests.support import (
    LANDED_AT,
    assert_rows_equal,
    build_manifest_lines,
    write_tables,
)
from tests.xlsx_writer import workbook

HEADERS = [
    "Service Date",
    "Site Name",
    "Material Class",
    "Weight (lbs)",
    "Manifest No",
    "Dock",
]
PICKUP = ["2024-10-05", "North", "Sharps", "7"]
RECORD = ("2024", "2024-10", "North", "Sharps", 7)
CELLS = [
    "material_class=Sharps",
    "service_date=2024-10-05",
    "site_name=North",
    "weight=7",
]
MANIFEST = workbook(
    {"RawData": [HEADERS, [*PICKUP, "M1"], [], [*PICKUP, "M1", "East"]]}
)


def build_logs_workbook(
    pounds_by_month: dict[str, int], hours_by_month: dict[str, int]
) -> bytes:
    waste_rows = [
        ["Year", "Month", "Weight (lbs)"],
        *([2024, *entry] for entry in pounds_by_month.items()),
    ]
    case_rows = [["Service Line", "Year", "Month", "Surgery Length (Hours)"]]
    case_rows += [["Eyes", 2024, *entry] for entry in hours_by_month.items()]
    return workbook(
        {"Biowaste_Raw_Data": waste_rows}
        | ({"OR_Cases_Raw_Data": case_rows} if hours_by_month else {})
    )


def source(
    root: Path, table_files: dict[str, bytes], disk_files: dict[str, bytes]
) -> str:
    write_tables(
        root,
        workbooks=[(path, LANDED_AT, content) for path, content in table_files.items()],
    )
    for path, content in disk_files.items():
        (root / path).parent.mkdir(exist_ok=True)
        (root / path).write_bytes(content)
        os.utime(root / path, (2e9, 2e9))
    return str(root)


@pytest.fixture
def mixed(tmp_path) -> str:
    """Create a source with a workbook table and files on disk, using non-default directory names.

    One file on disk supersedes the table entry with the same path.
    """
    table_files = {"docks/a.xlsx": b"old", "docks/bad.xlsx": b"text"}
    table_files["or/a.xlsx"] = build_logs_workbook({"May": 20}, {"June": 1})
    disk_files = {
        "docks/a.xlsx": MANIFEST,
        "or/b.xlsx": build_logs_workbook({}, {"May": 7}),
    }
    disk_files["or/half.xlsx"] = build_logs_workbook({"May": 9}, {})
    return source(tmp_path / "source", table_files, disk_files)


def test_landed_workbooks_populate_reports(spark, mixed, output):
    for _ in range(2):
        lines_df = ingest.workbook_landing(
            spark, mixed, output, inbox="docks", surgery="or"
        )
    year_cells = ["year_text=2024"]
    assert_rows_equal(
        lines_df.drop("landed_at"),
        [
            ("docks/a.xlsx", "manifest_rows", 2, ["manifest no=M1", *CELLS]),
            ("docks/a.xlsx", "manifest_rows", 3, []),
            (
                "docks/a.xlsx",
                "manifest_rows",
                4,
                ["dock=East", "manifest no=M1", *CELLS],
            ),
            (
                "or/a.xlsx",
                "biowaste_log",
                2,
                ["month_text=May", "weight_lbs=20", *year_cells],
            ),
            (
                "or/a.xlsx",
                "or_cases",
                2,
                ["month_text=June", "surgery_hours=1", *year_cells],
            ),
            (
                "or/b.xlsx",
                "or_cases",
                2,
                ["month_text=May", "surgery_hours=7", *year_cells],
            ),
        ],
    )
    funnel_df = delivery_funnel(spark, output).drop("delivery_id")
    assert_rows_equal(funnel_df, [("docks/a.xlsx", 3, 1, 0, 0, 2, 0, 14)])
    assert_rows_equal(surgical_efficiency(spark, output), [(1, "May 2024", 20, 7, 2)])
    manifest_numbers_df = MANIFEST_ROWS.read(spark, output).select("manifest_no")
    assert_rows_equal(manifest_numbers_df, [("M1",), (None,), ("M1",)])
    stored_case = OR_CASES.read(spark, output).filter("facility = 'or/a.xlsx'").first()
    assert (stored_case.landed_at, stored_case.service_line) == (LANDED_AT, "Eyes")
    skipped_df = (
        get_current_version(spark, output)
        .table("load_report")
        .filter("status <> 'loaded'")
    )
    expected_failures = [
        ("docks/bad.xlsx", "unreadable", 0),
        ("or/half.xlsx", "no_sheet", 0),
    ]
    assert_rows_equal(skipped_df.drop("message"), expected_failures)


def test_landed_and_direct_ingestion_match_on_sample(spark, sample, output):
    ingest.workbook_landing(spark, sample, output)
    records = ingest.waste_workbook_ingest(spark, sample).collect()
    assert_rows_equal(ingest.waste_records(spark, output), records)

    dashboard_rows = workbook_dashboard(spark, sample).drop("material_class").collect()
    series = [row[1:] for row in dashboard_rows if row.section == "efficiency"]
    assert_rows_equal(surgical_efficiency(spark, output), series)
    for section in ("total", "trend"):
        section_weight = sum(
            row.weight for row in dashboard_rows if row.section == section
        )
        assert section_weight == pytest.approx(sum(record.weight for record in records))


def test_dashboard_keeps_previous_results_for_failed_feed(
    spark, mixed, tmp_path, output
):
    options = {
        "inbox": "docks",
        "surgery": "or",
        "years": ["2025", "2024"],
        "factor": 1.4,
    }
    waste_rows = [
        ("total", 1, "", "", 14, None, None),
        ("trend", 1, "2024-10", "", 14, None, None),
        ("annual", 1, "2024", "Sharps", 14, None, None),
        ("annual", 2, "2025", "Sharps", 0, None, None),
    ]
    dashboard_df = workbook_dashboard(spark, mixed, output, **options)
    assert_rows_equal(
        dashboard_df, [*waste_rows, ("efficiency", 1, "May 2024", "", 20, 7, 4)]
    )

    surgical_only_dir = source(
        tmp_path / "later",
        {"or/c.xlsx": build_logs_workbook({"June": 5}, {"June": 7})},
        {},
    )
    dashboard_df = workbook_dashboard(spark, surgical_only_dir, output, **options)
    assert_rows_equal(
        dashboard_df, [*waste_rows, ("efficiency", 1, "June 2024", "", 5, 7, 1)]
    )


def test_combined_ingest_merges_feeds_and_skips_invalid_ones(spark, tmp_path, output):
    tables_dir = write_tables(
        tmp_path / "tables",
        manifest_rows=build_manifest_lines([[*PICKUP, "M1"], PICKUP, PICKUP]),
        sheet_headers=[(1, "s", HEADERS[::-1]), (2, "twins", ["Site", "SITE"])],
        sheet_rows=[(1, 2, [None, "M1", *PICKUP[::-1]]), (2, 2, ["x"])],
        workbooks=[("inbox/a.xlsx", LANDED_AT, MANIFEST)],
    )
    expected_feeds = [["manifest"], ["manifest", "sheet", "workbook"], ["workbook"]]
    result = ingest.combined_feed_ingest(spark, tables_dir, output).collect()
    assert sorted(result) == [(*RECORD, feeds) for feeds in expected_feeds]
    assert_rows_equal(
        get_current_version(spark, output)
        .table("load_report")
        .select("feed", "status", "rows_loaded"),
        [
            ("manifest", "loaded", 3),
            ("sheet", "loaded", 1),
            ("sheet", "rejected", 0),
            ("workbook", "loaded", 3),
        ],
    )

    Path(SHEET_ROWS.path(tables_dir)).write_bytes(b"no Parquet file")
    missing_dir = str(tmp_path / "nowhere")
    result = ingest.combined_feed_ingest(
        spark, missing_dir, output, tables_dir, tables_dir
    )
    assert_rows_equal(result, [(*RECORD, ["workbook"])] * 2)

    with pytest.raises(InputError, match="no source could be loaded"):
        ingest.combined_feed_ingest(spark, missing_dir, output)
    missing_columns_dir = write_tables(
        tmp_path / "narrow", sheet_headers=[(1, "s", ["Date", "Pounds"])]
    )
    with pytest.raises(MissingColumnsError, match="pounds"):
        ingest.combined_feed_ingest(
            spark, missing_dir, output, sheet_source=missing_columns_dir
        )
    assert_rows_equal(read_records(get_current_version(spark, output)), [RECORD] * 2)


def test_combined_ingest_preserves_records_of_each_sample_feed(spark, sample):
    combined_rows = ingest.combined_feed_ingest(spark, sample).collect()
    jobs = ingest.waste_records, ingest.waste_sheet_ingest, ingest.waste_workbook_ingest
    for feed, job in zip(("manifest", "sheet", "workbook"), jobs):
        assert_rows_equal(
            job(spark, sample), [row[:-1] for row in combined_rows if feed in row.feeds]
        )
