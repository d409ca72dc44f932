"""Tests for workbook decoding and the jobs that read workbooks. The corrupt files are synthetic."""

import os
from collections import defaultdict
from datetime import UTC
from pathlib import Path

import pytest

from dockledger.errors import InputError, MissingColumnsError
from dockledger.plans.ingest import jobs as ingest
from dockledger.plans.surgical import jobs as surgical
from dockledger.sources.publications import read_records
from dockledger.sources.store import get_current_version
from dockledger.sources.tables import BIOWASTE_LOG, MANIFEST_ROWS, OR_CASES
from dockledger.sources.workbooks import CELLS_PER_BLOCK
from dockledger.sources.xlsx import NULL_STRINGS, Workbook
from tests import brute_force
from tests.support import (
    LANDED_AT,
    assert_rows_equal,
    read_published_documents,
    read_rows,
    write_tables,
)
from tests.xlsx_writer import workbook

HEADERS = ["Service Date", "Site Name", "Material Class", "Weight (lbs)"]
PICKUP = ["2024-10-05", "North", "Sharps", 7]
RECORD = ("2024", "2024-10", "North", "Sharps", 7)
MALFORMED_SHEET_XML = '<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c'
BIOWASTE = "Biowaste_Raw_Data"
CASES = "OR_Cases_Raw_Data"
BIOWASTE_HEADERS = ["Year", "Month", "Weight (lbs)"]
CASE_HEADERS = ["Year", "Month", "Surgery Length (Hours)"]

INBOX = {
    "inbox/a.xlsx": workbook(
        {
            "Notes": MALFORMED_SHEET_XML,
            "RawData": [HEADERS, PICKUP, [], PICKUP, ["N/A"]],
        }
    ),
    "inbox/b #1 100%.xls": workbook(
        {"RawData": [HEADERS[::-1], PICKUP[::-1], [*PICKUP[::-1], "x"]]}
    ),
    "inbox/headers only.xlsx": workbook({"RawData": [["Date"]]}),
    "inbox/blank.xlsx": workbook({"RawData": []}),
    "inbox/twins.xlsx": workbook({"RawData": [[*HEADERS, "SITE NAME"], PICKUP]}),
    "inbox/other tab.xlsx": workbook({"rawdata": [HEADERS, PICKUP]}),
    "inbox/damaged.xlsx": workbook({"RawData": MALFORMED_SHEET_XML}),
    "inbox/cut.xlsx": workbook({"RawData": [HEADERS, PICKUP]})[:-30],
    "inbox/empty é+.xlsx": b"",
    "inbox/c.XLSX": workbook({"RawData": [HEADERS, ["2020-1-1"]]}),
    "inbox/archive/d.xlsx": workbook({"RawData": [HEADERS, ["2020-1-1"]]}),
    "inbox/year=2020/e.xlsx": workbook({"RawData": [HEADERS, ["2020-1-1"]]}),
}


@pytest.fixture(params=["table", "folder"])
def source_of(request, tmp_path_factory):
    """Return a helper that writes files either to a table as binary content or directly to disk."""

    def write_source(files: dict[str, bytes]) -> str:
        root = tmp_path_factory.mktemp("source") / "my files"
        if request.param == "table":
            return write_tables(
                root, workbooks=[(path, LANDED_AT, files[path]) for path in files]
            )
        for path, content in files.items():
            (root / path).parent.mkdir(parents=True, exist_ok=True)
            (root / path).write_bytes(content)
        return str(root)

    return write_source


def decode(cells_xml: str, **options) -> list:
    rows = Workbook(workbook({"Sheet": f"<row>{cells_xml}</row>"}, **options)).rows(
        "Sheet"
    )
    return rows[0] if rows else []


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ("<c><v>120.0</v></c>", "120"),
        ("<c><v>0.10000000000000001</v></c>", "0.1"),
        ("<c><v>1.5E-7</v></c>", "0.00000015"),
        ("<c><v>1E+22</v></c>", "1" + "0" * 22),
        ("<c><v>-0</v></c>", "0"),
        ('<c s="1"><v>45570</v></c>', "2024-10-05"),
        ('<c s="1"><v>59</v></c>', "1900-02-28"),
        ('<c s="1"><v>61</v></c>', "1900-03-01"),
        ('<c s="2"><v>45570.5416666666</v></c>', "2024-10-05 13:00:00"),
        ('<c s="2"><v>45570.9999999</v></c>', "2024-10-06"),
        ('<c s="3"><v>45570</v></c>', "45570"),
        ('<c s="4"><v>45570</v></c>', "45570"),
        ('<c t="d"><v>2024-10-05T13:00:00Z</v></c>', "2024-10-05 13:00:00"),
        ('<c t="b"><v>0</v></c>', "False"),
        ("<c><f>2*3</f><v>6</v></c>", "6"),
        ('<c t="str" s="1"><f>A1</f><v> 007 </v></c>', " 007 "),
        ('<c t="inlineStr"><is><t> NA</t></is></c>', " NA"),
        (
            '<c t="inlineStr"><is><r><t>a</t></r><r><t> b</t></r><rPh><t>x</t></rPh></is></c>',
            "a b",
        ),
    ],
)
def test_decodes_cell_to_text(cell, text):
    assert decode(cell) == [text]


def test_missing_cells_errors_and_null_strings_decode_to_null():
    cells_xml = (
        '<c t="e"><v>#REF!</v></c><c s="1"/><c t="str"><v>n/a</v></c><c><f>1</f></c>'
    )
    cells_xml += '<c s="1"><v>1e9</v></c><c r="AA1"><v>1</v></c>'
    assert decode(cells_xml) == [None] * 26 + ["1"]


def test_decodes_1904_date_system():
    assert decode('<c s="1"><v>44108</v></c>', from_1904=True) == ["2024-10-05"]


@pytest.mark.parametrize(
    "cell", ['<c t="s"><v>-1</v></c>', "<c><v>x</v></c>", '<c r="ZZZZ1"/>']
)
def test_invalid_cell_raises_value_error(cell):
    with pytest.raises(ValueError):
        decode(cell)


def test_multi_block_sheet_cells_round_trip(spark, sample, tmp_path):
    rows = [row[2:] for row in read_rows(MANIFEST_ROWS, sample)]
    assert len(rows) * len(rows[0]) > 2 * CELLS_PER_BLOCK
    tables_dir = write_tables(
        tmp_path, workbooks=[("any", LANDED_AT, workbook({"All": rows}))]
    )
    expected = [
        ("any", "All", row_no, col_no, cell)
        for row_no, row in enumerate(rows, start=1)
        for col_no, cell in enumerate(row, start=1)
        if cell is not None and cell not in NULL_STRINGS
    ]
    assert sorted(ingest.workbook_cells(spark, tables_dir).collect()) == expected


def test_unreadable_files_and_sheets_are_listed(spark, source_of, output):
    cells_df = ingest.workbook_cells(spark, source_of(INBOX), output)
    assert cells_df.filter("sheet_name = 'Notes'").isEmpty()
    assert_rows_equal(
        get_current_version(spark, output).table("unreadable_parts").drop("message"),
        [
            ("inbox/a.xlsx", "Notes"),
            ("inbox/damaged.xlsx", "RawData"),
            ("inbox/cut.xlsx", None),
            ("inbox/empty é+.xlsx", None),
        ],
    )


def test_inventory_lists_every_file(spark, source_of):
    ignored = ("inbox/c.XLSX", "inbox/archive/d.xlsx", "inbox/year=2020/e.xlsx")
    assert_rows_equal(
        ingest.workbook_inventory(spark, source_of(INBOX)).drop("modified_at"),
        [
            (
                path,
                str(Path(path).parent),
                len(content),
                "ignored" if path in ignored else "waste",
            )
            for path, content in INBOX.items()
        ],
    )


def test_ignored_files_are_never_opened(spark, tmp_path):
    (tmp_path / "inbox/archive").mkdir(parents=True)
    paths = [
        tmp_path / "inbox" / name
        for name in ("a.xlsx", "huge.iso", "archive/huge.xlsx")
    ]
    for path in paths:
        path.write_bytes(b"?")
        os.utime(path, (0, 0))
    assert len(ingest.load_report(spark, str(tmp_path)).collect()) == 1
    assert [path.stat().st_atime for path in paths[1:]] == [0, 0]


def test_hidden_and_empty_files_are_listed_and_ingested(spark, tmp_path):
    files = {
        "inbox/_b.xlsx": workbook({"RawData": [HEADERS, PICKUP]}),
        "inbox/.c.xlsx": workbook({"RawData": [HEADERS, [*PICKUP, "extra"]]}),
        "inbox/empty.xlsx": b"",
    }
    (tmp_path / "inbox").mkdir()
    for path, content in files.items():
        (tmp_path / path).write_bytes(content)
        os.utime(tmp_path / path, (0, LANDED_AT.replace(tzinfo=UTC).timestamp()))
    assert_rows_equal(
        ingest.workbook_inventory(spark, str(tmp_path)),
        [
            (path, "inbox", len(content), LANDED_AT, "waste")
            for path, content in files.items()
        ],
    )
    assert_rows_equal(ingest.waste_workbook_ingest(spark, str(tmp_path)), [RECORD] * 2)


def test_inventory_is_empty_for_missing_directory(spark, tmp_path):
    assert ingest.workbook_inventory(spark, str(tmp_path / "nowhere")).collect() == []


def test_load_report(spark, source_of):
    report = ingest.load_report(spark, source_of(INBOX)).collect()
    assert all((row.message is None) == (row.status == "loaded") for row in report)
    assert_rows_equal(
        [row[:-1] for row in report],
        [
            ("inbox/a.xlsx", "loaded", 3, 0),
            ("inbox/b #1 100%.xls", "loaded", 2, 0),
            ("inbox/headers only.xlsx", "loaded", 0, 3),
            ("inbox/blank.xlsx", "loaded", 0, 4),
            ("inbox/twins.xlsx", "rejected", 0, None),
            ("inbox/other tab.xlsx", "no_sheet", 0, None),
            ("inbox/damaged.xlsx", "unreadable", 0, None),
            ("inbox/cut.xlsx", "unreadable", 0, None),
            ("inbox/empty é+.xlsx", "unreadable", 0, None),
        ],
    )


def test_ingest_skips_bad_files_and_preserves_output_on_failure(
    spark, source_of, output
):
    assert_rows_equal(
        ingest.waste_workbook_ingest(spark, source_of(INBOX), output), [RECORD] * 2
    )

    with pytest.raises(InputError, match="no workbook could be loaded"):
        ingest.waste_workbook_ingest(
            spark, source_of({"inbox/a.xlsx": b"text"}), output
        )
    missing_column_files = {
        "inbox/a.xlsx": workbook(
            {"RawData": [["Date", "Site", "Class", "Pounds"], PICKUP]}
        )
    }
    with pytest.raises(MissingColumnsError, match="pounds"):
        ingest.waste_workbook_ingest(spark, source_of(missing_column_files), output)

    version = get_current_version(spark, output)
    assert_rows_equal(read_records(version), [RECORD] * 2)
    assert version.table("load_report").count() == 9


def test_sample_ingest_matches_brute_force_on_decoded_cells(spark, sample):
    sheets = defaultdict(lambda: defaultdict(dict))
    for path, sheet, row_no, col_no, text in ingest.workbook_cells(
        spark, sample
    ).collect():
        is_source = str(Path(path).parent) == "inbox" and path.endswith(
            (".xlsx", ".xls")
        )
        if is_source and sheet == "RawData":
            sheets[path][row_no][col_no] = text
    named_rows = []
    for rows in sheets.values():
        columns = range(1, max(map(max, rows.values())) + 1)
        headers = list(map(rows.pop(1, {}).get, columns))
        named_rows += [
            brute_force.map_cells_to_columns(headers, map(row.get, columns))
            for row in rows.values()
        ]
    assert_rows_equal(
        ingest.waste_workbook_ingest(spark, sample),
        brute_force.parse_sheet_records(named_rows),
    )


def test_surgical_workbook_check_reports_status_per_sheet(spark, source_of):
    files = {
        "surgery/a.xlsx": workbook(
            {
                CASES: [["year", " Month\n"], [], [1]],
                BIOWASTE: [["x", *BIOWASTE_HEADERS]],
            }
        ),
        "surgery/b.xlsx": workbook({CASES: MALFORMED_SHEET_XML}),
        "surgery/c.xls": b"",
    }
    assert_rows_equal(
        surgical.surgical_workbook_check(spark, source_of(files)),
        [
            ("surgery/a.xlsx", BIOWASTE, "ok", "", 0),
            (
                "surgery/a.xlsx",
                CASES,
                "missing_column",
                "Year, Surgery Length (Hours)",
                2,
            ),
            ("surgery/b.xlsx", BIOWASTE, "no_sheet", None, None),
            ("surgery/b.xlsx", CASES, "unreadable", None, None),
        ],
    )


def test_efficiency_from_workbook_matches_sample_tables(spark, sample, tmp_path):
    content = workbook(
        {
            BIOWASTE: [
                BIOWASTE_HEADERS,
                *(row[3:] for row in read_rows(BIOWASTE_LOG, sample)),
            ],
            CASES: [CASE_HEADERS, *(row[3:] for row in read_rows(OR_CASES, sample))],
        }
    )
    tables_dir = write_tables(
        tmp_path, workbooks=[("surgery/all.xlsx", LANDED_AT, content)]
    )
    efficiency_df = surgical.surgical_workbook_efficiency(spark, tables_dir).drop(
        "file_path"
    )
    assert_rows_equal(
        efficiency_df, surgical.surgical_efficiency(spark, sample).collect()
    )


def test_failed_surgical_workbook_keeps_previous_series(spark, source_of, output):
    def build_workbook(pounds: float, case_month: str = "May") -> bytes:
        waste_rows = [[*BIOWASTE_HEADERS, " Year"], [2024, "May", pounds, 1999]]
        return workbook(
            {BIOWASTE: waste_rows, CASES: [CASE_HEADERS, ["2024.0", case_month, 7]]}
        )

    paths = [f"surgery/{name}.xlsx" for name in ("a", "A", "b")]
    for contents in (
        [build_workbook(10)] * 3,
        [build_workbook(20), b"text", build_workbook(20, "June")],
    ):
        surgical.surgical_workbook_efficiency(
            spark, source_of(dict(zip(paths, contents))), output
        )

    version = get_current_version(spark, output)
    metrics = {
        path: series[0]["metric"]
        for path, series in read_published_documents(version).items()
    }
    assert metrics == dict(zip(paths, [2, 1, 1]))
    errors_by_path = dict(version.table("failed_workbooks").collect())
    assert "unreadable" in errors_by_path.pop("surgery/A.xlsx")
    assert errors_by_path == {"surgery/b.xlsx": "no period is in both sheets"}


def test_interior_blank_rows_produce_nan_period(spark, source_of):
    rows = [[], [2025, "May", 7], []]
    content = workbook(
        {BIOWASTE: [BIOWASTE_HEADERS, *rows], CASES: [CASE_HEADERS, *rows]}
    )
    series_df = surgical.surgical_workbook_efficiency(
        spark, source_of({"surgery/a.xlsx": content})
    )
    assert_rows_equal(
        series_df.drop("file_path"),
        [(1, "nan nan", 0, 0, None), (2, "May 2025", 7, 7, 0.7)],
    )
