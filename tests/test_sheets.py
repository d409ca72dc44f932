"""Tests for header resolution and text sheet ingestion jobs."""

import random

import pytest

from dockledger.errors import MissingColumnsError
from dockledger.operators import sheets
from dockledger.operators.headers import with_layout
from dockledger.plans.ingest import jobs
from dockledger.sources.store import get_current_version
from dockledger.sources.tables import SHEET_HEADERS, SHEET_ROWS
from tests import brute_force
from tests.support import assert_rows_equal, read_rows, write_tables

STANDARD_HEADERS = ["Service Date", "Site Name", "Material Class", "Weight (lbs)"]
EDGE_CASE_HEADERS = [
    *(
        None,
        "",
        " ",
        "\xa0",
        "Unnamed: 1",
        "Date",
        "e",
        "a",
        "Site",
        "SITE\nNAME",
        "site_name",
    ),
    *("weight", "Weight", "Tare Weight (lbs)", "Weight(lbs)", "Site Name.1"),
    *("x=y", "x", "x y", "É"),
]
CELLS = [None, None, "", "2024-1-5", "2024-1-5", " 1/5/2024", "7", "North", "y=7"]


@pytest.fixture(scope="module")
def odd_sheets(tmp_path_factory):
    rng = random.Random(11)
    return write_tables(
        tmp_path_factory.mktemp("sheets"),
        sheet_headers=[
            (
                sheet_id,
                "a.xlsx",
                rng.choices(
                    STANDARD_HEADERS * 3 + EDGE_CASE_HEADERS, k=rng.randint(0, 7)
                ),
            )
            for sheet_id in range(1_500)
        ],
        sheet_rows=[
            (sheet_id, row_no, rng.choices(CELLS, k=rng.randint(0, 8)))
            for sheet_id in range(5, 1_505)
            for row_no in range(2, 6)
        ],
    )


@pytest.fixture(params=["sample", "odd_sheets"])
def tables(request):
    return request.getfixturevalue(request.param)


def read_named_rows(tables_dir: str) -> dict[tuple, dict[str, str]]:
    headers_by_sheet = {
        sheet_id: names for sheet_id, _, names in read_rows(SHEET_HEADERS, tables_dir)
    }
    return {
        (sheet_id, row_no): brute_force.map_cells_to_columns(
            headers_by_sheet.get(sheet_id, []), cells
        )
        for sheet_id, row_no, cells in read_rows(SHEET_ROWS, tables_dir)
    }


def test_header_matching_rules(spark):
    cases = {
        ("Date", "Site", "Class", "Weight"): [1, 2, 3, 4],
        (" SERVICE\nDATE\xa0",): [1, 0, 0, 0],
        ("Tare Weight (lbs)", "Net Weight (lbs)"): [0, 0, 0, 1],
        ("Tare Weight (lbs)", "Weight (lbs)"): [0, 0, 0, 2],
        ("Weight(lbs)", "Weight (kg)", " "): [0, 0, 0, 0],
        ("e", "Site Name"): [1, 2, 0, 0],
    }
    df = spark.createDataFrame(
        [(list(headers),) for headers in cases], "headers array<string>"
    )
    assert [row.layout.taken for row in with_layout(df).collect()] == list(
        cases.values()
    )


def test_header_resolution_matches_brute_force(spark, tables):
    expected = [
        (sheet_id, col_no, *column, rejected)
        for sheet_id, _, headers in read_rows(SHEET_HEADERS, tables)
        for columns, rejected in [brute_force.resolve_headers(headers)]
        for col_no, column in enumerate(columns, start=1)
    ]
    assert_rows_equal(jobs.header_resolution(spark, tables), expected)


def test_sheet_union_matches_brute_force(spark, tables, output):
    required_columns = brute_force.HEADER_TO_COLUMN.values()

    def format_extra_columns(row: dict[str, str]) -> list[str]:
        return sorted(
            f"{name}={cell}"
            for name, cell in row.items()
            if name not in required_columns
        )

    expected = [
        (*row_key, *map(row.get, required_columns), format_extra_columns(row))
        for row_key, row in read_named_rows(tables).items()
        if row
    ]
    assert_rows_equal(jobs.sheet_union(spark, tables, output), expected)
    assert_rows_equal(get_current_version(spark, output).table("rows"), expected)


def test_sheet_ingest_matches_brute_force_and_reports_rejections(spark, tables, output):
    expected = brute_force.parse_sheet_records(read_named_rows(tables).values())
    assert_rows_equal(jobs.waste_sheet_ingest(spark, tables, output), expected)

    expected_rejections = [
        (sheet_id, path)
        for sheet_id, path, headers in read_rows(SHEET_HEADERS, tables)
        if brute_force.resolve_headers(headers)[1]
    ]
    rejected_df = get_current_version(spark, output).table("rejected_sheets")
    assert_rows_equal(rejected_df.drop("column_names"), expected_rejections)


def test_column_missing_from_all_sheets_raises_and_lists_found_columns(
    spark, tmp_path, output
):
    headers = [
        (1, "a", STANDARD_HEADERS[:3]),
        (2, "b", ["Pounds"]),
        (3, "c", [*STANDARD_HEADERS, "WEIGHT (LBS)"]),
    ]
    with pytest.raises(MissingColumnsError) as exc_info:
        jobs.waste_sheet_ingest(
            spark, write_tables(tmp_path, sheet_headers=headers), output
        )
    assert exc_info.value.missing == ["weight (lbs)"]
    assert "pounds" in exc_info.value.found
    assert get_current_version(spark, output).number == 0


def test_ingests_dataframes_with_different_schemas(spark):
    sources = {
        "a.csv": spark.createDataFrame(
            [("2024-10-05", "North", "Sharps", 7)], STANDARD_HEADERS
        ),
        "b.csv": spark.createDataFrame(
            [
                ("7", "Sharps", "North", "2024-10-05", None),
                ("2", None, "South", "1/2/2025", "x"),
            ],
            ["Net Weight (lbs)", "CLASS", "site  name", "Date", "Form No."],
        ),
    }
    headers_df, rows_df = sheets.union_sources(sources)
    assert_rows_equal(
        sheets.build_sheet_records(
            sheets.combine_sheets(with_layout(headers_df), rows_df)
        ),
        [
            ("2024", "2024-10", "North", "Sharps", 7),
            ("2025", "2025-01", "South", "nan", 2),
        ],
    )
