"""Tests for publishing waste and efficiency files: output content and state after a failure."""

import json
import logging
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dockledger.errors import InputError, MissingColumnsError, StoreError
from dockledger.plans.dashboard import jobs as dashboard
from dockledger.plans.ingest.jobs import waste_records
from dockledger.plans.surgical.jobs import surgical_efficiency
from dockledger.sources import documents, publications, store
from dockledger.sources.publications import LABELS, RECORDS, SERIES
from dockledger.sources.store import Draft, get_current_version
from tests.brute_force import RECORD_FIELDS
from tests.support import (
    assert_rows_equal,
    cleaned,
    log_rows,
    build_manifest_lines,
    read_published_documents,
    read_published_json,
    write_tables,
)

MANIFESTS = [
    ("2024-10-05", "North", "Biohazard", "100.5", "M1"),
    ("2024-10-05", "North", "Biohazard", "100.5", "M2"),
    (),
    ("2024-11-01", " South ", "Recycling", "12 lbs", "M3"),
    ("junk", "North", "Landfill", "999", "M4"),
    ("2025-01-15", None, "Recycling", "40", "M5"),
    ("2024-10-05", "North", "Biohazard", "100.5", "M1"),
    ("2024-10-05", "North ", "Biohazard", "100.5", "M1"),
    ("2025-01-20", "South", None, "10", "M6"),
    ("2023-12-31", "South", "Biohazard", "7", "M7"),
    ("2026-02-01", "North", "Recycling", "-2", "M8"),
]
# Year, month, pounds, hours.
LOGS = [
    ("2024", "October", "60", "2.5"),
    ("2024.0", " October ", "40", "0.5"),
    ("2024", "November", "bad", "4"),
    ("2024", "December", "50", "0"),
    ("2025", "January", "30", "7"),
    ("2025", "Feb", "10", "2"),
    ("2025", "April", "0", "x"),
    ("FY25", "May", "10", "1"),
]
POINTS = [
    ("May FY25", 10, 1, 7.0),
    ("October 2024", 100, 3, 23.3333),
    ("November 2024", 0, 4, 0.0),
    ("December 2024", 50, 0, None),
    ("Feb 2025", 10, 2, 3.5),
    ("January 2025", 30, 7, 3.0),
    ("April 2025", 0, 0, None),
]
DESCRIPTION = [
    ("records", 8, 356.5),
    ("material_classes", 2, None),
    ("site_locations", 2, None),
    ("efficiency", 7, 200),
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("small"),
        manifest_rows=build_manifest_lines(MANIFESTS),
        biowaste_log=log_rows([*(row[:3] for row in LOGS), ("2025", "March", "20")]),
        or_cases=log_rows(
            [*((*row[:2], row[3]) for row in LOGS), ("2025", "march", "5")]
        ),
    )


def write_table_without_column(
    spark, tables: str, target_dir: Path, table: str, column: str
) -> str:
    """Copy a single table to `target_dir` with `column` dropped and return the directory path."""
    df = spark.read.parquet(f"{tables}/{table}.parquet")
    df.drop(column).write.parquet(str(target_dir / f"{table}.parquet"))
    return str(target_dir)


def test_records_and_labels_are_published_in_dashboard_format(spark, tables, output):
    result = waste_records(spark, tables, output)
    version = get_current_version(spark, output)
    part_files = Path(*version.paths(RECORDS)).glob("part-*.json")
    records = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]

    assert {tuple(record) for record in records} == {RECORD_FIELDS}
    assert_rows_equal(result, [tuple(record.values()) for record in records])
    assert version.facts == {"record_count": 8}
    assert (
        json.loads(Path(output, "current.json").read_text())["parts"] == version.parts
    )
    assert read_published_json(version, LABELS) == {
        "material_classes": ["Biohazard", "Recycling"],
        "site_locations": ["North", "South"],
    }


@pytest.mark.parametrize("source", ["odd", "empty"])
def test_label_lists_are_sorted_and_escaped(spark, request, source, output):
    labels = dashboard.dimension_values(
        spark, request.getfixturevalue(source), output
    ).collect()
    assert read_published_json(get_current_version(spark, output), LABELS) == {
        name: sorted(row.label for row in labels if row.dimension == name)
        for name in ("material_classes", "site_locations")
    }


def test_lists_written_by_multiple_tasks_are_merged_into_single_files(
    spark, odd, output, configure
):
    def refresh_and_read_documents() -> list:
        dashboard.daily_refresh(spark, odd, output)
        return [
            read_published_json(get_current_version(spark, output), name)
            for name in (LABELS, SERIES)
        ]

    single_task_docs = refresh_and_read_documents()
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert refresh_and_read_documents() == single_task_docs
    assert len(list(Path(output).glob(f"data/*4-*/{SERIES}.fragments/part-*"))) > 1


def test_version_pointer_is_replaced_atomically(spark, output):
    Draft(spark, output).commit(run="first")
    with open(f"{output}/current.json") as reader_handle:
        Draft(spark, output).commit(run="second")
        assert json.load(reader_handle)["facts"] == {"run": "first"}
    assert json.loads(Path(output, "current.json").read_text())["facts"] == {
        "run": "second"
    }


def test_series_is_valid_json_in_chronological_order(spark, tables, output):
    result = surgical_efficiency(spark, tables, output)
    assert_rows_equal(
        result, [(position, *point) for position, point in enumerate(POINTS, start=1)]
    )
    keys = ("label", "bio_weight", "surg_hours", "metric")
    series = read_published_json(get_current_version(spark, output), SERIES)
    assert series == [dict(zip(keys, point)) for point in POINTS]


def test_efficiency_factor_is_configurable(spark, tables):
    assert (
        surgical_efficiency(spark, tables, factor=2)
        .where("position = 1")
        .first()
        .metric
        == 20
    )


def test_logs_without_common_period_preserve_previous_series(
    spark, tables, empty, output, caplog
):
    surgical_efficiency(spark, tables, output)
    with caplog.at_level(logging.WARNING):
        assert surgical_efficiency(spark, empty, output).isEmpty()
    assert "No period is in both" in caplog.text
    assert len(read_published_json(get_current_version(spark, output), SERIES)) == len(
        POINTS
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(waste_records, "manifest_rows"), (surgical_efficiency, "biowaste_log")],
)
def test_missing_column_error_lists_available_columns(
    spark, tables, tmp_path, job, table
):
    with pytest.raises(
        MissingColumnsError, match=r"\['weight_lbs'\]; columns found: \['\w+_id'"
    ):
        job(
            spark,
            write_table_without_column(spark, tables, tmp_path, table, "weight_lbs"),
        )


def test_missing_log_table_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="cannot read biowaste_log"):
        surgical_efficiency(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("site", "material", "total", "months", "grid"),
    [
        ("ALL", "ALL", 356.5, [7, 301.5, 0, 50, -2], [301.5, 0, 0, 0, 40, -2]),
        ("North", "ALL", 299.5, [301.5, -2], [301.5, 0, 0, 0, 0, -2]),
        ("South", "ALL", 17, [7, 0, 10], [0] * 6),
        ("ALL", "Recycling", 38, [0, 40, -2], [0, 0, 0, 0, 40, -2]),
        ("South", "Biohazard", 7, [7], [0] * 6),
        ("East", "ALL", 0, [], [0] * 6),
    ],
)
def test_dashboard_filters_by_site_and_material(
    spark, tables, site, material, total, months, grid
):
    summary_df = dashboard.waste_summary(spark, tables, [site], [material])
    rows = summary_df.orderBy("section", "material_class", "period").collect()
    assert [row.weight for row in rows] == [*grid, total, *months]
    records = dashboard.filtered_records(spark, tables, site, material).collect()
    assert sum(record.weight for record in records) == total


def test_records_without_a_site_can_be_selected(spark, tables):
    filtered_df = dashboard.filtered_records(spark, tables, site="nan", material="ALL")
    assert_rows_equal(filtered_df, [("2025", "2025-01", "nan", "Recycling", 40)])


def test_annual_pivot_years_are_configurable(spark, tables):
    pivot_df = dashboard.annual_pivot(spark, tables, ["2023"]).where("weight_2023 <> 0")
    assert_rows_equal(pivot_df, [("ALL", "Biohazard", 7), ("South", "Biohazard", 7)])


def test_failed_job_keeps_previous_output_and_other_job_still_runs(
    spark, tables, tmp_path, output
):
    assert_rows_equal(dashboard.daily_refresh(spark, tables, output), DESCRIPTION)

    next_input_dir = tmp_path / "later"
    write_table_without_column(
        spark, tables, next_input_dir, "manifest_rows", "site_name"
    )
    for log_table in ("biowaste_log", "or_cases"):
        may_df = spark.read.parquet(f"{tables}/{log_table}.parquet").where(
            "month_text = 'May'"
        )
        may_df.write.parquet(str(next_input_dir / f"{log_table}.parquet"))
    result = dashboard.daily_refresh(spark, str(next_input_dir), output)
    assert_rows_equal(result, [*DESCRIPTION[:3], ("efficiency", 1, 10)])
    with pytest.raises(InputError, match="waste_records"):
        dashboard.daily_refresh(spark, str(next_input_dir), output, strict=True)


def test_records_are_required_and_series_is_optional(spark, tables, tmp_path, output):
    with pytest.raises(StoreError):
        dashboard.daily_refresh(spark, str(tmp_path), output)
    manifests_only_dir = write_table_without_column(
        spark, tables, tmp_path, "manifest_rows", "notes"
    )
    result = dashboard.daily_refresh(spark, manifests_only_dir, output)
    assert_rows_equal(result, [*DESCRIPTION[:3], ("efficiency", 0, 0)])


def test_interrupted_run_is_not_visible_to_readers(
    spark, tables, odd, output, monkeypatch
):
    waste_records(spark, tables, output)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(publications, "write_labels", raise_interrupt)
        dashboard.daily_refresh(spark, odd, output)
    assert publications.read_records(get_current_version(spark, output)).count() == 8
    assert_rows_equal(dashboard.daily_refresh(spark, tables, output), DESCRIPTION)


@pytest.mark.parametrize("source", ["sample", "odd", "empty"])
def test_export_replaces_previous_output_with_one_file_per_site(
    spark, request, tables, source, output
):
    source = request.getfixturevalue(source)
    dashboard.site_payload_export(spark, tables, output)
    result = dashboard.site_payload_export(spark, source, output).collect()

    expected = {}
    records_with_site = cleaned("records", source).query("site_name not in ['nan', '']")
    for site, records in records_with_site.groupby("site_name"):
        totals = records.groupby(
            ["year", "month_year", "site_name", "material_class"]
        ).weight.sum()
        expected[site] = {
            "material_classes": sorted(set(records.material_class) - {"nan", ""}),
            "site_locations": [site],
            "records": [
                dict(zip(RECORD_FIELDS, [*key, weight]))
                for key, weight in totals.items()
            ],
        }
    assert read_published_documents(get_current_version(spark, output)) == expected
    assert {row.site_name: json.loads(row.payload) for row in result} == expected
    for row in result:
        weights = [
            record["Weight (lbs)"] for record in expected[row.site_name]["records"]
        ]
        assert (row.entry_count, row.weight) == (len(weights), sum(weights))


def test_site_file_round_trips_as_waste_document(spark, tables, output):
    dashboard.site_payload_export(spark, tables, output)
    paths = dict(get_current_version(spark, output).table("index").collect())
    files_df = documents.read_document_files(
        spark, [f"{output}/{paths['North']}", "missing.json"]
    )
    assert_rows_equal(
        documents.explode_with_position(
            documents.parse_waste(files_df), "waste.records"
        ),
        [
            (1, "2024", "2024-10", "North", "Biohazard", 301.5),
            (2, "2026", "2026-02", "North", "Recycling", -2),
        ],
    )


def test_second_concurrent_commit_fails(spark, output):
    first_draft = Draft(spark, output)
    second_draft = Draft(spark, output)
    first_draft.commit(winner="first")
    with pytest.raises(StoreError):
        second_draft.commit(winner="second")
    assert get_current_version(spark, output).facts == {"winner": "first"}


def test_failed_write_leaves_current_version_unchanged(spark, output):
    with pytest.raises(PySparkException):
        Draft(spark, output).write_table("rows", spark.range(3).select(1 / F.col("id")))
    assert get_current_version(spark, output).number == 0


def test_append_compacts_only_similarly_sized_parts(spark, output, monkeypatch):
    monkeypatch.setattr(store, "MERGED_PARTS", 3)
    monkeypatch.setattr(store, "SMALL_PART_BYTES", 10_000)
    bounds = [-100_000, 0, 1, 2, 3, 4]
    paths_per_commit = []
    for start, end in zip(bounds, bounds[1:]):
        draft = Draft(spark, output)
        draft.extend_table("rows", spark.range(start, end))
        paths_per_commit.append(draft.commit().paths("rows"))
    assert [len(paths) for paths in paths_per_commit] == [1, 2, 3, 2, 3]
    assert paths_per_commit[-1][0] == paths_per_commit[0][0]
    stored_pdf = get_current_version(spark, output).table("rows").toPandas()
    assert sorted(stored_pdf.id) == list(range(-100_000, 4))
