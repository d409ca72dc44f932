"""Test jobs on published JSON against a pure-Python reference. Malformed files are synthetic."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import pytest

from dockledger.plans.published import jobs
from dockledger.sources.store import get_current_version
from dockledger.sources.tables import PUBLISHED_DOCS
from tests.brute_force import RECORD_FIELDS, efficiency_document, waste_document
from tests.support import assert_rows_equal, read_rows, write_tables

RECORD = dict(zip(RECORD_FIELDS, ["2024", "2024-10", "Clínica", "Sharps", 7]))
EDGE_CASE_RECORDS = [
    {},
    RECORD | {"Year": "2025", "year": 1, "extra": [{}]},
    RECORD | {"Weight (lbs)": None, "MonthYear": "2024-11", "Site Name": "nan"},
    RECORD | {"Material Class": "", "MonthYear": "", "Weight (lbs)": -2.5e-3},
]
POINT = {"label": "May 2024", "bio_weight": 1234.5, "surg_hours": 2.5, "metric": 345.66}
EDGE_CASE_POINTS = [
    {},
    POINT | {"surg_hours": 0},
    POINT | {"bio_weight": -0.5, "surg_hours": -2.5},
]


def build_waste_json(records: list, classes: list | None = None, **json_options) -> str:
    document = {
        "records": records,
        "site_locations": ["Clínica"],
        "material_classes": classes,
    }
    return json.dumps(document, **json_options)


def generate_malformed_documents(text: str) -> list[str | None]:
    return [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"x"',
            "{}",
            "<html>Not found</html>",
            f"[{text}]",
        ),
        *(
            text[:-1],
            f"{text} x",
            f"{text}{text}",
            f"{text},{text}",
            f"{text}]}}",
            f"﻿{text}",
        ),
        *(
            text.replace('"', "'"),
            text.replace("}]", "},]"),
            text.replace("}]", "}, null]"),
        ),
        *(text.replace("}]", ', "z": NaN}]'), text.replace("}]", ', "z": -Infinity}]')),
        *(
            text.replace("}]", "}, 1]"),
            text.replace("}]", "}, []]"),
            text.replace("2024", "\n"),
        ),
        *(
            f'{text}],"x":[1',
            f'{text}],"documents":[{text},{text}',
            f"{text},{text}]}}",
        ),
    ]


@pytest.fixture(scope="module")
def odd_docs(tmp_path_factory):
    waste = [
        build_waste_json([RECORD], ["Sharps"]),
        build_waste_json(
            [RECORD] * 3,
            ["Sharps"] * 2 + ["ALL", "Old", ""],
            indent=2,
            ensure_ascii=False,
        ),
        build_waste_json([], []),
        build_waste_json([], ["nan"]),
        f"\n {build_waste_json([RECORD, *EDGE_CASE_RECORDS], ['', 'Sharps'])}\n",
        *(
            build_waste_json([RECORD], classes)
            for classes in (None, [None], [1], "Sharps", {})
        ),
        *generate_malformed_documents(build_waste_json([RECORD], ["Sharps"])),
    ]
    series = [
        json.dumps([POINT, POINT, *EDGE_CASE_POINTS]),
        "[]",
        *generate_malformed_documents(json.dumps([POINT])),
    ]
    docs = [("waste", text) for text in waste] + [
        ("efficiency", text) for text in series
    ]
    docs += [("waste", series[0]), ("efficiency", waste[0]), ("other", waste[0])]
    # Each document appears once as a dashboard's only file and twice in histories with tied timestamps.
    dashboard_ids = [*range(len(docs)), *[-1] * len(docs), *[-2, -3] * len(docs)]
    rows = [
        (
            publication_id,
            dashboard_id,
            kind,
            datetime(2026, 1, 3 - publication_id % 3),
            text,
        )
        for publication_id, (dashboard_id, (kind, text)) in enumerate(
            zip(dashboard_ids, docs * 3)
        )
    ]
    return write_tables(tmp_path_factory.mktemp("docs"), published_docs=rows)


@pytest.fixture(params=["sample", "odd_docs", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def read_documents_chronologically(tables: str, kind: str) -> list[tuple]:
    rows = sorted(read_rows(PUBLISHED_DOCS, tables), key=lambda row: (row[3], row[0]))
    parse = waste_document if kind == "waste" else efficiency_document
    return [(row[1], row[0], parse(row[4])) for row in rows if row[2] == kind]


def read_latest_documents(tables: str, kind: str) -> list[tuple]:
    return list(
        {
            entry[0]: entry for entry in read_documents_chronologically(tables, kind)
        }.values()
    )


def sum_weights(records: list[dict]) -> float:
    return sum(record.get("Weight (lbs)") or 0 for record in records)


def test_import_loads_records_and_quarantines_invalid_documents(spark, tables, output):
    docs = read_documents_chronologically(tables, "waste")
    expected = [
        (publication_id, position, dashboard_id, *map(record.get, RECORD_FIELDS))
        for dashboard_id, publication_id, doc in docs
        for position, record in enumerate(doc["records"] if doc else [], start=1)
    ]
    assert_rows_equal(jobs.published_records_import(spark, tables, output), expected)
    quarantine_df = get_current_version(spark, output).table("quarantined_documents")
    assert_rows_equal(
        quarantine_df.select("publication_id"),
        [(id_,) for _, id_, doc in docs if not doc],
    )


def test_waste_view_aggregates_weights_and_reports_broken_dashboards(
    spark, tables, output
):
    docs, totals = read_latest_documents(tables, "waste"), defaultdict(float)
    for *ids, doc in filter(lambda entry: entry[2], docs):
        totals[*ids, "total", "", ""] = sum_weights(doc["records"])
        for year in ("2024", "2025", "2026"):
            totals |= {
                (*ids, "annual", year, material): 0
                for material in doc["material_classes"]
            }
        for record in doc["records"]:
            if record.get("MonthYear") is not None:
                totals[*ids, "trend", record["MonthYear"], ""] += sum_weights([record])
            annual_key = (
                *ids,
                "annual",
                record.get("Year"),
                record.get("Material Class"),
            )
            if annual_key in totals:
                totals[annual_key] += sum_weights([record])
    result = jobs.published_waste_view(spark, tables, output)
    assert_rows_equal(result, [(*key, weight) for key, weight in totals.items()])
    report_df = get_current_version(spark, output).table("broken_dashboards")
    assert_rows_equal(
        report_df.select("dashboard_id"), [(id_,) for id_, _, doc in docs if not doc]
    )


def build_selection_view(doc: dict, site: str, material: str) -> list[tuple]:
    def filter_by(records: list[dict], key: str, value: str) -> list[dict]:
        return [record for record in records if record.get(key) == value]

    records = (
        doc["records"]
        if site == "ALL"
        else filter_by(doc["records"], "Site Name", site)
    )
    records = (
        records if material == "ALL" else filter_by(records, "Material Class", material)
    )
    months = {record.get("MonthYear") for record in records} - {None}
    return [
        ("total", "", "", sum_weights(records)),
        *(
            ("trend", month, "", sum_weights(filter_by(records, "MonthYear", month)))
            for month in months
        ),
        *(
            (
                "annual",
                year,
                name,
                sum_weights(filter_by(year_records, "Material Class", name)),
            )
            for year in ("2024", "2025", "2026")
            for year_records in [filter_by(records, "Year", year)]
            for name in set(doc["material_classes"])
            if material in ("ALL", name)
        ),
    ]


def test_selection_views_cover_all_filter_combinations(spark, tables):
    expected = [
        (dashboard_id, site, material, *row)
        for dashboard_id, _, doc in read_latest_documents(tables, "waste")
        if doc
        for site in {"ALL", *doc["site_locations"]}
        for material in {"ALL", *doc["material_classes"]}
        for row in build_selection_view(doc, site, material)
    ]
    assert_rows_equal(jobs.published_selection_views(spark, tables), expected)


def test_waste_view_accepts_unlisted_filter_values(spark, odd_docs):
    docs = filter(lambda entry: entry[2], read_latest_documents(odd_docs, "waste"))
    expected = [
        (*ids, *row)
        for *ids, doc in docs
        for row in build_selection_view(doc, "nan", "Sharps")
    ]
    assert_rows_equal(
        jobs.published_waste_view(spark, odd_docs, site="nan", material="Sharps"),
        expected,
    )


def test_efficiency_view_matches_reference(spark, tables):
    def format_rounded(value: float | None) -> str:
        return f"{math.floor((value or 0) + 0.5):,}"

    expected = [
        (
            dashboard_id,
            position,
            point.get("label"),
            point.get("metric"),
            f"Raw Biohaz Weight: {format_rounded(point.get('bio_weight'))} lbs",
            f"Total Surgery Volume: {format_rounded(point.get('surg_hours'))} Hours",
        )
        for dashboard_id, _, points in read_latest_documents(tables, "efficiency")
        for position, point in enumerate(points or [], start=1)
    ]
    assert_rows_equal(jobs.published_efficiency_view(spark, tables), expected)


def test_document_audit_matches_reference(spark, tables):
    def is_invalid_record(record: dict) -> bool:
        return (
            None in map(record.get, RECORD_FIELDS)
            or record["Year"] != record["MonthYear"][:4]
        )

    def is_invalid_point(point: dict) -> bool:
        if None in map(point.get, POINT) or point["surg_hours"] == 0:
            return True
        return (
            abs(point["metric"] - 0.7 * point["bio_weight"] / point["surg_hours"])
            > 0.0001
        )

    def audit_document(kind: str, text: str | None) -> tuple:
        if kind == "efficiency" and (points := efficiency_document(text)) is not None:
            return "valid", len(points), sum(map(is_invalid_point, points)), None
        if kind == "waste" and (doc := waste_document(text)):
            records = doc["records"]
            dimension_fields = {
                "material_classes": "Material Class",
                "site_locations": "Site Name",
            }
            label_mismatches = sum(
                len(
                    (set(doc[name]) ^ {record.get(key) for record in records})
                    - {None, "", "nan"}
                )
                for name, key in dimension_fields.items()
            )
            return (
                "valid",
                len(records),
                sum(map(is_invalid_record, records)),
                label_mismatches,
            )
        return "missing" if text is None else "invalid", None, None, None

    expected = [
        (row[0], *audit_document(row[2], row[4]))
        for row in read_rows(PUBLISHED_DOCS, tables)
    ]
    assert_rows_equal(jobs.published_doc_audit(spark, tables), expected)


def test_publication_diff_matches_reference(spark, tables):
    histories = defaultdict(list)
    for dashboard_id, publication_id, doc in read_documents_chronologically(
        tables, "waste"
    ):
        if doc:
            record_counts = Counter(
                tuple(map(record.get, RECORD_FIELDS)) for record in doc["records"]
            )
            histories[dashboard_id].append(
                (publication_id, record_counts, sum_weights(doc["records"]))
            )
    expected = [
        (
            curr_id,
            dashboard_id,
            prev_id,
            (curr - prev).total(),
            (prev - curr).total(),
            weight - prev_weight,
        )
        for dashboard_id, history in histories.items()
        for (prev_id, prev, prev_weight), (curr_id, curr, weight) in pairwise(history)
    ]
    assert_rows_equal(jobs.publication_diff(spark, tables), expected)
