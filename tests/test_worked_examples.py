"""Test batch reports on small datasets against hand-calculated expected rows."""

from datetime import date, datetime

import pytest

from dockledger.cli import get_batch_jobs
from tests.support import (
    LANDED_AT,
    assert_rows_equal,
    build_manifest_lines,
    write_tables,
)

BIO, REC = "Biohazard", "Recycling"
FEBRUARY, MAY, DECEMBER = (datetime(2024, month, 1) for month in (2, 5, 12))

LINES = [
    (1, 2, "2024-01-05", "A", BIO, "100", "M1"),
    (1, 2, "2024-01-05", "A", BIO, "100", "M1"),
    (1, 3, "1/5/2024", "A ", BIO, "100", "M1"),
    (1, 4, "2024-01-05", "A", BIO, "100", "M1"),
    (1, 5),
    (1, 6, "TBD", "A", BIO, "5"),
    (1, 7, "2020-12-31", "B", REC, "7"),
    (2, 2, "2024-01-05", "A", BIO, "100", "M1"),
    (2, 3, "2024-04-01", "A", REC, "200", "M2"),
    (2, 4, "2024-04-01", "B", REC, "200", " M2"),
    (2, 5, " ", "A"),
    (3, 2, "2025-01-10", "A", REC, "1234.5"),
    (3, 3, "2024-04-02", "a", None, "1,200"),
    (3, 4, "2024-04-03", None, REC, "-2.5"),
    (3, 5, "2024-04-03", "ALL", "", "4"),
    (9, 2, "2024-04-01", "A", REC, "200", "M2"),
]
DELIVERIES = [
    (1, "a", FEBRUARY, False),
    (2, "a", MAY, False),
    (3, "b", DECEMBER, False),
    (4, "b", DECEMBER, True),
]
SELECTIONS = [
    ("ALL", "ALL"),
    ("A", REC),
    ("nan", "ALL"),
    (None, "ALL"),
    ("A ", "ALL"),
    ("A", REC),
]
BIOWASTE = [
    ("A", "2024", "January", "10"),
    ("A", "2024.0", " January", "30"),
    ("A", "2024", "February", "30"),
    ("A", "2024", "February", "50"),
    ("A", "2024", "feb", "20"),
    ("A", "2024", "March", "x"),
    ("B", "2024", "January", "60"),
    ("B", None, None, None),
]
CASES = [
    ("A", "2024", "January", "7"),
    ("A", "2024", "February", "7"),
    ("A", "2024", "2", "7"),
    ("A", "2024", "March", "0"),
    ("B", "2024", "January", "7"),
]

SITE_B_PERIOD_SUMS = {"2020-12": 7, "2020": 7, "2024-04": 200, "2024": 200}
PERIOD_SUMS_2025 = {"2025-01": 1234.5, "2025": 1234.5}
PERIOD_SUMS = {
    ("ALL", "ALL"): SITE_B_PERIOD_SUMS
    | PERIOD_SUMS_2025
    | {"2024-01": 200, "2024-04": 401.5, "2024": 601.5},
    ("ALL", BIO): {"2024-01": 200, "2024": 200},
    ("ALL", REC): SITE_B_PERIOD_SUMS
    | PERIOD_SUMS_2025
    | {"2024-04": 397.5, "2024": 397.5},
    ("A", "ALL"): PERIOD_SUMS_2025 | {"2024-01": 200, "2024-04": 200, "2024": 400},
    ("A", BIO): {"2024-01": 200, "2024": 200},
    ("A", REC): PERIOD_SUMS_2025 | {"2024-04": 200, "2024": 200},
    ("B", "ALL"): SITE_B_PERIOD_SUMS,
    ("B", REC): SITE_B_PERIOD_SUMS,
    ("a", "ALL"): {"2024-04": 0, "2024": 0},
}

EXPECTED = {
    "selection_totals": [
        (0, 9, 1843, 1843, "1,843 lbs"),
        (1, 2, 1434.5, 1435, "1,435 lbs"),
        (2, 1, -2.5, -2, "-2 lbs"),
        (3, 0, 0, 0, "0 lbs"),
        (4, 0, 0, 0, "0 lbs"),
        (5, 2, 1434.5, 1435, "1,435 lbs"),
    ],
    "trend_series": [
        (
            "ALL",
            "ALL",
            ["2020-12", "2024-01", "2024-04", "2025-01"],
            [7, 200, 401.5, 1234.5],
        ),
        ("A", REC, ["2024-04", "2025-01"], [200, 1234.5]),
        ("nan", "ALL", ["2024-04"], [-2.5]),
        ("A ", "ALL", [], []),
    ],
    "filter_cube": [
        ("ALL", "ALL", 9, 1843),
        ("ALL", BIO, 2, 200),
        ("ALL", REC, 5, 1639),
        ("A", "ALL", 4, 1634.5),
        ("A", BIO, 2, 200),
        ("A", REC, 2, 1434.5),
        ("B", "ALL", 2, 207),
        ("B", REC, 2, 207),
        ("a", "ALL", 1, 0),
    ],
    "filter_cube_by_period": [
        (*filters, "month" if "-" in period else "year", period, weight)
        for filters, sums in PERIOD_SUMS.items()
        for period, weight in sums.items()
    ],
    "period_coverage": [
        ("2024", "January", 3, 2, 100, 14, "both"),
        ("2024", "February", 2, 1, 80, 7, "both"),
        ("2024", "feb", 1, 0, 20, None, "waste_only"),
        ("2024", "2", 0, 1, None, 7, "cases_only"),
        ("2024", "March", 1, 1, 0, 0, "both"),
        ("nan", "nan", 1, 0, 0, None, "waste_only"),
    ],
    "facility_efficiency": [
        ("A", "2024", "January", 1, 40, 7, 4),
        ("A", "2024", "February", 2, 80, 7, 8),
        ("A", "2024", "March", 3, 0, 0, None),
        ("B", "2024", "January", 1, 60, 7, 6),
    ],
    "efficiency_repaired_periods": [
        ("2024-01", 100, 14, 5, 0),
        ("2024-02", 100, 14, 5, 2),
        ("2024-03", 0, 0, None, 0),
    ],
    "facility_annual_ranking": [("2024", "A", 2, 6, 6, 1), ("2024", "B", 1, 6, 6, 2)],
    "bag_utilization": [
        ("A", "2024-01", 2, 20, 30, 0.5),
        ("A", "2024-02", 2, 40, 30, 0),
        ("B", "2024-01", 1, 60, 60, 0),
    ],
    "biohazard_reconciliation": [
        ("A", "2024-01", 40, 200, -160, "both"),
        ("A", "2024-02", 80, None, 80, "log_only"),
        ("A", "2024-03", 0, None, 0, "log_only"),
        ("B", "2024-01", 60, None, 60, "log_only"),
    ],
    "dropped_rows": [
        (1, 4, "duplicate", "2024-01-05"),
        (1, 5, "blank", None),
        (1, 6, "bad_date", "TBD"),
        (2, 2, "duplicate", "2024-01-05"),
        (2, 5, "missing_date", " "),
        (9, 2, "duplicate", "2024-04-01"),
    ],
    "delivery_funnel": [
        (1, "a", 6, 1, 1, 1, 3, 0, 207),
        (2, "a", 4, 0, 1, 1, 2, 0, 400),
        (3, "b", 4, 0, 0, 0, 4, 1, 1236),
        (4, "b", 0, 0, 0, 0, 0, 0, 0),
        (9, None, 1, 0, 1, 0, 0, 0, 0),
    ],
    "surviving_duplicates": [("M1", date(2024, 1, 5), "A", BIO, 100, 2, 100)],
    "manifest_conflicts": [("M2", 2, 1, 2, 1, 200, 200)],
    "implausible_dates": [
        (1, 7, "a", "B", date(2020, 12, 31), FEBRUARY, 7, "too_old"),
        (3, 2, "b", "A", date(2025, 1, 10), DECEMBER, 1234.5, "future"),
    ],
    "label_variants": [
        ("site_locations", "A", "a", "A", 4, 1634.5),
        ("site_locations", "a", "a", "A", 1, 0),
    ],
    "grid_reconciliation": [
        ("A", 1634.5, 1634.5, 0, 0),
        ("B", 207, 200, 7, 0),
        ("a", 0, 0, 0, 0),
        ("nan", -2.5, -2.5, 0, 0),
        ("ALL", 4, 0, 0, 4),
    ],
    "reporting_gaps": [
        ("A", "2024-02", "2024-03", 2),
        ("A", "2024-05", "2024-12", 8),
        ("B", "2021-01", "2024-03", 39),
    ],
    "rolling_annual_waste": [
        ("A", "2024-01", 200, 200, 200, None),
        ("A", "2024-04", 200, 400, 400, None),
        ("A", "2025-01", 1234.5, 1234.5, 1434.5, 200),
        ("B", "2020-12", 7, 7, 7, None),
        ("B", "2024-04", 200, 200, 200, None),
        ("a", "2024-04", 0, 0, 0, None),
        ("nan", "2024-04", -2.5, -2.5, -2.5, None),
        ("ALL", "2024-04", 4, 4, 4, None),
    ],
    "material_mix_by_year": [
        ("A", "2024", BIO, 200, 0.5, None),
        ("A", "2024", REC, 200, 0.5, None),
        ("A", "2025", REC, 1234.5, 1, 0.5),
        ("B", "2020", REC, 7, 1, None),
        ("B", "2024", REC, 200, 1, None),
        ("a", "2024", "nan", 0, None, None),
        ("nan", "2024", REC, -2.5, None, None),
        ("ALL", "2024", "", 4, 1, None),
    ],
    "diversion_rates": [
        ("A", "2024", 400, 0, 200, 0.5, None),
        ("A", "2025", 1234.5, 0, 1234.5, 1, 0.5),
        ("B", "2020", 7, 0, 7, 1, None),
        ("B", "2024", 200, 0, 200, 1, None),
        ("a", "2024", 0, 0, 0, None, None),
        ("nan", "2024", -2.5, 0, -2.5, None, None),
        ("ALL", "2024", 4, 4, 0, None, None),
    ],
    "top_sites": [
        ("2020", REC, 1, "B", 7, 1),
        ("2024", BIO, 1, "A", 200, 1),
        ("2024", REC, 1, "A", 200, 0.5),
        ("2024", REC, 2, "B", 200, 0.5),
        ("2025", REC, 1, "A", 1234.5, 1),
    ],
    "delivery_overlap": [(2, 1, 1, 1 / 3), (9, 2, 1, 1)],
    "delivery_families": [(1, 1, 3, 5), (2, 1, 3, 5), (9, 1, 3, 5), (3, 3, 1, 4)],
    "file_version_changes": [
        (1, "a", 1, FEBRUARY, MAY, 3, 0, 207),
        (2, "a", 2, MAY, None, 2, 2, 293),
        (3, "b", 1, DECEMBER, DECEMBER, 4, 0, 1236),
        (4, "b", 2, DECEMBER, None, 0, 4, -1236),
    ],
    "late_restatements": [
        ("2020-12", "2024-02", 38, 1, 7, 7),
        ("2024-01", "2024-02", 1, 2, 200, 200),
        ("2024-04", "2024-05", 1, 2, 400, 400),
        ("2024-04", "2024-12", 8, 3, 1.5, 401.5),
        ("2025-01", "2024-12", -1, 1, 1234.5, 1234.5),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    def build_log_rows(rows: list[tuple]) -> list[tuple]:
        return [
            (i, facility, LANDED_AT, *cells)
            for i, (facility, *cells) in enumerate(rows)
        ]

    return write_tables(
        tmp_path_factory.mktemp("worked"),
        manifest_rows=LINES,
        deliveries=DELIVERIES,
        filter_choices=[(i, *filters) for i, filters in enumerate(SELECTIONS)],
        biowaste_log=build_log_rows(BIOWASTE),
        or_cases=build_log_rows(CASES),
    )


@pytest.fixture
def on_lines(spark, tmp_path):
    """Return a function that runs a batch job on a single delivery's manifest rows."""

    def run_job(job_name: str, rows: list[tuple], **options):
        tables_dir = write_tables(tmp_path, manifest_rows=build_manifest_lines(rows))
        return get_batch_jobs()[job_name](spark, tables_dir, **options)

    return run_job


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tables, name):
    assert_rows_equal(get_batch_jobs()[name](spark, tables), EXPECTED[name])


def test_zeroed_weights_are_classified_by_cause(on_lines):
    weights = [None, " ", "-1,200.5", "12,5", "3 LBS", "4lb", "10 kg", "0", "1e3"]
    assert_rows_equal(
        on_lines(
            "zeroed_weights", [("2024-1-1", "A", BIO, weight) for weight in weights]
        ),
        [
            ("A", "missing", 2, 0),
            ("A", "grouped", 1, -1200.5),
            ("A", "other", 1, 0),
            ("A", "pounds", 2, 7),
            ("A", "kilograms", 1, 22.0462),
        ],
    )


def test_outliers_must_exceed_threshold_and_meet_min_group_size(on_lines):
    groups = {BIO: [46, 45, *range(1, 19)], REC: [999, 0, *range(1, 19)]}
    rows = [
        ("2024-1-1", "A", name, str(weight))
        for name in groups
        for weight in groups[name]
    ]
    assert_rows_equal(on_lines("weight_outliers", rows), [(1, 2, BIO, "nan", 46, 45)])


def test_recovers_dates_in_alternate_formats(on_lines):
    day = date(2024, 10, 5)
    expected = {
        " 2024/10/5\xa0": ("yyyy/M/d", day),
        "20241005": ("yyyyMMdd", day),
        "10/05/24": ("M/d/yy", day),
        "25/10/2024": ("d/M/yyyy", day.replace(day=25)),
        "10.5.2024": ("M.d.yyyy", day),
        "25.10.2024": ("d.M.yyyy", day.replace(day=25)),
        "OCT 5, 2024": ("MMM d, yyyy", day),
        "october 05 2024": ("MMM d yyyy", day),
        "5 Oct 2024": ("d MMM yyyy", day),
        "2024-10": ("yyyy-MM", day.replace(day=1)),
    }
    unparseable = [
        "45570",
        "2/29/2023",
        "Sept 5 2024",
        "0999/1/1",
        "10x5x2024",
        "2024-1",
        "２０２４-10",
    ]
    expected |= dict.fromkeys(unparseable, (None, None))
    rows = [
        (text, " A", None, "1,2")
        for text in [*expected, "20241005", "2024-10-05", "", None]
    ]
    assert_rows_equal(
        on_lines("recovered_dates", rows),
        [
            (1, row_no, text, *expected[text], "A", "nan", 0)
            for row_no, text in enumerate(expected, 2)
        ],
    )
    day_first_df = on_lines("recovered_dates", [("10.5.2024",)], forms=["d.M.yyyy"])
    assert day_first_df.first().service_day == date(2024, 5, 10)
