"""Edge-case tests for the efficiency index and the analyses built on it."""

import pytest

from dockledger.functions.periods import MONTH_NAMES
from dockledger.plans.surgical import jobs
from tests.support import assert_rows_equal, log_rows, write_tables

# Seventeen months of reference data: (label, pounds, surgery minutes, expected index).
KNOWN_SERIES = [
    ("October 2024", 100263, 174483, 24.1344),
    ("November 2024", 94291, 160406, 24.6887),
    ("December 2024", 91508, 153858, 24.9798),
    ("January 2025", 99662, 170514, 24.5482),
    ("February 2025", 91896, 154311, 25.012),
    ("March 2025", 102137, 167782, 25.5674),
    ("April 2025", 100276, 168801, 24.95),
    ("May 2025", 94391, 169242, 23.4246),
    ("June 2025", 86623, 165526, 21.9794),
    ("July 2025", 90768, 189094, 20.1606),
    ("August 2025", 90227, 176531, 21.4667),
    ("September 2025", 88938, 171829, 21.739),
    ("October 2025", 89646, 178885, 21.0478),
    ("November 2025", 81597, 152403, 22.4869),
    ("December 2025", 85889, 165488, 21.7982),
    ("January 2026", 85036, 174965, 20.4127),
    ("February 2026", 72437, 148949, 20.4255),
]


@pytest.fixture
def logs(tmp_path):
    """Return a function that writes input tables from (year, month, pounds, hours) rows."""

    def write_logs(rows: list[tuple]) -> str:
        biowaste = [(year, month, str(pounds)) for year, month, pounds, _ in rows]
        cases = [(year, month, str(hours)) for year, month, _, hours in rows]
        return write_tables(
            tmp_path, biowaste_log=log_rows(biowaste), or_cases=log_rows(cases)
        )

    return write_logs


def test_index_matches_known_series_in_order(spark, logs):
    rows = [
        (*label.split()[::-1], lbs, minutes / 60)
        for label, lbs, minutes, _ in KNOWN_SERIES
    ]
    series = sorted(jobs.surgical_efficiency(spark, logs(sorted(rows))).collect())
    assert [(row.label, row.metric) for row in series] == [
        row[::3] for row in KNOWN_SERIES
    ]


def test_index_is_null_when_hours_sum_to_zero(spark, logs):
    tables = logs([("2024", "May", 5, hours) for hours in (0.1, 0.2, -0.3)])
    assert_rows_equal(
        jobs.surgical_efficiency(spark, tables), [(1, "May 2024", 15, 0, None)]
    )
    assert jobs.efficiency_month_over_month(spark, tables).isEmpty()


def test_small_net_sum_of_large_amounts_is_not_treated_as_rounding_error(spark, logs):
    tables = logs([("2024", "May", amount, amount) for amount in (1e15, -1e15, 100)])
    assert_rows_equal(
        jobs.surgical_efficiency(spark, tables), [(1, "May 2024", 100, 100, 0.7)]
    )


def test_month_over_month_compares_only_consecutive_months(spark, logs):
    rows = [
        ("2024", "December", 10, 7),
        ("2025", "January", 40, 14),
        ("2025", "March", 10, 7),
    ]
    assert_rows_equal(
        jobs.efficiency_month_over_month(spark, logs(rows)),
        [
            ("2024-12", 1, *[None] * 4),
            ("2025-01", 2, 1, 1, 3, -2),
            ("2025-03", 1, *[None] * 4),
        ],
    )


def test_spike_requires_six_prior_months_and_index_above_threshold(spark, logs):
    pounds = [40, 40, 40, 40, 40, 400, 50, 51]
    tables = logs(
        [("2024", month, weight, 7) for month, weight in zip(MONTH_NAMES, pounds)]
    )
    assert_rows_equal(
        jobs.efficiency_spikes(spark, tables), [("North", "2024-08", 5.1, 4, 7)]
    )


@pytest.mark.parametrize(
    ("points", "fit"),
    [
        ([(12, 1), (14, 2), (18, 4)], (10, 2, 1)),
        ([(12, 1), (14, 2)], (None, None, None)),
        ([(12, 0.1), (14, 0.1), (18, 0.1)], (None, None, None)),
        ([(12, 1), (12, 2), (12, 4)], (12, 0, None)),
    ],
)
def test_regression_requires_three_points_and_nonzero_variance(
    spark, logs, points, fit
):
    tables = logs(
        [("2024", month, *point) for month, point in zip(MONTH_NAMES, points)]
    )
    assert_rows_equal(
        jobs.waste_hours_regression(spark, tables), [("North", len(points), *fit)]
    )
