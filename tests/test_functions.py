"""Tests for column functions, using explicit cases and fuzzing against a Python reference."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from dockledger.functions import dates, numbers, periods, text
from tests import brute_force


@pytest.fixture
def evaluate(spark):
    def apply_to_values(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return apply_to_values


def generate_corrupted_texts(seeds: list[str], alphabet: str) -> list[str | None]:
    """Generate synthetic fuzz inputs by randomly mutating the seed strings."""
    rng, cells = random.Random(3), [None]
    for _ in range(20_000):
        cell = rng.choice(seeds)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(cell))
            cell = (
                cell[:pos]
                + rng.choice([*alphabet, ""])
                + cell[pos + rng.randint(0, 1) :]
            )
        cells.append(cell)
    return cells


def test_coerce_number_parses_plain_numbers_and_defaults_to_zero(evaluate):
    valid = {
        "12.5": 12.5,
        " 7\xa0": 7,
        "1e3": 1000,
        "-3": -3,
        "+75": 75,
        ".5": 0.5,
        "120.": 120,
    }
    invalid = [
        "1,200",
        "12 lbs",
        "",
        None,
        "NaN",
        "inf",
        "5d",
        "1_000",
        "１２",
        "1e999",
        "0x1p3",
    ]
    assert evaluate(numbers.coerce_number, [*valid, *invalid]) == [*valid.values()] + [
        0
    ] * len(invalid)


def test_number_parsing_matches_python_reference(evaluate):
    cells = generate_corrupted_texts(
        ["12.5", "-3", "1e3", ".5", "2.5E+2", "1e308", "0"], "0129.+-eEdf_, \n　٣"
    )
    assert evaluate(numbers.plain_number, cells) == [
        brute_force.number(cell) for cell in cells
    ]


def test_extra_date_formats_are_used_as_fallbacks(evaluate):
    cells = ["1/2/2024", "13/2/2024", "Oct 5, 2024", "5 Oct 2024", None]
    parsed = evaluate(
        lambda cell: dates.coerce_date(cell, ["d/M/yyyy", "MMM d, yyyy"]), cells
    )
    assert parsed == [
        date(2024, 1, 2),
        date(2024, 2, 13),
        date(2024, 10, 5),
        None,
        None,
    ]
    with pytest.raises(ValueError, match="one year and one month"):
        dates.coerce_date("value", ["M/d"])


def test_coerce_date_ignores_time_and_utc_offset(evaluate):
    cells = [
        "2024-10-05",
        "2024-10-5 13:00:00",
        "2024-10-05T23:30:00-08:00",
        "\t10/5/2024 1:00",
    ]
    assert evaluate(dates.coerce_date, cells) == [date(2024, 10, 5)] * len(cells)


def test_coerce_date_returns_null_for_invalid_input(evaluate):
    cells = [
        "2024-02-30",
        "45570",
        "20250114",
        "2025-06",
        "3/4/25",
        "0000-00-00",
        "--",
        "",
        None,
    ]
    assert evaluate(dates.coerce_date, cells) == [None] * len(cells)


def test_date_parsing_matches_python_reference(evaluate):
    seeds = [
        "2024-2-29",
        "1000-01-01 9:05",
        "2025-12-31T23:59:59.25-08:00",
        "12/31/2025 0:00:00",
    ]
    cells = generate_corrupted_texts(seeds, "01239-/:TZ. \n\xa0٣")
    assert evaluate(dates.coerce_date, cells) == [
        brute_force.day(cell) for cell in cells
    ]


def test_month_indexes_round_trip(evaluate):
    months = ["0000-01", "1999-12", "2024-01", "9999-12"]
    assert (
        evaluate(lambda key: dates.month_from_index(dates.month_index(key)), months)
        == months
    )


def test_label_trimming_matches_python_strip(evaluate):
    cells = [
        None,
        "",
        " \t",
        *(f"{chr(code)}a  B{chr(code)}" for code in range(0x3100)),
    ]
    assert evaluate(text.clean_text, cells) == [
        brute_force.label(cell) for cell in cells
    ]


def test_fold_label_normalizes_case_whitespace_and_unicode(evaluate):
    assert evaluate(text.fold_label, ["CLÍNICA \xa0Sur"]) == ["clínica sur"]


def test_digest_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "b"),
        ("ab", ""),
        ("null", "a"),
    ]
    df = spark.createDataFrame(rows, "one string, other string")
    assert df.select(text.digest("one", "other")).distinct().count() == len(rows)


def test_round_metric_rounds_half_to_even(evaluate):
    cases = {
        0.03125: 0.0312,
        0.09375: 0.0938,
        0.03125 + 1e-12: 0.0312,
        0.03125 + 1e-8: 0.0313,
    }
    cases |= {-0.03125: -0.0312, 1e20: 1e20, None: None}
    assert evaluate(numbers.round_metric, cases, "double") == list(cases.values())


def test_format_quantity_rounds_half_up_without_negative_zero(evaluate):
    cases = {
        2.5: "3",
        -2.5: "-2",
        -0.5: "0",
        0.49999999999999994: "0",
        1234.5: "1,235",
        None: "0",
    }
    formatted = evaluate(
        lambda value: numbers.format_quantity(value, "lbs"), cases, "double"
    )
    assert formatted == [f"{rounded} lbs" for rounded in cases.values()]


def test_clean_year_strips_one_trailing_point_zero(evaluate):
    assert evaluate(periods.clean_year, [" 2024.0", "2024.0.0", None]) == [
        "2024",
        "2024.0",
        "nan",
    ]


def test_month_formats_are_normalized(evaluate):
    cells = ["October", "oCT", "10", "09", "9", "Sept", "0", "13", "010", "nan"]
    normalized = evaluate(
        lambda month: periods.lenient_calendar_month(F.lit("2024"), month), cells
    )
    assert normalized == ["2024-10"] * 3 + ["2024-09"] * 2 + [None] * 5
