"""Tests for alias grouping, checked against all-pairs comparison, and alias-corrected totals."""

import itertools
import re
from collections import Counter

import pytest

from dockledger.operators.labels import group_aliases
from dockledger.plans.quality.jobs import corrected_site_totals, site_alias_groups
from dockledger.sources.tables import MANIFEST_ROWS
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    cleaned,
    build_manifest_lines,
    read_rows,
    write_tables,
)


@pytest.fixture(params=["sample", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def is_within_one_edit(left: str, right: str) -> bool:
    if re.findall("[0-9]", left) != re.findall("[0-9]", right):
        return False
    prefix_len = len(
        list(itertools.takewhile(lambda pair: pair[0] == pair[1], zip(left, right)))
    )
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def test_alias_groups_match_all_pairs_comparison(spark, tables):
    labels = cleaned("folded_labels", tables).query("dimension == 'site_locations'")
    labels = list(labels.itertuples())
    pairs = itertools.combinations(labels, 2)
    edges = [
        (left, right)
        for left, right in pairs
        if is_within_one_edit(left.folded, right.folded)
    ]
    expected = [
        (
            site.label,
            min(group, key=lambda member: (-member.record_count, member.label)).label,
            len(group),
            site.record_count,
            sum(member.weight for member in group),
        )
        for site, group in brute_force.find_connected_components(labels, edges).items()
    ]
    assert_rows_equal(site_alias_groups(spark, tables), expected)


def test_alias_grouping_is_transitive_and_compares_full_labels(spark):
    prefix = "ward " * 200
    names = [
        "cat",
        "cot",
        "coat",
        "boat",
        "cta",
        "a1",
        "1a",
        "1",
        "a2",
        prefix + "ab",
        prefix + "cd",
    ]
    records_df = spark.createDataFrame(
        [(name, 1.0) for name in names], ["site_name", "weight"]
    )
    group_sizes = dict(
        group_aliases(records_df).select("canonical_name", "group_size").collect()
    )
    assert group_sizes == {
        "boat": 4,
        "cta": 1,
        "1": 3,
        "a2": 1,
        prefix + "ab": 1,
        prefix + "cd": 1,
    }


def test_corrections_merge_aliases_deduplicate_and_recover_weights(spark, tmp_path):
    cells = [
        ("2024-10-05", "North", "Sharps", "100", "M1"),
        ("10/5/2024", "North ", "Sharps", "100", "M1"),
        ("2024-11-01", "NORT", "Sharps", "1,200", "M2"),
        ("2025-01-01", "north", None, "10 kg"),
        ("2025-01-01", None, None, "about 5"),
    ]
    assert_rows_equal(
        corrected_site_totals(
            spark, write_tables(tmp_path, manifest_rows=build_manifest_lines(cells))
        ),
        [
            ("North", "2024", 2, 200, 100, 1200, 1300),
            ("North", "2025", 1, 0, 0, 22.0462, 22.0462),
            ("nan", "2025", 1, 0, 0, 0, 0),
        ],
    )


def test_deduplication_runs_after_other_corrections(spark, tmp_path):
    cells = [
        (day, "North", "Sharps", "1,200", "M1") for day in ("2024-10-05", "10/5/2024")
    ]
    cells += [("2025-10-05", site, "Sharps", "50", "M2") for site in ("North", "NORT")]
    tables = write_tables(tmp_path, manifest_rows=build_manifest_lines(cells))
    result_df = corrected_site_totals(spark, tables)
    assert_rows_equal(
        result_df.select("year", "corrected_weight"), [("2024", 1200), ("2025", 50)]
    )


def parse_intended_weight(cell: str | None) -> float:
    text = (cell or "").strip().lower()
    if re.fullmatch(r"-?\d{1,3}(,\d{3})+(\.\d+)?", text, re.ASCII):
        return float(text.replace(",", ""))
    if match := re.fullmatch(r"(-?\d+(?:\.\d+)?) *(lbs?|kg)", text, re.ASCII):
        return float(match[1]) * (2.20462 if match[2] == "kg" else 1)
    return brute_force.number(cell) or 0.0


def test_corrections_match_python_reference(spark, tables):
    alias_map = dict(row[:2] for row in site_alias_groups(spark, tables).collect())
    pickups = set()
    for cells in {row[2:] for row in read_rows(MANIFEST_ROWS, tables)}:
        site, material = map(brute_force.label, cells[1:3])
        if day := brute_force.day(cells[0]):
            manifest_key = (cells[4] or "").strip() or cells
            pickups.add(
                (
                    alias_map.get(site, site),
                    day,
                    parse_intended_weight(cells[3]),
                    material,
                    manifest_key,
                )
            )
    expected_totals = Counter()
    for site, day, weight, *_ in pickups:
        expected_totals[site, str(day.year)] += weight

    result = corrected_site_totals(spark, tables).toPandas()
    corrected_totals = result.set_index(["site_name", "year"]).corrected_weight
    assert corrected_totals.to_dict() == pytest.approx(dict(expected_totals))
    assert result.published_weight.sum() == cleaned("records", tables).weight.sum()


@pytest.mark.parametrize("job", [site_alias_groups, corrected_site_totals])
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
