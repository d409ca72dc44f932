"""Tests that compare approximate aggregates and samples with exact results."""

import math

import pytest

from dockledger.operators import quality
from dockledger.operators.records import identified_records
from dockledger.plans.quality.jobs import audit_sample
from dockledger.plans.reports.jobs import distinct_manifests, weight_quantiles
from dockledger.sources.tables import MANIFEST_ROWS
from tests.support import cleaned


@pytest.fixture(params=["sample", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    records = cleaned("records", tables).query("weight > 0")
    groups = dict(list(records.groupby(["year", "material_class"]).weight))
    result = weight_quantiles(spark, tables).collect()
    assert sorted(row[:2] for row in result) == sorted(groups)
    for row in result:
        weights = groups[row[:2]]
        assert row.record_count == len(weights)
        assert (row.min_weight, row.max_weight) == (weights.min(), weights.max())
        assert list(row[3:]) == sorted(row[3:])
        for value, rank in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert (
                (weights < value).mean() - 0.005
                <= rank
                <= (weights <= value).mean() + 0.005
            )


def test_distinct_manifest_counts_are_within_five_percent(spark, tables):
    records = cleaned("records", tables).dropna(subset="manifest_no")
    rollup_columns = {"site_month": [], "site": ["month_year"], "month": ["site_name"]}
    expected = {}
    for grain, columns in (
        rollup_columns | {"all": ["site_name", "month_year"]}
    ).items():
        rows = records.assign(grain=grain, **dict.fromkeys(columns, "ALL"))
        expected |= (
            rows.groupby(["grain", "site_name", "month_year"])
            .manifest_no.nunique()
            .to_dict()
        )
    result = distinct_manifests(spark, tables).collect()
    assert sorted(row[:3] for row in result) == sorted(expected)
    for row in result:
        assert row.manifest_count == pytest.approx(expected[row[:3]], rel=0.05, abs=2)


def test_audit_sample_is_uniform_and_stratified_by_site(spark, tables):
    records = cleaned("records", tables).query("site_name not in ['nan', '']")
    records = records.sort_values(["delivery_id", "row_no"])
    by_site = records.groupby("site_name")
    records = records.assign(
        place=by_site.cumcount() + 0.5, of=by_site.weight.transform("size")
    )

    result = audit_sample(spark, tables).toPandas()
    sampled = result.drop_duplicates(["delivery_id", "row_no"]).merge(records)
    assert len(sampled) == len(result)
    assert sampled.groupby("site_name").size().equals(by_site.size().clip(upper=20))
    assert (sampled.stands_for == sampled.of / sampled.of.clip(upper=20)).all()
    assert (sampled.place / sampled.of).mean() == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(sampled))
    )


def test_audit_sample_depends_on_seed_not_row_order(spark, odd):
    reordered_df = (
        MANIFEST_ROWS.read(spark, odd).orderBy("notes", "weight_lbs").repartition(7)
    )
    sampled = set(audit_sample(spark, odd).collect())
    assert (
        set(quality.sample_per_site(identified_records(reordered_df)).collect())
        == sampled
    )
    assert set(audit_sample(spark, odd, seed=1).collect()) != sampled


@pytest.mark.parametrize("job", [weight_quantiles, distinct_manifests, audit_sample])
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
