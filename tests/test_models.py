"""Model tests: holdout accuracy on sample tables and expected results on small synthetic ones."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest

from dockledger.errors import InputError
from dockledger.functions.periods import MONTH_NAMES
from dockledger.models.service_lines import fit_rates, nonnegative_least_squares
from dockledger.plans.estimates import jobs
from dockledger.plans.inputs import load_logs
from dockledger.sources.tables import SHEET_HEADERS, SHEET_ROWS
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    cleaned,
    log_rows,
    build_manifest_lines,
    read_rows,
    write_tables,
)

PLACEHOLDERS = ["nan", ""]
LINE_KEY_COLUMNS = ["delivery_id", "row_no"]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "sf0.1"])
def tables(request, data_dir):
    return str(data_dir / request.param)


def get_line_keys(pdf: pd.DataFrame) -> list[tuple]:
    return sorted(pdf[LINE_KEY_COLUMNS].itertuples(index=False, name=None))


def test_class_model_beats_per_container_mode_baseline(spark, tables):
    records = cleaned("records", tables)
    is_training = (records.year < "2026") & ~records.material_class.isin(PLACEHOLDERS)
    result = jobs.material_class_model(spark, tables).toPandas()

    assert get_line_keys(result) == get_line_keys(records[~is_training])
    assert set(result.predicted_class) <= set(records[is_training].material_class)
    assert result.confidence.between(0, 1).all()
    assert (
        (result.split == "unlabelled") == result.material_class.isin(PLACEHOLDERS)
    ).all()

    by_container = records[is_training].groupby("container_type").material_class
    mode_by_container = by_container.agg(lambda classes: classes.mode()[0])
    test_pdf = result[result.split == "test"].merge(
        records[[*LINE_KEY_COLUMNS, "container_type"]]
    )
    baseline = (
        test_pdf.container_type.map(mode_by_container) == test_pdf.material_class
    ).mean()
    accuracy = (test_pdf.predicted_class == test_pdf.material_class).mean()
    assert accuracy >= baseline + 0.1


def test_class_model_predicts_record_without_usable_features(spark, tmp_path):
    train_rows = [
        ("2025-01-01", "A", "Sharps", "9", f"M{n}", "Acme", "Bin") for n in range(5)
    ]
    train_rows += [
        ("2025-01-01", "A", "Landfill", "900", f"M{n}", "Bolt", "Skip")
        for n in range(3)
    ]
    unlabelled_rows = [
        ("2026-01-01",),
        ("2020-01-01", "B", None, "-1", None, " Bolt", "Skip", "\n"),
    ]
    tables = write_tables(
        tmp_path, manifest_rows=build_manifest_lines(unlabelled_rows + train_rows)
    )
    result = jobs.material_class_model(spark, tables).select(
        "row_no", "predicted_class"
    )
    assert_rows_equal(result, [(2, "Sharps"), (3, "Landfill")])


@pytest.mark.parametrize("job", [jobs.material_class_model, jobs.weight_imputation])
def test_model_raises_without_training_data(spark, tmp_path, job):
    tables = write_tables(
        tmp_path, manifest_rows=build_manifest_lines([("2026-01-01", "A", "B", "1")])
    )
    with pytest.raises(InputError, match="to learn from"):
        job(spark, tables)


def test_weight_model_beats_per_class_median_baseline(spark, tables):
    records = cleaned("records", tables)
    train_pdf = records[(records.year < "2026") & (records.weight > 0)]
    holdout_pdf = records[(records.year >= "2026") & (records.weight > 0)]
    result = jobs.weight_imputation(spark, tables).toPandas()

    missing_pdf = result[result.split == "missing"]
    assert get_line_keys(missing_pdf) == get_line_keys(records[~records.is_weighed])
    assert missing_pdf.actual_weight.isna().all()
    assert get_line_keys(result[result.split == "test"]) == get_line_keys(holdout_pdf)
    assert result.predicted_weight.between(0, math.inf, inclusive="neither").all()

    test_pdf = result.merge(holdout_pdf)
    assert (test_pdf.actual_weight == test_pdf.weight).all()
    medians = test_pdf.material_class.map(
        train_pdf.groupby("material_class").weight.median()
    )
    baseline_mae = (
        (medians.fillna(train_pdf.weight.median()) - test_pdf.weight).abs().mean()
    )
    model_mae = (test_pdf.predicted_weight - test_pdf.weight).abs().mean()
    assert model_mae <= 0.8 * baseline_mae


def test_weight_predictions_are_finite_on_edge_cases(spark, odd):
    result = jobs.weight_imputation(spark, odd).toPandas()
    assert result.predicted_weight.between(0, math.inf, inclusive="neither").all()


def test_forecast_beats_seasonal_naive_baseline(spark, tables):
    records = cleaned("records", tables)
    totals = records.groupby(["site_name", "month_year"]).weight.sum()
    month_counts = (
        records[records.year == "2025"].groupby("site_name").month_year.nunique()
    )
    expected = [
        (
            site,
            month,
            totals.get((site, month), 0),
            totals.get((site, f"2025{month[4:]}"), 0),
        )
        for site in set(month_counts[month_counts >= 6].index) - set(PLACEHOLDERS)
        for month in (f"2026-0{month_no}" for month_no in range(1, 7))
    ]
    result = jobs.waste_forecast(spark, tables)
    assert_rows_equal(result.drop("forecast_weight"), expected)

    result = result.toPandas()
    assert result.forecast_weight.between(0, math.inf, inclusive="left").all()
    error = (result.forecast_weight - result.actual_weight).abs().sum()
    assert error < (result.year_ago_weight - result.actual_weight).abs().sum()


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    train_rows = [(f"2025-{month}-1", "Open", "A", "100") for month in range(1, 13)]
    train_rows += [(f"2025-{month}-1", "Closed", "A", "100") for month in range(1, 7)]
    train_rows += [(f"2025-{month}-1", "Refunds", "A", "-5") for month in range(6, 13)]
    future_rows = [("2026-1-1", site, "A", "1e6") for site in ("Open", "Closed", "New")]
    tables = write_tables(
        tmp_path, manifest_rows=build_manifest_lines(train_rows + future_rows)
    )
    result = jobs.waste_forecast(spark, tables).select("site_name", "forecast_weight")
    assert_rows_equal(result, [("Open", 100.0), ("Closed", 0.0), ("Refunds", 0.0)] * 6)


def test_forecast_learns_seasonality_from_all_prior_years(spark, tmp_path):
    rows = [(f"2025-{month}-1", "Open", "A", "100") for month in range(1, 13)]
    rows += [("2010-1-1", "Old", "A", "900"), ("2010-2-1", "Old", "A", "100")]
    result = jobs.waste_forecast(
        spark, write_tables(tmp_path, manifest_rows=build_manifest_lines(rows))
    )
    forecasts = dict(result.select("month_year", "forecast_weight").collect())
    assert forecasts["2026-01"] > forecasts["2026-03"] > forecasts["2026-02"]


def proportional_fit(tables: str) -> list[tuple]:
    records = cleaned("records", tables).query("'2024' <= year <= '2026'")
    records_with_site = records[~records.site_name.isin(PLACEHOLDERS)]
    months = [
        f"{year}-{month:02d}" for year in (2024, 2025, 2026) for month in range(1, 13)
    ]
    totals = records_with_site.groupby(["site_name", "month_year"]).weight.sum()
    pivot_pdf = totals[totals > 0].unstack().reindex(columns=months).fillna(0)
    weights = pivot_pdf.to_numpy()
    observed = (weights > 0) * 1.0

    month_factors = np.ones(len(months))
    for _ in range(20_000):
        site_factors = weights.sum(axis=1) / (observed @ month_factors)
        month_factors = weights.sum(axis=0) / np.maximum(
            site_factors @ observed, 1e-300
        )
    edges = [(site, months[month]) for site, month in zip(*observed.nonzero())]
    components = brute_force.find_connected_components(
        [*range(len(pivot_pdf)), *months], edges
    )
    return [
        (
            name,
            months[month],
            site_factors[site] * month_factors[month] if is_connected else None,
        )
        for site, name in enumerate(pivot_pdf.index)
        for month in range(*observed[site].nonzero()[0][[0, -1]])
        for is_connected in [months[month] in components[site]]
        if not observed[site, month]
    ]


def test_missing_month_estimates_match_iterative_proportional_fitting(
    spark, sample, odd
):
    for tables in (sample, odd):
        assert_rows_equal(
            jobs.missing_month_estimates(spark, tables), proportional_fit(tables)
        )


def test_missing_months_are_imputed_only_within_connected_component(spark, tmp_path):
    weights_by_site = {
        "Gappy": {1: 1, 2: -4, 6: 1e5},
        "Island": {4: 7},
        "nan": {1: 1, 9: 1},
    }
    weights_by_site |= {"A": {1: 3, 2: 30}, "B": {2: 0.5, 3: 5}}
    rows = [
        (f"2024-{month}-1", site, "Any", str(weight))
        for site, weights in weights_by_site.items()
        for month, weight in weights.items()
    ]
    tables = write_tables(tmp_path, manifest_rows=build_manifest_lines(rows))
    estimates = {"2024-02": 10.0, "2024-03": 100.0, "2024-04": None, "2024-05": None}
    expected = [("Gappy", *estimate) for estimate in estimates.items()]
    assert_rows_equal(jobs.missing_month_estimates(spark, tables), expected)


def compute_min_nnls_error(hours: np.ndarray, pounds: np.ndarray) -> float:
    errors = [pounds @ pounds]
    for size in range(1, hours.shape[1] + 1):
        for subset in itertools.combinations(range(hours.shape[1]), size):
            rates = np.linalg.lstsq(hours[:, subset], pounds, rcond=None)[0]
            if (rates >= 0).all():
                errors.append(((hours[:, subset] @ rates - pounds) ** 2).sum())
    return min(errors)


@pytest.mark.parametrize("block_size", [512, 7])
def test_service_line_rates_minimize_squared_error(spark, sample, odd, block_size):
    for tables in (sample, odd):
        join_keys = ["facility", "year", "month"]
        operating_months = cleaned("operating_months", tables).dropna(subset="facility")
        cases = (
            cleaned("log_rows", tables)
            .query("is_case")
            .merge(operating_months[join_keys])
        )
        hours = (
            cases.groupby([*join_keys, "service_line"])
            .amount.sum()
            .unstack(fill_value=0)
        )
        pounds = (
            operating_months.set_index(join_keys).bio_weight[hours.index].to_numpy()
        )

        result = fit_rates(*load_logs(spark, tables), block_size)
        assert_rows_equal(result.drop("lbs_per_hour"), hours.sum().items())
        rates = result.toPandas().set_index("service_line").lbs_per_hour
        assert (rates >= 0).all()
        error = ((hours @ rates - pounds) ** 2).sum()
        assert error == pytest.approx(compute_min_nnls_error(hours.to_numpy(), pounds))


@pytest.mark.parametrize("seed", range(40))
def test_nonnegative_least_squares_with_few_points_and_dependent_columns(seed):
    rng = np.random.default_rng(seed)
    hours = rng.normal(1, 1, (rng.integers(1, 12), 6))
    hours[:, 1], hours[:, 2] = 2 * hours[:, 0], 0
    pounds = rng.normal(1, 3, len(hours))
    rates = nonnegative_least_squares(hours.T @ hours, hours.T @ pounds)
    assert (rates >= 0).all()
    error = ((hours @ rates - pounds) ** 2).sum()
    assert error == pytest.approx(compute_min_nnls_error(hours, pounds), abs=1e-9)


def test_service_line_rates_recover_exact_rates(spark, tmp_path):
    hours = dict(zip(MONTH_NAMES, [(1, 0), (2, 5), (4, 1)]))
    cases = [
        ("2024", month, str(duration), service_line)
        for month, durations in hours.items()
        for duration, service_line in zip(durations, (" Eyes", None))
    ]
    waste = [
        ("2024", month, str(3 * eyes + 10 * other))
        for month, (eyes, other) in hours.items()
    ]
    tables = write_tables(
        tmp_path, biowaste_log=log_rows(waste), or_cases=log_rows(cases)
    )
    assert_rows_equal(
        jobs.service_line_rates(spark, tables), [("Eyes", 7, 3), ("nan", 6, 10)]
    )


def test_service_line_rates_are_optimal_for_hundreds_of_lines(spark, tmp_path):
    rng = np.random.default_rng(2)
    hours = rng.integers(1, 9, (600, 300)) * (rng.random((600, 300)) < 0.05)
    pounds = np.rint(hours @ rng.uniform(0, 9, 300) + rng.normal(0, 30, 600))
    months = [(str(1000 + n), "May") for n in range(600)]
    cases = [
        (*months[n], str(hours[n, line]), f"{line:03d}")
        for n, line in zip(*hours.nonzero())
    ]
    waste = [(*month, str(weight)) for month, weight in zip(months, pounds)]
    tables = write_tables(
        tmp_path, biowaste_log=log_rows(waste), or_cases=log_rows(cases)
    )

    rates = np.array(
        [row[2] for row in sorted(jobs.service_line_rates(spark, tables).collect())]
    )
    neg_gradient = hours.T @ (pounds - hours @ rates)
    assert (
        rates.min() == 0
        and neg_gradient.max() < 1e-6
        and neg_gradient[rates > 0].min() > -1e-6
    )


def check_clusters(result: pd.DataFrame, tables: str) -> float:
    """Validate counts, centroid distances and assignments; return the unexplained variance ratio."""
    records = cleaned("records", tables).query("weight > 0")
    for column in ("site_name", "material_class"):
        records = records[~records[column].isin(PLACEHOLDERS)]
    counts = records.groupby("site_name").size()
    result = result.set_index("site_name").sort_index()
    assert result.record_count.to_dict() == counts[counts >= 30].to_dict()

    totals = (
        records.groupby(["site_name", "material_class"])
        .weight.sum()
        .unstack(fill_value=0)
    )
    profiles = totals.div(totals.sum(axis=1), axis=0).loc[result.index]
    assert set(result.cluster_no) == set(
        range(1, min(5, len(profiles.drop_duplicates())) + 1)
    )
    centroids = profiles.groupby(result.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), result.cluster_no - 1]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-7)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.95
    return (assigned_distances**2).sum() / (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_site_clusters_explain_at_least_half_of_variance(spark, tables):
    unexplained_ratio = check_clusters(
        jobs.site_mix_clusters(spark, tables).toPandas(), tables
    )
    assert unexplained_ratio <= 0.5


@pytest.mark.parametrize(
    "mixes", [[10, 20], [0] * 12 + [30], [0] * 12 + [1, 2, 29, 30]]
)
def test_site_clusters_separate_few_distinct_profiles(spark, tmp_path, mixes):
    shared_classes = [f"Class {n}" for n in range(9)]
    rows = [
        ("2024-1-1", f"Site {site}", material, "1", str(pickup))
        for site, sharps in enumerate(mixes)
        for pickup, material in enumerate(
            ["Sharps"] * sharps + ["Glass"] * (30 - sharps) + shared_classes
        )
    ]
    tables = write_tables(tmp_path, manifest_rows=build_manifest_lines(rows))
    unexplained_ratio = check_clusters(
        jobs.site_mix_clusters(spark, tables).toPandas(), tables
    )
    assert unexplained_ratio == pytest.approx(0)


def test_site_clusters_handle_high_cardinality_classes(spark, tmp_path):
    rows = [
        ("2024-1-1", f"Site {site}", f"Class {site % 5} {n}", "1")
        for site in range(10)
        for n in range(300)
    ]
    tables = write_tables(tmp_path, manifest_rows=build_manifest_lines(rows))
    unexplained_ratio = check_clusters(
        jobs.site_mix_clusters(spark, tables).toPandas(), tables
    )
    assert unexplained_ratio == pytest.approx(0)


def test_column_roles_are_inferred_from_cell_values(spark, tables):
    layouts = {
        row[0]: brute_force.resolve_headers(row[2])
        for row in read_rows(SHEET_HEADERS, tables)
    }
    expected = {
        (sheet_id, col_no, "extra" if kind == "extra" else final_name)
        for sheet_id, _, cells in read_rows(SHEET_ROWS, tables)
        for columns, rejected in [layouts.get(sheet_id, ([], True))]
        if not rejected and [kind for *_, kind in columns].count("exact") < 4
        for col_no, ((_, final_name, kind), cell) in enumerate(
            zip(columns, cells), start=1
        )
        if cell is not None
    }
    result = jobs.column_role_model(spark, tables)
    assert_rows_equal(result.drop("predicted_role"), expected)

    result = result.toPandas()
    is_match = result.resolved_role == result.predicted_role
    assert is_match[result.resolved_role != "extra"].mean() >= 0.8
    assert is_match[result.resolved_role == "extra"].mean() >= 0.5


def test_column_roles_ignore_headers_and_positions(spark, tmp_path):
    standard_headers = [
        "Service Date",
        "Site Name",
        "Material Class",
        "Weight (lbs)",
        "Form",
    ]
    rows = [
        [f"2024-01-{n}", "North Clinic", "Sharps", f"{n}.5", f"M-{n}"]
        for n in range(1, 20)
    ]
    tables = write_tables(
        tmp_path,
        sheet_headers=[
            (1, "a", standard_headers),
            (2, "b", ["Site Name", "Q", "Z", None, "Empty"]),
        ],
        sheet_rows=[(1, row_no, row) for row_no, row in enumerate(rows, start=2)]
        + [
            (2, 2, ["7.25", "sharps", "South Clinic", "2025-3-4", None, "surplus"]),
            (2, 3, []),
        ],
    )
    result = jobs.column_role_model(spark, tables).select("col_no", "predicted_role")
    assert_rows_equal(
        result, enumerate(["weight", "material_class", "site_name", "service_date"], 1)
    )


def test_review_queue_flags_only_injected_anomalies(spark, tmp_path):
    rng = random.Random(1)
    class_profiles = {
        "Biohazard": (40, "MedHaul", "Red tub", "red bags"),
        "Landfill": (600, "CityHaul", "Dumpster", "general trash"),
        "Cardboard": (600, "FibreHaul", "Bale", "flat boxes"),
    }
    pickups = [
        (material, str(weight + rng.randint(0, 4)), f"M{n}", hauler, container, notes)
        for material, (weight, hauler, container, notes) in class_profiles.items()
        for n in range(400)
    ]
    injected_pickups = [
        ("Landfill", "600", "X1", "CityHaul", "Dumpster", "red bags"),
        ("Landfill", "600", "X2", "MedHaul", "Dumpster", None),
        ("Landfill", "41", "X3", "MedHaul", "Red tub", "red bags"),
        ("LANDFILL", "600", "X4", "CityHaul", "Dumpster", "general trash"),
        ("Landfill", None, "X5", None, None, None),
        (None, "41", "X6", "MedHaul", "Bale", "general trash"),
    ]
    lines = build_manifest_lines(
        ("2024-1-1", "North", *pickup) for pickup in injected_pickups + pickups
    )
    review_df = jobs.missorted_waste_review(
        spark, write_tables(tmp_path, manifest_rows=lines)
    )
    assert_rows_equal(
        review_df.select("position", "row_no", "likely_class", "odd_cells"),
        [
            (1, 4, "Biohazard", "container_type, hauler, notes"),
            (2, 2, "Landfill", "notes"),
            (3, 3, "Landfill", "hauler"),
        ],
    )


def test_rare_and_case_variant_classes_are_reviewed_and_predicted(spark, tmp_path):
    pickup_counts = {
        ("Radioactive", "9", "IsoHaul", "Lead drum"): 3,
        ("Biohazard", "40", "MedHaul", "Red tub"): 2_500,
        ("Landfill", "600", "CityHaul", "Dumpster"): 2_500,
    }
    anomalies = [
        (name, "600", "CityHaul", "Dumpster") for name in ("BIOHAZARD", "Radioactive")
    ]
    pickups = [*anomalies, (None, "9", "IsoHaul", "Lead drum")]
    pickups += [pickup for pickup, count in pickup_counts.items() for _ in range(count)]
    rows = [
        ("2024-1-1", "A", *pickup[:2], str(n), *pickup[2:])
        for n, pickup in enumerate(pickups)
    ]
    tables = write_tables(tmp_path, manifest_rows=build_manifest_lines(rows))

    review_df = jobs.missorted_waste_review(spark, tables)
    assert_rows_equal(
        review_df.select("row_no", "likely_class"), [(2, "Landfill"), (3, "Landfill")]
    )
    assert (
        jobs.material_class_model(spark, tables).first().predicted_class
        == "Radioactive"
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.material_class_model,
        jobs.weight_imputation,
        jobs.missing_month_estimates,
        jobs.waste_forecast,
        jobs.site_mix_clusters,
        jobs.missorted_waste_review,
        jobs.service_line_rates,
        jobs.column_role_model,
    ],
)
def test_empty_tables_produce_empty_estimates(spark, empty, job):
    assert job(spark, empty).collect() == []
