"""Impute waste for the months that a site did not report.

The estimate is a site factor times a month factor, fitted so that over the observed months they
reproduce every site's and every month's total. Site factors follow from the month factors, which
leaves one unknown per month regardless of the number of sites. Newton's method converges in a few
passes over the sites, whereas iterative proportional fitting can need thousands.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.errors import InputError
from dockledger.execution import checkpoint
from dockledger.functions.dates import month_from_index, month_index
from dockledger.models.moments import dense_vector, sparse_vector, sum_batch_matrices
from dockledger.operators.records import exclude_placeholders, sum_weight_by

# Convergence threshold for the step size. The remaining error is roughly its square.
STEP_TOLERANCE = 1e-6
MAX_ITERATIONS = 100


def estimate_missing_months(
    records: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate each site's missing months between its first and last observed month.

    A month is observed if its total weight is positive. The estimate is null if no path of observed
    site-months connects the site to the month.
    """
    start = first_year * 12
    num_months = (last_year - first_year + 1) * 12
    month_offset = F.col("slot")
    weight = F.col("weight")
    indexed = records.withColumn("slot", month_index("month_year") - start)
    totals = sum_weight_by(
        indexed.filter(month_offset.between(0, num_months - 1)), "site_name", "slot"
    )
    observed = exclude_placeholders(totals, "site_name").filter(weight > 0)
    sites = observed.groupBy("site_name").agg(
        sparse_vector(month_offset, weight).alias("weights"),
        F.sum(weight).alias("total"),
        F.min(month_offset).alias("first"),
        F.max(month_offset).alias("last"),
    )
    sites = checkpoint(sites.withColumn("weights", dense_vector("weights", num_months)))

    factors, components = (
        F.lit(array.tolist()) for array in _fit(sites.select("weights"), num_months)
    )
    observed_factors = F.zip_with(
        "weights", factors, lambda lbs, factor: F.sign(lbs) * factor
    )
    site_factor = F.col("total") / F.aggregate(
        observed_factors, F.lit(0.0), lambda acc, x: acc + x
    )
    gaps = (
        sites.withColumn("site_factor", site_factor)
        .withColumn("slot", F.explode(F.sequence("first", "last")))
        .filter(F.get("weights", month_offset) == 0)
    )
    is_connected = F.get(components, month_offset) == F.get(components, "first")
    return gaps.select(
        "site_name",
        month_from_index(month_offset + start).alias("month_year"),
        F.when(is_connected, F.col("site_factor") * F.get(factors, month_offset)).alias(
            "estimated_weight"
        ),
    )


def _fit(weights: DataFrame, num_months: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each month's fitted factor and the first month of its connected component."""
    log_factors = np.zeros(num_months)
    for _ in range(MAX_ITERATIONS):
        statistic = partial(
            _compute_residuals_and_coupling, factors=np.exp(log_factors)
        )
        totals = sum_batch_matrices(weights, statistic, (num_months + 1, num_months))
        residuals, coupling = totals[0], totals[1:]
        np.fill_diagonal(coupling, 0.0)
        hessian = np.diag(coupling.sum(axis=1)) - coupling

        # Factors are identifiable only up to scale per component, so hold its first month fixed.
        components = _find_component_roots(coupling > 0)
        is_free = components != np.arange(num_months)
        step = np.zeros(num_months)
        step[is_free] = np.linalg.solve(
            hessian[np.ix_(is_free, is_free)], residuals[is_free]
        )
        step_size = np.ptp(step)
        if step_size <= STEP_TOLERANCE:
            return np.exp(log_factors + step), components
        # This damping improves the fit at every iteration, so no line search is needed.
        log_factors += step * np.log1p(step_size) / step_size
    raise InputError(f"the month factors did not settle in {MAX_ITERATIONS} passes")


def _compute_residuals_and_coupling(
    weights: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Stack monthly residuals (observed minus fitted) above the month-by-month coupling matrix."""
    shares = (weights > 0) * factors
    shares /= shares.sum(axis=1, keepdims=True)
    fitted = shares * weights.sum(axis=1, keepdims=True)
    return np.vstack([(weights - fitted).sum(axis=0), fitted.T @ shares])


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    reachable = np.linalg.matrix_power(
        adjacency | np.eye(len(adjacency), dtype=bool), len(adjacency)
    )
    return reachable.argmax(axis=1)
