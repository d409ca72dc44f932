"""Estimate pounds of biohazard waste per surgery hour for each service line (surgical specialty).

Waste is logged only by month, so the rates are a non-negative least squares fit of each
facility-month's pounds to its hours by service line, solved by block coordinate descent. Spark
reduces all months to one small Gram matrix, from which a block of rates is solved exactly, and then
checks the optimality conditions for every service line.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.execution import checkpoint, written
from dockledger.functions.numbers import sum_or_zero
from dockledger.functions.text import clean_text
from dockledger.models.moments import dense_vector, sparse_vector, sum_batch_matrices
from dockledger.operators.efficiency import (
    PERIOD_COLUMNS,
    aggregate_monthly_surgery_hours,
    operating_months,
)

# The fit has converged when per-rate error reductions sum to at most this fraction of the error.
OPTIMALITY_TOLERANCE = 1e-9

_FACILITY_MONTH_KEYS = ["facility", *PERIOD_COLUMNS]


def fit_rates(
    biowaste: DataFrame, cases: DataFrame, block_size: int = 512
) -> DataFrame:
    """Return each ``service_line`` with its ``total_hours`` and fitted ``lbs_per_hour``.

    ``block_size`` limits the matrix size per iteration. It affects the number of iterations, not
    the fit.
    """
    cleaned_cases = cases.withColumn("service_line", clean_text("service_line"))
    hours = aggregate_monthly_surgery_hours(cleaned_cases, ["facility", "service_line"])
    pounds = operating_months(biowaste, cases, ["facility"]).select(
        *_FACILITY_MONTH_KEYS, "bio_weight"
    )
    hours = checkpoint(hours.join(pounds, _FACILITY_MONTH_KEYS))

    totals = hours.groupBy("service_line").agg(F.sum("surg_hours").alias("total_hours"))
    rates = written(totals.withColumn("lbs_per_hour", F.lit(0.0)))
    # The service lines with the most hours co-occur with all others, so they are in every block.
    core_lines = _get_top_service_lines(rates, F.abs("total_hours"), block_size // 2)
    previous_error = math.inf
    while True:
        reductions, error = _compute_error_reductions(hours, rates)
        (total_reduction,) = reductions.agg(sum_or_zero("gain")).first()
        # Every iteration reduces the error, unless the fit is exact up to rounding.
        if (
            total_reduction <= OPTIMALITY_TOLERANCE * error
            or not error < previous_error
        ):
            return rates
        candidates = reductions.filter(~F.col("service_line").isin(core_lines))
        block = core_lines + _get_top_service_lines(
            candidates, F.col("gain"), block_size - len(core_lines)
        )
        rates = written(_refit_block(hours, rates, block))
        previous_error = error


def _refit_block(hours: DataFrame, rates: DataFrame, block: list[str]) -> DataFrame:
    """Refit the rates of the service lines in ``block``, holding all other rates fixed."""
    index = F.array_position(F.lit(block), F.col("service_line")).cast("int") - 1
    residual = F.max("bio_weight") - sum_or_zero(F.when(index < 0, _predicted_pounds()))
    by_month = hours.join(rates, "service_line").groupBy(_FACILITY_MONTH_KEYS)
    samples = by_month.agg(
        sparse_vector(index, F.col("surg_hours")).alias("x"), residual.alias("y")
    )
    vectors = samples.select(F.array_append(dense_vector("x", len(block)), F.col("y")))

    gram = sum_batch_matrices(
        vectors, lambda batch: batch.T @ batch, (len(block) + 1,) * 2
    )
    block_rates = nonnegative_least_squares(gram[:-1, :-1], gram[:-1, -1])
    rate = F.coalesce(F.get(F.lit(block_rates.tolist()), index), "lbs_per_hour")
    return rates.withColumn("lbs_per_hour", rate)


def _compute_error_reductions(
    hours: DataFrame, rates: DataFrame
) -> tuple[DataFrame, float]:
    """Return the squared error reduction from refitting each rate alone, and the current error."""
    joined = hours.join(rates, "service_line")
    surg_hours = F.col("surg_hours")
    residual = (F.max("bio_weight") - F.sum(_predicted_pounds())).alias("residual")
    residuals = written(joined.groupBy(_FACILITY_MONTH_KEYS).agg(residual))
    neg_gradient = F.sum(surg_hours * F.col("residual"))
    curvature = F.sum(surg_hours**2)
    step = F.greatest(F.try_divide(neg_gradient, curvature), -F.max("lbs_per_hour"))
    by_line = joined.join(residuals, _FACILITY_MONTH_KEYS).groupBy("service_line")
    reductions = written(
        by_line.agg((step * (2 * neg_gradient - step * curvature)).alias("gain"))
    )
    return reductions, residuals.agg(sum_or_zero(F.col("residual") ** 2)).first()[0]


def _get_top_service_lines(lines: DataFrame, score: Column, limit: int) -> list[str]:
    return [
        row.service_line
        for row in lines.orderBy(score.desc(), "service_line").take(limit)
    ]


def _predicted_pounds() -> Column:
    return F.col("surg_hours") * F.col("lbs_per_hour")


def nonnegative_least_squares(gram: np.ndarray, moment: np.ndarray) -> np.ndarray:
    """Minimize ``|Xr - y|`` over ``r >= 0``, given ``X'X`` and ``X'y`` (Lawson and Hanson)."""
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    gram = gram / np.outer(scale, scale)
    moment = moment / scale
    rates = np.zeros(len(moment))
    is_free = np.zeros(len(moment), dtype=bool)
    for _ in range(10 * len(moment)):
        neg_gradient = np.where(is_free, 0.0, moment - gram @ rates)
        if neg_gradient.max() <= 1e-12 * np.abs(moment).max():
            break
        is_free[neg_gradient.argmax()] = True
        while True:
            target = np.zeros(len(moment))
            target[is_free] = np.linalg.lstsq(
                gram[np.ix_(is_free, is_free)], moment[is_free], rcond=None
            )[0]
            negative = np.flatnonzero(target < 0)
            if not negative.size:
                break
            # Step towards the unconstrained solution until a rate reaches 0, then fix it at 0.
            max_steps = rates[negative] / (rates[negative] - target[negative])
            rates = np.maximum(rates + max_steps.min() * (target - rates), 0.0)
            is_free[negative[max_steps.argmin()]] = False
        rates = target
    return rates / scale
