"""Impute pickup weights that are missing or cannot be parsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.errors import InputError
from dockledger.execution import checkpoint, written
from dockledger.functions.numbers import plain_number
from dockledger.functions.text import clean_text
from dockledger.operators.records import LINE_ID_COLUMNS

# Each term scales the estimate by a per-group factor, fitted to the residuals of earlier terms.
TERMS = (("container_type",), ("container_type", "material_class"), ("site_name",))
# Pseudo-count of pickups that shrinks each factor towards 1.
SHRINKAGE = 3.0
# Prevents the exponential from overflowing or underflowing to 0.
MAX_LOG_WEIGHT = 700.0

_INPUT_COLUMNS = tuple(dict.fromkeys(column for term in TERMS for column in term))


def impute_weights(records_with_ids: DataFrame, test_from: int) -> DataFrame:
    """Predict each unparseable weight, and each positive weight from year ``test_from`` onwards.

    The estimate is a baseline weight times factors for the container, the class in that container
    and the site. Factors are fitted to the logs of earlier positive weights, which targets the
    median and limits the effect of misplaced decimal points. Unseen groups get a factor of 1.
    """
    weight, split = F.col("weight"), F.col("split")
    split_expr = (
        F.when(plain_number("weight_lbs").isNull(), "missing")
        .when(weight <= 0, "unused")
        .when(F.year("service_day") >= test_from, "test")
        .otherwise("train")
    )
    cleaned = records_with_ids.withColumn(
        "container_type", clean_text("container_type")
    )
    records = checkpoint(
        cleaned.select(
            *LINE_ID_COLUMNS, *_INPUT_COLUMNS, weight, split_expr.alias("split")
        )
    )
    intercept, effects = _fit(records.filter(split == "train"))

    scored = records.filter(split.isin("missing", "test")).withColumn(
        "estimate", F.lit(intercept)
    )
    if intercept is None and not scored.isEmpty():
        raise InputError("there are no weights to learn from")
    for effect in effects:
        scored = _apply_effect(scored, effect)
    clipped = F.greatest(
        F.least("estimate", F.lit(MAX_LOG_WEIGHT)), F.lit(-MAX_LOG_WEIGHT)
    )
    return scored.select(
        *LINE_ID_COLUMNS,
        split,
        F.when(split == "test", weight).alias("actual_weight"),
        F.exp(clipped).alias("predicted_weight"),
    )


def _fit(training: DataFrame) -> tuple[float | None, list[DataFrame]]:
    """Return the mean log weight and a table of log factors per term. Scans the records once."""
    count, log_sum = F.col("count"), F.col("log_sum")
    groups = checkpoint(
        training.groupBy(*_INPUT_COLUMNS).agg(
            F.count("*").alias("count"), F.sum(F.log("weight")).alias("log_sum")
        )
    )
    (intercept,) = groups.agg(F.sum(log_sum) / F.sum(count)).first()
    groups = groups.withColumn("estimate", F.lit(intercept))
    effects = []
    smoothed_residual = F.sum(log_sum - count * F.col("estimate")) / (
        F.sum(count) + SHRINKAGE
    )
    for term in TERMS:
        effects.append(
            written(groups.groupBy(*term).agg(smoothed_residual.alias("effect")))
        )
        groups = _apply_effect(groups, effects[-1])
    return intercept, effects


def _apply_effect(df: DataFrame, effect: DataFrame) -> DataFrame:
    joined = df.join(effect, effect.drop("effect").columns, "left")
    return joined.withColumn(
        "estimate", F.col("estimate") + F.zeroifnull("effect")
    ).drop("effect")
