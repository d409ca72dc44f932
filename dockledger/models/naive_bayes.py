"""A naive Bayes classifier whose parameters are stored in a DataFrame.

The cardinality of sites, words and mistyped labels grows with the data. They are neither hashed
into a fixed-size vector nor collected: training is one aggregation and scoring is one join.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from dockledger.errors import InputError
from dockledger.execution import broadcast_if_small, join_group_aggregates, written

# Pseudo-count that smooths each feature's label distribution towards the priors.
SMOOTHING = 2.0

# Maximum number of count rows to broadcast. Features that produce the most join rows take priority.
BROADCAST_COUNTS = 50_000
# Approximate number of (example, label) pairs scored per task.
SCORES_PER_TASK = 1_000_000

_FEATURE_COLUMNS = ["field", "value"]
# Added once to every training example, so its counts are the label frequencies.
_BIAS_FEATURE = "*"
# Caps the exponent so that a label's odds cannot overflow.
_MAX_EXPONENT = 700.0
# Scales a label's hash to a tiny perturbation that breaks ties deterministically.
_TIE_BREAK_EPSILON = 1e-29


def features(**fields: Column) -> Column:
    """Build the ``features`` column from an array of strings for each field.

    Nulls are ignored. Values within a field, such as the words of a note, tend to be correlated,
    so each of a field's ``n`` values is weighted by ``1 / sqrt(n)``.
    """
    entries = [
        F.struct(F.lit(name).alias("field"), fields[name].alias("texts"))
        for name in fields
    ]
    return F.array(entries).alias("features")


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model with one row in ``counts`` per observed pair of feature and ``label``.

    Each row holds the co-occurrence count (``together``), the feature's ``total`` and the label's
    ``prior``. Every label is kept, however rare. ``commonest`` is the majority label, used as the
    fallback when an example has no known features.
    """

    counts: DataFrame
    commonest: Row | None

    @classmethod
    def fit(cls, examples: DataFrame, label: str, copies: Column | int = 1) -> Self:
        """Train on rows with ``features`` and a label, using ``copies`` as the frequency weight."""
        with_bias = F.concat(
            "features", features(**{_BIAS_FEATURE: F.array(F.lit(""))})
        )
        rows = _explode_features(examples.withColumn("features", with_bias))
        grouped = rows.groupBy(*_FEATURE_COLUMNS, F.col(label).alias("label"))
        pairs = written(grouped.agg(F.sum(F.lit(copies)).alias("together")))

        label_counts = pairs.filter(F.col("field") == _BIAS_FEATURE)
        pair_count = F.col("together")
        mode_expr = F.min_by("label", F.struct(-pair_count, "label"))
        total, top_label, top_count = label_counts.agg(
            F.sum(pair_count), mode_expr, F.max(pair_count)
        ).first()
        priors = label_counts.select(
            "label", (pair_count / (total or 1)).alias("prior")
        )
        totals = pairs.groupBy(_FEATURE_COLUMNS).agg(F.sum(pair_count).alias("total"))
        counts = written(
            join_group_aggregates(pairs, totals, _FEATURE_COLUMNS).join(priors, "label")
        )
        return cls(
            counts, Row(label=top_label, prior=top_count / total) if total else None
        )

    def predict(
        self,
        examples: DataFrame,
        key: list[str],
        *keep: str,
        share: Column | float = 1.0,
    ) -> DataFrame:
        """Return one row per ``key`` with the ``keep`` columns, ``prediction`` and ``confidence``.

        Rows with the same key pool their features, weighted by ``share``. A feature scales all
        labels it never co-occurred with equally, so only co-occurring labels need rows. The rest
        keep their priors, and among them only the majority label can be predicted.
        """
        if self.commonest is None and not examples.isEmpty():
            raise InputError("there are no labelled examples to learn from")
        default_label, default_prior = self.commonest or ("", 1.0)

        # Numeric label codes let Spark use hash aggregation instead of sort aggregation.
        label_code = F.xxhash64("label").alias("code")
        gain = F.log1p(F.col("together") / F.col("prior") / SMOOTHING).alias("gain")
        feature_weight = (share / F.sqrt("text_count")).alias("strength")
        rows = _explode_features(examples).select(
            *key, *_FEATURE_COLUMNS, feature_weight
        )
        labels = written(
            self.counts.filter(F.col("field") == _BIAS_FEATURE).select(
                label_code, "label"
            )
        )
        num_partitions = examples.count() * labels.count() // SCORES_PER_TASK
        total_gain = F.least(
            F.sum(F.col("strength") * F.col("gain")), F.lit(_MAX_EXPONENT)
        )
        scored = (
            _join_label_stats(
                rows, self.counts.select("*", label_code, gain), key, num_partitions
            )
            .groupBy(*key, "code", "prior")
            .agg((F.col("prior") * F.exp(total_gain)).alias("odds"))
            .groupBy(key)
            .agg(
                F.max_by(
                    "code", F.col("odds") * (1 + _TIE_BREAK_EPSILON * F.col("code"))
                ).alias("code"),
                F.max("odds").alias("best"),
                F.sum(F.col("odds") - F.col("prior")).alias("added"),
            )
        )

        output_rows = examples.select(*key, *keep).distinct()
        best_odds = F.greatest("best", F.lit(default_prior))
        return output_rows.join(
            scored.join(broadcast_if_small(labels), "code"), key, "left"
        ).select(
            *output_rows.columns,
            F.when(F.col("best") > default_prior, F.col("label"))
            .otherwise(default_label)
            .alias("prediction"),
            F.least(best_odds / (1 + F.zeroifnull("added")), F.lit(1.0)).alias(
                "confidence"
            ),
        )

    def lifts(self, examples: DataFrame, label: str) -> DataFrame:
        """Return each feature of the training examples with its log ``lift`` for their label.

        Uses leave-one-out counts. Otherwise an example would count as evidence for its own label,
        and would dominate that evidence if the label is rare.
        """
        rows = _explode_features(examples).withColumn("label", F.col(label))
        adjusted_count = (F.col("together") - 1) / F.col("prior") + SMOOTHING
        lift = F.log(adjusted_count / (F.col("total") - 1 + SMOOTHING)) / F.sqrt(
            "text_count"
        )
        return rows.join(self.counts, [*_FEATURE_COLUMNS, "label"]).withColumn(
            "lift", lift
        )


def _join_label_stats(
    rows: DataFrame, counts: DataFrame, key: list[str], num_partitions: int
) -> DataFrame:
    """Join feature rows to each label's ``code``, ``prior`` and ``gain``, partitioned by ``key``.

    Common features co-occur with nearly every label, so they are broadcast-joined after the last
    shuffle to defer the fan-out. The many rare features have few labels and are joined before it.
    """
    stat_columns = ["code", "prior", "gain"]
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    stats = counts.select(*_FEATURE_COLUMNS, *stat_columns)
    num_partitions = max(num_partitions, parallelism)
    if counts.count() <= BROADCAST_COUNTS:
        return rows.repartition(num_partitions, *key).join(
            F.broadcast(stats), _FEATURE_COLUMNS
        )

    cost_order = [F.desc("cost"), *_FEATURE_COLUMNS]
    costs = counts.groupBy(_FEATURE_COLUMNS).agg(
        F.count("*").alias("size"), F.sum("total").alias("cost")
    )
    candidates = costs.orderBy(cost_order).limit(BROADCAST_COUNTS)
    within_limit = F.sum("size").over(Window.orderBy(cost_order)) <= BROADCAST_COUNTS
    hot_keys = F.broadcast(
        written(
            candidates.withColumn("fits", within_limit)
            .filter("fits")
            .select(_FEATURE_COLUMNS)
        )
    )

    rare_rows = rows.join(hot_keys, _FEATURE_COLUMNS, "anti").join(
        stats, _FEATURE_COLUMNS
    )
    rare_rows = rare_rows.select(
        *key, "strength", F.struct(stat_columns).alias("early")
    )
    combined = rows.join(hot_keys, _FEATURE_COLUMNS, "semi").unionByName(
        rare_rows, allowMissingColumns=True
    )
    hot_stats = stats.join(hot_keys, _FEATURE_COLUMNS, "semi").select(
        *_FEATURE_COLUMNS, F.struct(stat_columns).alias("late")
    )
    joined = combined.repartition(num_partitions, *key).join(
        F.broadcast(hot_stats), _FEATURE_COLUMNS, "left"
    )
    return joined.withColumns(
        {name: F.coalesce("early", "late")[name] for name in stat_columns}
    )


def _explode_features(examples: DataFrame) -> DataFrame:
    fields = examples.select("*", F.inline("features")).withColumn(
        "text_count", F.size("texts")
    )
    return fields.withColumn("value", F.explode("texts")).filter(
        F.col("value").isNotNull()
    )
