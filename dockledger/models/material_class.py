"""What a pickup's other cells say about its material class."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.execution import join_group_aggregates, written
from dockledger.functions.text import (
    clean_text,
    digest,
    distinct_words,
    is_placeholder,
    strip,
)
from dockledger.models.naive_bayes import NaiveBayes, features
from dockledger.operators.labels import group_aliases
from dockledger.operators.ranking import with_position
from dockledger.operators.records import LINE_ID_COLUMNS, exclude_placeholders

# Weights are binned on a log scale, with this many bands per doubling.
BANDS_PER_DOUBLING = 2

# A pickup is queued for review when its cells make its class this many times less likely.
MIN_ODDS_AGAINST = 20.0
# A cell is flagged as anomalous when it alone makes the class this many times less likely.
CELL_ANOMALY_ODDS = 3.0

_PICKUP_COLUMNS = (
    "site_name",
    "material_class",
    "container_type",
    "hauler",
    "weight",
    "notes",
)


def suggest_classes(records_with_ids: DataFrame, test_from: int) -> DataFrame:
    """Predict a class for unlabelled records and for all records from year ``test_from`` onwards.

    The model is trained on the labelled records before that year, so the later ones serve as a
    holdout set for measuring its accuracy.
    """
    split = F.when(is_placeholder("material_class"), "unlabelled")
    split = split.when(F.year("service_day") >= test_from, "test").otherwise("train")
    records = written(
        records_with_ids.select(
            *LINE_ID_COLUMNS, split.alias("split"), *_PICKUP_COLUMNS
        )
    )
    examples = _with_weight_band(records).select(
        "*", _pickup_features(site=F.array("site_name"))
    )

    is_training = F.col("split") == "train"
    model = NaiveBayes.fit(examples.filter(is_training), "material_class")
    predictions = model.predict(
        examples.filter(~is_training), [*LINE_ID_COLUMNS], "split", "material_class"
    )
    return predictions.withColumnRenamed("prediction", "predicted_class")


def build_review_queue(
    records_with_ids: DataFrame, min_odds: float = MIN_ODDS_AGAINST
) -> DataFrame:
    """Rank the pickups whose container, hauler, weight or notes are inconsistent with their class.

    The model is trained on all labelled records. ``misfit_score`` sums, as natural logs, how much
    less likely each cell makes the recorded class. Cells that support the class do not offset the
    score: red bags in a landfill dumpster need review however typical the dumpster is.
    ``odd_cells`` lists the anomalous cells, and ``likely_class`` is the prediction from all cells.
    Case variants and typos of a class are normalized to its most frequent spelling for scoring.
    """
    record_columns = (*LINE_ID_COLUMNS, "service_day", *_PICKUP_COLUMNS)
    # Pickups that match on all these columns share a profile, which is scored only once.
    profile_columns = ("material_class", "container_type", "band", "hauler", "notes")
    banded = _with_weight_band(records_with_ids.select(*record_columns))
    records = written(banded.withColumn("kind", digest(*profile_columns)))
    labelled = exclude_placeholders(records, "material_class")
    aliases = group_aliases(labelled, "material_class").select(
        "material_class", "canonical_name"
    )
    profiles = (
        labelled.groupBy("kind", *profile_columns)
        .count()
        .join(aliases, "material_class")
    )

    output_columns = (*record_columns, "likely_class", "odd_cells", "misfit_score")
    flagged_profiles = _find_misclassified_profiles(written(profiles), min_odds)
    flagged_records = join_group_aggregates(records, flagged_profiles, ["kind"]).select(
        *output_columns
    )
    ranked = with_position(
        flagged_records, [F.desc("misfit_score"), *LINE_ID_COLUMNS], kind="bigint"
    )
    return ranked.select("position", *output_columns)


def _find_misclassified_profiles(profiles: DataFrame, min_odds: float) -> DataFrame:
    examples = profiles.select(
        "*", _pickup_features(container=F.array(clean_text("container_type")))
    )
    model = NaiveBayes.fit(examples, "canonical_name", copies=F.col("count"))

    def anomaly_score(field: str) -> Column:
        return F.greatest(
            -F.sum(F.when(F.col("field") == field, F.col("lift"))), F.lit(0.0)
        )

    cell_scores = {
        "container_type": anomaly_score("container"),
        "hauler": anomaly_score("hauler"),
        "weight": F.greatest(
            anomaly_score("load") - anomaly_score("container"), F.lit(0.0)
        ),
        "notes": anomaly_score("words"),
    }
    anomalies = [
        F.when(score >= math.log(CELL_ANOMALY_ODDS), cell)
        for cell, score in cell_scores.items()
    ]
    by_profile = model.lifts(examples, "canonical_name").groupBy("kind")
    profile_scores = by_profile.agg(
        F.round(reduce(operator.add, cell_scores.values()), 6).alias("misfit_score"),
        F.concat_ws(", ", *anomalies).alias("odd_cells"),
    )
    flagged = written(
        profile_scores.filter(F.col("misfit_score") >= math.log(min_odds))
    )
    predictions = model.predict(
        examples.join(flagged, "kind"), ["kind"], "misfit_score", "odd_cells"
    )
    return predictions.withColumnRenamed("prediction", "likely_class").drop(
        "confidence"
    )


def _with_weight_band(records: DataFrame) -> DataFrame:
    """Add the log-scale ``band`` of each positive weight."""
    return records.withColumn("band", F.floor(F.log2("weight") * BANDS_PER_DOUBLING))


def _pickup_features(**extra_fields: Column) -> Column:
    # Weight is only informative given the container, so the two are crossed into one feature.
    return features(
        load=F.array(F.concat_ws(" at band ", clean_text("container_type"), "band")),
        hauler=F.array(strip("hauler")),
        words=distinct_words("notes"),
        **extra_fields,
    )
