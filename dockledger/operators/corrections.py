"""Recompute the published totals with known data entry errors corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.execution import join_group_aggregates, written
from dockledger.functions.text import clean_text
from dockledger.operators.labels import group_aliases
from dockledger.operators.quality import PICKUP_KEY_COLUMNS, with_recoverable_weight


def compute_corrected_totals(records: DataFrame) -> DataFrame:
    """Reconcile the published weight with the corrected weight for each site and year.

    Site names are normalized to their most frequent spelling, and weights entered with commas or a
    unit are recovered. Pickups that have a manifest number are then deduplicated.
    """
    records = written(records.select(*PICKUP_KEY_COLUMNS, "year", "weight_lbs"))
    aliases = group_aliases(records).select("site_name", "canonical_name")
    corrected = join_group_aggregates(
        with_recoverable_weight(records), aliases, ["site_name"], "left"
    )
    corrected = corrected.withColumns(
        {
            "spelling": F.col("site_name"),
            "published": F.col("weight"),
            "site_name": F.coalesce("canonical_name", "site_name"),
            "manifest_no": clean_text("manifest_no", missing=""),
            "weight": F.col("weight") + F.col("recoverable_lbs"),
        }
    )

    site_year_keys = ["site_name", "year"]
    duplicate_count = F.when(F.col("manifest_no") != "", F.count("*") - 1).otherwise(0)
    pickups = corrected.groupBy(*PICKUP_KEY_COLUMNS, "year").agg(
        F.sum("published").alias("published"),
        (F.col("weight") * duplicate_count).alias("excess"),
        F.sum("recoverable_lbs").alias("recovered"),
    )
    published, excess, recovered = map(F.sum, ("published", "excess", "recovered"))
    totals = pickups.groupBy(site_year_keys).agg(
        published.alias("published_weight"),
        excess.alias("excess_weight"),
        recovered.alias("recovered_weight"),
        (published + recovered - excess).alias("corrected_weight"),
    )
    spelling_counts = corrected.groupBy(site_year_keys).agg(
        F.count_distinct("spelling").alias("spellings")
    )
    return spelling_counts.join(totals, site_year_keys)
