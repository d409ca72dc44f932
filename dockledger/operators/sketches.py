"""Approximate aggregations whose state stays small regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.functions.text import strip
from dockledger.operators.selections import ALL

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

# 2 ** 14 registers give a standard error of 0.8%. Counts for small groups are nearly exact.
HLL_PRECISION = 14


def compute_weight_distribution(records: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate quantiles of positive weights per year and class."""
    quantiles = F.percentile_approx(
        "weight", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        records.filter(F.col("weight") > 0)
        .groupBy("year", "material_class")
        .agg(
            F.count("*").alias("record_count"),
            F.min("weight").alias("min_weight"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("weight").alias("max_weight"),
        )
    )


def estimate_distinct_manifests(rows: DataFrame) -> DataFrame:
    """Estimate distinct manifest numbers per site and month, and for each rollup of the two.

    HyperLogLog sketches are built once and merged for the rollups. Sketches ignore duplicates, so
    the rows must be cleaned but need not be deduplicated.
    """
    site_col, month_col = "site_name", "month_year"
    manifest_no = strip("manifest_no")
    sketches = (
        rows.filter(manifest_no != "")
        .groupBy(site_col, month_col)
        .agg(F.hll_sketch_agg(manifest_no, HLL_PRECISION).alias("sketch"))
    )
    grain = F.get(
        F.lit(["site_month", "site", "month", "all"]), F.grouping_id().cast("int")
    )
    cube = sketches.cube(site_col, month_col).agg(
        grain.alias("grain"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("manifest_count"),
    )
    return cube.fillna(ALL, [site_col, month_col]).select(
        "grain", site_col, month_col, "manifest_count"
    )
