"""Efficiency index analysis: monthly changes, spikes, rankings and load sizes.

Most functions take the output of ``efficiency.operating_months``. Each window partition holds the
months of one facility, so its size is bounded by the number of calendar months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.execution import (
    checkpoint,
    join_group_aggregates,
    with_column_evaluated_once,
)
from dockledger.functions.dates import month_index
from dockledger.functions.numbers import SUM_NOISE, plain_number
from dockledger.functions.periods import INDEX_FACTOR, calendar_month, scaled_ratio
from dockledger.operators.efficiency import (
    PERIOD_COLUMNS,
    filter_calendar_periods,
    index_ratio,
    aggregate_monthly_biowaste,
    with_period,
)
from dockledger.operators.ranking import compute_order_statistics, with_position
from dockledger.operators.records import sum_weight_by

BIOHAZARD = "Biohazard"

BASELINE_MONTHS = 12
MIN_BASELINE_MONTHS = 6
SPIKE_THRESHOLD = 1.25

MIN_REGRESSION_POINTS = 3


def decompose_monthly_changes(
    months: DataFrame, factor: float = INDEX_FACTOR
) -> DataFrame:
    """Decompose the month-over-month index change into waste and hours effects."""
    months = checkpoint(months.withColumn("index", month_index("month_year")))
    previous_months = months.select(F.col("index") + 1, "bio_weight", "surg_hours")
    previous_months = previous_months.toDF("index", "previous_weight", "previous_hours")

    previous_weight = F.col("previous_weight")
    previous_hours = F.col("previous_hours")
    previous_ratio = scaled_ratio(previous_weight, previous_hours, factor)
    change = index_ratio(factor) - previous_ratio
    waste_effect = scaled_ratio(
        F.col("bio_weight") - previous_weight, previous_hours, factor
    )
    return months.join(previous_months, "index", "left").select(
        "month_year",
        index_ratio(factor).alias("ratio"),
        previous_ratio.alias("previous_ratio"),
        change.alias("ratio_change"),
        waste_effect.alias("waste_effect"),
        (change - waste_effect).alias("hours_effect"),
    )


def detect_spikes(
    months: DataFrame, threshold: float = SPIKE_THRESHOLD, factor: float = INDEX_FACTOR
) -> DataFrame:
    """Return facility months whose ratio exceeds ``threshold`` times the prior 12-month median."""
    baseline_window = (
        Window.partitionBy("facility")
        .orderBy(month_index("month_year"))
        .rangeBetween(-BASELINE_MONTHS, -1)
    )
    ratios = months.select("facility", "month_year", index_ratio(factor).alias("ratio"))
    with_baseline = ratios.withColumns(
        {
            "baseline": F.percentile("ratio", 0.5).over(baseline_window),
            "baseline_months": F.count("*").over(baseline_window).cast("int"),
        }
    )
    has_baseline = F.col("baseline_months") >= MIN_BASELINE_MONTHS
    return with_baseline.filter(
        has_baseline & (F.col("ratio") > threshold * F.col("baseline"))
    )


def rank_facilities_by_year(
    months: DataFrame, factor: float = INDEX_FACTOR
) -> DataFrame:
    """Rank facilities by their yearly ratio of sums, ascending, and add the network-wide ratio."""
    sums = [F.sum(name).alias(name) for name in ("bio_weight", "surg_hours")]
    month_count = F.count("*").cast("int").alias("month_count")
    yearly_totals = checkpoint(
        months.groupBy("year", "facility").agg(month_count, *sums)
    )
    ranked = with_position(
        yearly_totals.withColumn("ratio", index_ratio(factor)),
        order=["ratio", "facility"],
        by=["year"],
    )
    network = ranked.groupBy("year").agg(*sums)
    network = network.select("year", index_ratio(factor).alias("network_ratio"))
    # Years have four digits, so the broadcast side has at most 10,000 rows.
    return ranked.join(F.broadcast(network), "year").select(
        "year", "facility", "month_count", "ratio", "network_ratio", "position"
    )


def fit_hours_regression(months: DataFrame) -> DataFrame:
    """Fit a least squares regression of monthly pounds on monthly hours for each facility."""
    pounds = F.col("bio_weight")
    hours = F.col("surg_hours")
    can_fit = (F.count("*") >= MIN_REGRESSION_POINTS) & _has_variation(hours)
    return months.groupBy("facility").agg(
        F.count("*").cast("int").alias("month_count"),
        F.when(can_fit, F.regr_intercept(pounds, hours)).alias("base_lbs"),
        F.when(can_fit, F.regr_slope(pounds, hours)).alias("lbs_per_hour"),
        F.when(can_fit & _has_variation(pounds), F.regr_r2(pounds, hours)).alias(
            "r_squared"
        ),
    )


def compute_load_utilization(biowaste: DataFrame) -> DataFrame:
    """Compute each facility's monthly share of loads under half its median load weight."""
    weight = F.col("bio_weight")
    count = F.col("count")
    parsed = with_column_evaluated_once(
        biowaste, "bio_weight", plain_number("weight_lbs")
    )
    loads = filter_calendar_periods(with_period(parsed.filter(weight > 0)))
    histogram = checkpoint(loads.groupBy("facility", "month_year", weight).count())

    median_ranks = {
        "low": lambda size: F.ceil(size / 2),
        "high": lambda size: F.floor(size / 2) + 1,
    }
    medians = compute_order_statistics(
        histogram, ["facility"], "bio_weight", median_ranks
    ).select("facility", ((F.col("low") + F.col("high")) / 2).alias("usual_weight"))
    light_load_count = F.when(weight < F.col("usual_weight") / 2, count).otherwise(0)
    return (
        join_group_aggregates(histogram, medians, ["facility"])
        .groupBy("facility", "month_year")
        .agg(
            F.sum(count).alias("load_count"),
            (F.sum(weight * count) / F.sum(count)).alias("mean_weight"),
            F.max("usual_weight").alias("usual_weight"),
            (F.sum(light_load_count) / F.sum(count)).alias("light_share"),
        )
    )


def reconcile_biohazard(biohazard_records: DataFrame, biowaste: DataFrame) -> DataFrame:
    """Reconcile the monthly pounds in each facility's waste log with its dock manifests."""
    # Keep unparseable periods until the final filter: they still identify a site as a facility.
    log_totals = aggregate_monthly_biowaste(biowaste, ["facility"]).select(
        "facility",
        calendar_month(*map(F.col, PERIOD_COLUMNS)).alias("month_year"),
        F.col("bio_weight").alias("log_weight"),
    )
    manifest_totals = sum_weight_by(biohazard_records, "site_name", "month_year")
    manifest_totals = manifest_totals.toDF("facility", "month_year", "manifest_weight")

    log_weight = F.col("log_weight")
    manifest_weight = F.col("manifest_weight")
    months = (
        log_totals.unionByName(manifest_totals, allowMissingColumns=True)
        .groupBy("facility", "month_year")
        .agg(
            F.sum(log_weight).alias("log_weight"),
            F.sum(manifest_weight).alias("manifest_weight"),
        )
        .withColumn(
            "keeps_log", F.count(log_weight).over(Window.partitionBy("facility")) > 0
        )
    )
    status = F.when(log_weight.isNull(), "manifest_only").when(
        manifest_weight.isNull(), "log_only"
    )
    return months.filter(F.col("keeps_log") & F.col("month_year").isNotNull()).select(
        "facility",
        "month_year",
        log_weight,
        manifest_weight,
        (F.zeroifnull(log_weight) - F.zeroifnull(manifest_weight)).alias("difference"),
        status.otherwise("both").alias("status"),
    )


def _has_variation(value: Column) -> Column:
    return F.max(value) - F.min(value) > SUM_NOISE * F.max(F.abs(value))
