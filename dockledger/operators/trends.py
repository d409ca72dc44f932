"""Trend reports on clean records by site and period.

Records are aggregated before any window function, so a window partition holds only one site's
months or years, regardless of how many records the site has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.execution import checkpoint, join_group_aggregates
from dockledger.functions.dates import month_from_index, month_index, year_key
from dockledger.functions.numbers import safe_ratio, sum_or_zero
from dockledger.functions.text import is_placeholder, normalize_text
from dockledger.operators.ranking import get_top_n_per_group
from dockledger.operators.records import exclude_placeholders, sum_weight_by

TOP_SITE_COUNT = 10

# The material classes that are recycled, composted or reused.
DIVERTED_CLASSES = (
    "Blue Wrap",
    "Cardboard",
    "Compost",
    "Confidential Paper",
    "E-Waste",
    "Linen Reuse",
    "Recycling",
    "X-Ray Film",
)


def find_month_gaps(records: DataFrame) -> DataFrame:
    """Return the ranges of missing months between each site's reported months."""
    month = F.col("month")
    site_months = exclude_placeholders(records, "site_name").select(
        "site_name", "month_year"
    )
    months = site_months.distinct().withColumn("month", month_index("month_year"))
    next_month = F.lead(month).over(Window.partitionBy("site_name").orderBy(month))
    gaps = months.withColumn("missing_months", next_month - month - 1)
    return gaps.filter(F.col("missing_months") > 0).select(
        "site_name",
        month_from_index(month + 1).alias("gap_start"),
        month_from_index(month + F.col("missing_months")).alias("gap_end"),
        "missing_months",
    )


def compute_rolling_totals(records: DataFrame) -> DataFrame:
    """Compute monthly weight per site, with year-to-date, trailing 12-month and year-ago values."""
    month = month_index("month_year")
    site_window = Window.partitionBy("site_name").orderBy(month)
    ytd_window = Window.partitionBy("site_name", year_key(F.col("month_year"))).orderBy(
        month
    )
    return sum_weight_by(records, "site_name", "month_year").withColumns(
        {
            "year_to_date": F.sum("weight").over(ytd_window),
            "last_12_months": F.sum("weight").over(site_window.rangeBetween(-11, 0)),
            "year_ago_weight": F.sum("weight").over(site_window.rangeBetween(-12, -12)),
        }
    )


def compute_material_mix(records: DataFrame) -> DataFrame:
    """Compute each class's share of a site's annual weight, and its prior calendar year share."""
    group_cols = ["site_name", "year"]
    class_totals = checkpoint(sum_weight_by(records, *group_cols, "material_class"))
    site_totals = sum_weight_by(class_totals, *group_cols).withColumnRenamed(
        "weight", "total"
    )
    mix = join_group_aggregates(
        class_totals.withColumn(
            "previous_weight",
            _prior_year_value("weight", "site_name", "material_class"),
        ),
        site_totals.withColumn(
            "previous_total", _prior_year_value("total", "site_name")
        ),
        group_cols,
    )
    return mix.select(
        *class_totals.columns,
        safe_ratio(F.col("weight"), F.col("total")).alias("share"),
        safe_ratio(F.zeroifnull("previous_weight"), F.col("previous_total")).alias(
            "previous_share"
        ),
    )


def compute_diversion_rates(
    records: DataFrame, diverted_classes: Sequence[str] = DIVERTED_CLASSES
) -> DataFrame:
    """Compute each site's annual diverted share of classified weight and its year-over-year change.

    Class matching ignores case and spacing. Unclassified weight is reported but not in the rate.
    """
    weight = F.col("weight")
    normalized_classes = [normalize_text(F.lit(name)) for name in diverted_classes]
    is_diverted = normalize_text("material_class").isin(normalized_classes)
    annual_totals = records.groupBy("site_name", "year").agg(
        F.sum(weight).alias("weight"),
        sum_or_zero(F.when(is_placeholder("material_class"), weight)).alias(
            "unclassified_weight"
        ),
        sum_or_zero(F.when(is_diverted, weight)).alias("diverted_weight"),
    )
    rate = safe_ratio(F.col("diverted_weight"), weight - F.col("unclassified_weight"))
    rate_change = rate - _prior_year_value(rate, "site_name")
    return annual_totals.withColumns(
        {"diversion_rate": rate, "rate_change": rate_change}
    )


def get_top_sites_by_weight(
    records: DataFrame, limit: int = TOP_SITE_COUNT
) -> DataFrame:
    """Return the top sites by weight for each class and year, with their share of the total."""
    group_cols = ["year", "material_class"]
    site_totals = checkpoint(sum_weight_by(records, *group_cols, "site_name"))
    labeled_totals = exclude_placeholders(site_totals, "site_name", "material_class")
    top_sites = get_top_n_per_group(
        labeled_totals, limit, order=[F.desc("weight"), "site_name"], by=group_cols
    )
    group_totals = sum_weight_by(labeled_totals, *group_cols).withColumnRenamed(
        "weight", "total"
    )
    share = safe_ratio(F.col("weight"), F.col("total")).alias("share")
    return top_sites.join(group_totals, group_cols).select(
        *group_cols, "position", "site_name", "weight", share
    )


def _prior_year_value(value: Column | str, *by: str) -> Column:
    """Return the group's value for the prior calendar year, or null if there is none."""
    window = Window.partitionBy(*by).orderBy(F.col("year").cast("int"))
    return F.max(value).over(window.rangeBetween(-1, -1))
