"""Forecast each site's monthly waste."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockledger.execution import checkpoint
from dockledger.functions.dates import month_from_index, month_index
from dockledger.operators.records import exclude_placeholders, sum_weight_by

HORIZON_MONTHS = 6
# A site is forecast only if it has records in at least this many months of the previous year.
MIN_RECENT_MONTHS = 6

# Half-life of the exponential decay applied to past months.
HALF_LIFE_MONTHS = 6.0
# A site with no records for this many months is treated as closed.
CLOSED_AFTER_MONTHS = 3
# Pseudo-count of site-months that shrinks each seasonal factor towards 1.
SEASON_SHRINKAGE = 20.0


def forecast_sites(
    records: DataFrame, year: int, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast ``horizon`` months from January of ``year``, using only earlier records.

    A single site's history is too noisy to estimate seasonality, so it is pooled across all sites.
    The forecast is the seasonal factor times the site's recent level. The actual weight and the
    weight a year earlier are included for comparison.
    """
    start = year * 12
    month = F.col("month")
    weight = F.col("weight")
    totals = sum_weight_by(
        records.withColumn("month", month_index("month_year")), "site_name", "month"
    )
    within_horizon = totals.filter(month < start + horizon)
    monthly = exclude_placeholders(checkpoint(within_horizon), "site_name")

    is_past = month < start
    seasonal_factor = F.get(
        F.lit(_compute_seasonal_factors(monthly.filter(is_past))), month % 12
    )
    decay = F.when(is_past, F.pow(0.5, (start - month) / HALF_LIFE_MONTHS))
    sites = monthly.groupBy("site_name").agg(
        F.try_divide(F.sum(decay * weight), F.sum(decay * seasonal_factor)).alias(
            "level"
        ),
        F.count_if(is_past & (month >= start - 12)).alias("recent_months"),
        F.max(F.when(is_past, month)).alias("last_month"),
        F.map_from_entries(F.collect_list(F.struct(month, weight))).alias("sums"),
    )

    is_open = F.col("last_month") >= start - CLOSED_AFTER_MONTHS
    forecast = F.when(
        is_open & (F.col("level") > 0), F.col("level") * seasonal_factor
    ).otherwise(0.0)
    return (
        sites.filter(F.col("recent_months") >= MIN_RECENT_MONTHS)
        .withColumn("month", F.explode(F.lit(list(range(start, start + horizon)))))
        .select(
            "site_name",
            month_from_index(month).alias("month_year"),
            forecast.alias("forecast_weight"),
            F.zeroifnull(F.try_element_at("sums", month)).alias("actual_weight"),
            F.zeroifnull(F.try_element_at("sums", month - 12)).alias("year_ago_weight"),
        )
    )


def _compute_seasonal_factors(history: DataFrame) -> list[float]:
    """Return smoothed ratios of monthly weight to the site-year mean, for January to December."""
    month = F.col("month")
    site_year_window = Window.partitionBy("site_name", F.floor(month / 12))
    ratios = history.filter(F.col("weight") > 0).select(
        (month % 12).alias("month_of_year"),
        (F.col("weight") / F.avg("weight").over(site_year_window)).alias("ratio"),
    )
    factor = (F.sum("ratio") + SEASON_SHRINKAGE) / (F.count("*") + SEASON_SHRINKAGE)
    factors = dict(ratios.groupBy("month_of_year").agg(factor).collect())
    return [factors.get(month_of_year, 1.0) for month_of_year in range(12)]
