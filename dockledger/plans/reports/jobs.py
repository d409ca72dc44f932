"""Reports on the clean waste records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockledger.operators import sketches, trends
from dockledger.plans.inputs import load_clean_lines, load_records


def reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find consecutive months in which a site reported nothing, which the trend line does not show.

    Returns one row per gap between two reports. Months before the first report or after the last
    are excluded.
    """
    return trends.find_month_gaps(load_clean_lines(spark, tables))


def rolling_annual_waste(spark: SparkSession, tables: str) -> DataFrame:
    """Compute year-to-date, rolling 12-month and prior-year waste to control for seasonality.

    Returns one row per site and month with records. Windows span calendar months, including months
    without records.
    """
    return trends.compute_rolling_totals(load_records(spark, tables))


def material_mix_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Show each site's yearly mix of material classes and how it shifted from the year before.

    One row per site, year and class. A share is null unless the year's total is above 0.
    """
    return trends.compute_material_mix(load_records(spark, tables))


def diversion_rates(
    spark: SparkSession, tables: str, diverted: Sequence[str] = trends.DIVERTED_CLASSES
) -> DataFrame:
    """Compute the share of each site's annual waste that was recycled, composted or reused.

    ``diverted`` lists the classes that count as diverted. Records without a class are excluded from
    both the numerator and the denominator.
    """
    return trends.compute_diversion_rates(load_records(spark, tables), diverted)


def top_sites(
    spark: SparkSession, tables: str, count: int = trends.TOP_SITE_COUNT
) -> DataFrame:
    """Name the sites that produce the most of each material class each year.

    Up to ``count`` rows per year and class, each with its share of all sites' weight.
    """
    return trends.get_top_sites_by_weight(load_records(spark, tables), count)


def weight_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate pickup weight quantiles per class and year, for sizing containers.

    Returns the median and the 90th and 99th percentiles of the positive weights, with a rank error
    of at most 0.05%.
    """
    return sketches.compute_weight_distribution(load_records(spark, tables))


def distinct_manifests(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct manifest counts per site and month, with all rollups.

    The grain is ``site_month``, ``site``, ``month`` or ``all``. The error is typically within 1%.
    """
    return sketches.estimate_distinct_manifests(load_clean_lines(spark, tables))
