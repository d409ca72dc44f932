"""Data quality jobs for the manifests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.dates import FALLBACK_DATE_FORMATS
from dockledger.operators import corrections, labels, quality, summary
from dockledger.operators.records import LINE_ID_COLUMNS
from dockledger.plans.inputs import load_identified_records, load_records
from dockledger.plans.publishing import store_table
from dockledger.sources.tables import DELIVERIES, MANIFEST_ROWS


def dropped_rows(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine dropped lines with their rejection reason so that docks can correct them.

    The reason is ``blank``, ``duplicate``, ``missing_date`` or ``bad_date``. The stored
    ``quarantine`` table also includes all raw columns.
    """
    dropped_df = quality.find_dropped_lines(MANIFEST_ROWS.read(spark, tables))
    return store_table(dropped_df, output, "quarantine").select(
        *LINE_ID_COLUMNS, "reason", "service_date"
    )


def recovered_dates(
    spark: SparkSession, tables: str, formats: Sequence[str] = FALLBACK_DATE_FORMATS
) -> DataFrame:
    """Recover lines that are dropped only because their date uses a different format.

    Returns one row per line with an invalid date. ``date_form`` is the first of ``formats`` that
    parses the value, such as ``MMM d, yyyy`` for ``Oct 5, 2024``. Both ``date_form`` and the parsed
    date are null if no format matches.
    """
    return quality.reparse_invalid_dates(MANIFEST_ROWS.read(spark, tables), formats)


def delivery_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count lines by outcome: blank, duplicate, undated, retained, or retained without a weight.

    Returns one row per delivery. Duplicates are attributed to their first occurrence, so the
    retained line counts and weights reconcile with the published records.
    """
    return quality.compute_line_funnel(
        MANIFEST_ROWS.read(spark, tables), DELIVERIES.read(spark, tables)
    )


def zeroed_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the weights that cleaning coerces to 0 and the recoverable pounds per site.

    Returns one row per site and error type: ``missing``, ``grouped`` (1,200), ``pounds`` (12 lbs),
    ``kilograms`` or ``other``.
    """
    return quality.summarize_unparseable_weights(load_records(spark, tables))


def surviving_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Find pickups that deduplication misses due to whitespace, formatting or an extra cell.

    Returns one row per manifest number, date, site, class and weight shared by multiple records.
    """
    return quality.find_duplicate_pickups(load_records(spark, tables))


def manifest_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find manifest numbers with conflicting records, such as an original and its correction.

    Returns one row per such number, with its distinct date, site and class counts and weight range.
    """
    return quality.find_conflicting_manifests(load_records(spark, tables))


def implausible_dates(
    spark: SparkSession, tables: str, max_age: int = quality.MAX_FILING_AGE_DAYS
) -> DataFrame:
    """Find valid but implausible dates, which add spurious months to the trend line.

    Returns one row per record dated after it landed, or more than ``max_age`` days before.
    """
    records_df = load_identified_records(spark, tables)
    return quality.find_misdated_records(
        records_df, DELIVERIES.read(spark, tables), max_age
    )


def weight_outliers(
    spark: SparkSession,
    tables: str,
    iqr_multiplier: float = quality.OUTLIER_IQR_MULTIPLIER,
) -> DataFrame:
    """Flag high weight outliers per material and container, which are likely data entry errors.

    Returns one row per record more than ``iqr_multiplier`` interquartile ranges above the upper
    quartile, with its source line. Groups with fewer than 20 pickups are skipped.
    """
    return quality.find_high_weight_outliers(
        load_identified_records(spark, tables), iqr_multiplier
    )


def audit_sample(
    spark: SparkSession,
    tables: str,
    size: int = quality.AUDIT_SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample, stratified by site, to audit against the paper forms.

    ``stands_for`` is the sampling weight: the number of the site's records that each row represents.
    """
    return quality.sample_per_site(load_identified_records(spark, tables), size, seed)


def label_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Find labels that differ only in case, whitespace or Unicode form.

    Returns one row per site or class label that has a variant, and suggests the most frequent
    variant as the canonical spelling.
    """
    return labels.find_spelling_variants(load_records(spark, tables))


def site_alias_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group all spellings of a site, including typos, under the most frequent one.

    Returns one row per site label. Names that differ by a digit, such as numbered clinics, are not
    merged.
    """
    return labels.group_aliases(load_records(spark, tables))


def corrected_site_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute each site's annual total after merging spellings and correcting known errors.

    Returns one row per site and year, reconciling the published weight to the corrected weight.
    """
    return corrections.compute_corrected_totals(load_records(spark, tables))


def grid_reconciliation(
    spark: SparkSession, tables: str, years: Sequence[str] = summary.CHART_YEARS
) -> DataFrame:
    """Reconcile each site's annual chart with its headline total.

    Records missing from the chart are either dated in other years or have no class.
    """
    return summary.reconcile_grid(load_records(spark, tables), years)
