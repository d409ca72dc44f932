"""Dropdown options for the waste page, and totals for each pair of site and class choices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.dates import year_key
from dockledger.functions.numbers import format_quantity, round_half_up
from dockledger.functions.text import MISSING_LABEL, PLACEHOLDERS
from dockledger.operators.ranking import with_position
from dockledger.operators.records import (
    MONTH_SITE_CLASS,
    clean_records,
    exclude_placeholders,
    aggregate_records,
)
from dockledger.sources.documents import LABEL_LISTS

# Sentinel that disables a filter. A real label with this value cannot be selected on its own.
ALL = "ALL"
CHOICE_COLUMNS = ("site_choice", "class_choice")
EXCLUDED_LABELS = (ALL, *PLACEHOLDERS)


def matches(site: str = ALL, material: str = ALL) -> Column:
    """Return whether a record matches both filters. Labels must match exactly."""
    condition = F.lit(True)
    for label_col, value in _get_active_filters(site, material).items():
        condition &= F.col(label_col) == value
    return condition


def filter_records(
    records: DataFrame, site: str = ALL, material: str = ALL
) -> DataFrame:
    return records.filter(matches(site, material))


def filter_records_from_lines(
    lines: DataFrame, site: str = ALL, material: str = ALL
) -> DataFrame:
    """Prefilter and clean raw lines, then apply ``filter_records``.

    A raw cell contains its cleaned label as a substring. Unlike a comparison on stripped text, that
    predicate can be pushed down to Parquet, so non-matching lines are neither shuffled nor parsed.
    """
    for label_col, value in _get_active_filters(site, material).items():
        if value != MISSING_LABEL:
            lines = lines.filter(F.col(label_col).contains(value))
    return filter_records(clean_records(lines), site, material)


def unpivot_labels(records: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot site and class into ``dimension`` and ``label`` rows, excluding placeholders."""
    label_cols = [
        F.col(column).alias(dimension) for dimension, column in LABEL_LISTS.items()
    ]
    unpivoted = records.unpivot(list(id_cols), label_cols, "dimension", "label")
    return exclude_placeholders(unpivoted, "label")


def distinct_labels(records: DataFrame) -> DataFrame:
    """Return the distinct options for both dropdowns."""
    return unpivot_labels(records).distinct()


def sort_labels(labels: DataFrame) -> DataFrame:
    """Add each label's ``position`` in its dropdown, ordered by code point."""
    return with_position(labels, order=["label"], by=["dimension"])


def build_choice_cube(
    totals: DataFrame,
    by: Sequence[str] = (),
    not_offered: Sequence[str] = EXCLUDED_LABELS,
) -> DataFrame:
    """Roll up site and class totals from ``aggregate_records`` to every choice pair with records.

    Labels in ``not_offered`` count under ``ALL`` only.
    """
    label_cols = ("site_name", "material_class")
    site_col, class_col = label_cols
    grouping_sets = [
        [*by, site_col, class_col],
        [*by, site_col],
        [*by, class_col],
        [*by],
    ]
    choice_exprs = [
        F.when(F.grouping(label_col) == 1, ALL)
        .when(~F.col(label_col).isin(*not_offered), F.col(label_col))
        .alias(choice_col)
        for label_col, choice_col in zip(label_cols, CHOICE_COLUMNS)
    ]
    cube = totals.groupingSets(grouping_sets, *by, *label_cols).agg(
        *choice_exprs,
        F.sum("record_count").alias("record_count"),
        F.sum("weight").alias("weight")
    )
    return cube.select(*CHOICE_COLUMNS, *by, "record_count", "weight").dropna(
        subset=list(CHOICE_COLUMNS)
    )


def compute_choice_totals(
    records: DataFrame, not_offered: Sequence[str] = EXCLUDED_LABELS
) -> DataFrame:
    """Compute the record count and total weight for every choice pair."""
    totals = aggregate_records(records, ["site_name", "material_class"])
    return build_choice_cube(totals, not_offered=not_offered)


def compute_choice_totals_by_period(records: DataFrame) -> DataFrame:
    """Compute the monthly and yearly weight for every choice pair."""
    month = F.col("month_year")
    periods = F.create_map(F.lit("month"), month, F.lit("year"), year_key(month))
    totals = aggregate_records(records, MONTH_SITE_CLASS)
    by_period = totals.select("*", F.explode(periods).alias("grain", "period"))
    return build_choice_cube(by_period, ["grain", "period"]).drop("record_count")


def compute_saved_selection_totals(
    records: DataFrame, selections: DataFrame
) -> DataFrame:
    """Compute the headline total and its caption for each saved selection.

    Selections are joined to the cube, so records are aggregated once for all of them. A saved
    choice may be a placeholder; a null choice matches nothing.
    """
    joined = selections.join(
        compute_choice_totals(records, not_offered=[ALL]), list(CHOICE_COLUMNS), "left"
    )
    weight = F.zeroifnull("weight")
    return joined.select(
        "choice_id",
        F.zeroifnull("record_count").alias("record_count"),
        weight.alias("weight"),
        round_half_up(weight).try_cast("bigint").alias("rounded_weight"),
        format_quantity(weight, "lbs").alias("caption"),
    )


def compute_saved_selection_trends(
    records: DataFrame, selections: DataFrame
) -> DataFrame:
    """Return each distinct saved selection's trend as parallel ``months`` and ``weights`` arrays."""
    pairs = selections.select(*CHOICE_COLUMNS).dropna().distinct()
    monthly_totals = build_choice_cube(
        aggregate_records(records, MONTH_SITE_CLASS), ["month_year"], [ALL]
    )
    return to_series(
        pairs.join(monthly_totals, list(CHOICE_COLUMNS), "left"), CHOICE_COLUMNS
    )


def to_series(monthly_totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect monthly totals into chronological arrays, bounded in size by the number of months."""
    point = F.when(F.col("month_year").isNotNull(), F.struct("month_year", "weight"))
    points = F.sort_array(F.collect_list(point))
    return monthly_totals.groupBy(*by).agg(
        points["month_year"].alias("months"), points["weight"].alias("weights")
    )


def _get_active_filters(site: str, material: str) -> dict[str, str]:
    filters = {"site_name": site, "material_class": material}
    return {label_col: value for label_col, value in filters.items() if value != ALL}
