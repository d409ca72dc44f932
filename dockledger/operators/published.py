"""Parse and validate the JSON files published by other teams' dashboards.

Stored values are used as is, without cleaning or deduplication.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.execution import written
from dockledger.functions.dates import year_key
from dockledger.functions.periods import period_captions, scaled_ratio
from dockledger.functions.text import PLACEHOLDERS
from dockledger.operators.ranking import get_top_n_per_group
from dockledger.operators.records import sum_weight_by
from dockledger.operators.selections import ALL, CHOICE_COLUMNS
from dockledger.operators.summary import CHART_YEARS, build_page_sections
from dockledger.operators.versions import diff_versions, link_versions
from dockledger.sources.documents import (
    EFFICIENCY,
    LABEL_LISTS,
    POINT_KEYS,
    RECORD_KEYS,
    WASTE,
    explode_with_position,
    parse_efficiency,
    parse_waste,
)

# Stored metrics have four decimals, so they may differ this much from the ratio of the stored sums.
METRIC_TOLERANCE = 0.0001


def filter_by_kind(docs: DataFrame, kind: str) -> DataFrame:
    return docs.filter(F.col("doc_kind") == kind)


def get_latest_documents(docs: DataFrame, kind: str) -> DataFrame:
    """Return each dashboard's latest document of a kind. Pages never fall back to an older one."""
    order = [F.desc("published_at"), F.desc("publication_id")]
    return get_top_n_per_group(
        filter_by_kind(docs, kind), 1, order, by=["dashboard_id"]
    ).drop("position")


def parse_waste_documents(docs: DataFrame) -> DataFrame:
    """Parse the waste documents, keeping ``json_text`` only for those that fail to parse."""
    parsed = parse_waste(filter_by_kind(docs, WASTE))
    return parsed.withColumn(
        "json_text", F.when(F.col("waste").isNull(), F.col("json_text"))
    )


def find_invalid_documents(parsed: DataFrame) -> DataFrame:
    """Return the waste documents that failed to parse and that a page could not load."""
    return parsed.filter(F.col("waste").isNull()).drop("waste")


def explode_document_records(parsed: DataFrame) -> DataFrame:
    """Explode valid waste documents into one row per record, numbered in stored order."""
    entries = explode_with_position(
        parsed, "waste.records", "publication_id", "dashboard_id"
    )
    return entries.select("publication_id", "position", "dashboard_id", *RECORD_KEYS)


def build_selection_views(
    parsed: DataFrame,
    site: str | None = None,
    material: str | None = None,
    years: Sequence[str] = CHART_YEARS,
) -> DataFrame:
    """Build each valid document's page for one site and class, or for all its dropdown options.

    The document's label lists are authoritative, even if stale. A record matches at most four
    selections, so the cost scales with input size plus output size rather than their product.
    """
    valid_docs = parsed.filter(F.col("waste").isNotNull())
    doc_keys = ["dashboard_id", "publication_id"]
    views = valid_docs.select(
        *doc_keys, *(F.col("waste")[name].alias(name) for name in LABEL_LISTS)
    )
    records = explode_document_records(valid_docs)
    dropdowns = ("site_locations", site), ("material_classes", material)
    for choice_col, (name, selected) in zip(CHOICE_COLUMNS, dropdowns):
        options = (
            F.array_union(F.lit([ALL]), name) if selected is None else F.lit([selected])
        )
        matches = F.array_distinct(F.array(F.lit(ALL), LABEL_LISTS[name]))
        views = views.withColumn(choice_col, F.explode(options))
        records = records.withColumn(
            choice_col,
            F.explode(
                matches if selected is None else F.array_intersect(matches, options)
            ),
        )

    view_keys = [*doc_keys, *CHOICE_COLUMNS]
    class_choice = F.col("class_choice")
    selected_classes = F.when(class_choice == ALL, F.col("material_classes")).otherwise(
        F.array(class_choice)
    )
    listed_class = F.explode(
        F.array_intersect(selected_classes, "material_classes")
    ).alias("material_class")
    if site is None or material is None:
        sums = sum_weight_by(
            records, *view_keys, "year", "month_year", "material_class"
        )
        records = written(sums.join(views, view_keys, "semi"))
    return build_page_sections(
        views.select(view_keys), records, views.select(*view_keys, listed_class), years
    )


def extract_chart_points(docs: DataFrame) -> DataFrame:
    """Return the chart points of valid efficiency documents, with their captions."""
    points = explode_with_position(parse_efficiency(docs), "points", "dashboard_id")
    captions = period_captions(F.col("bio_weight"), F.col("surg_hours"))
    return points.select("dashboard_id", "position", "label", "metric", *captions)


def audit_documents(docs: DataFrame) -> DataFrame:
    """Report whether a page can load each document and count its internal inconsistencies."""
    kind = F.col("doc_kind")
    json_text = F.col("json_text")
    parsed = parse_waste(docs, F.when(kind == WASTE, json_text))
    parsed = parse_efficiency(parsed, F.when(kind == EFFICIENCY, json_text))

    records = F.col("waste.records")
    points = F.col("points")
    is_valid = records.isNotNull() | points.isNotNull()
    bad_records = F.filter(records, _is_invalid_record)
    bad_points = F.filter(points, _is_invalid_point)
    list_errors = (
        _mismatch_count(F.col("waste")[name], records[label])
        for name, label in LABEL_LISTS.items()
    )
    return parsed.select(
        "publication_id",
        F.when(json_text.isNull(), "missing")
        .when(is_valid, "valid")
        .otherwise("invalid")
        .alias("status"),
        _coalesce_array_size(records, points).alias("entry_count"),
        _coalesce_array_size(bad_records, bad_points).alias("bad_entries"),
        reduce(operator.add, list_errors).cast("bigint").alias("list_errors"),
    )


def diff_documents(parsed: DataFrame) -> DataFrame:
    """Count records added and removed between consecutive valid documents of each dashboard."""
    valid_docs = parsed.filter(F.col("waste").isNotNull())
    versions = link_versions(
        valid_docs.select("publication_id", "dashboard_id", "published_at"),
        series="dashboard_id",
        moment="published_at",
        key="publication_id",
    )
    changes = diff_versions(
        explode_document_records(valid_docs),
        versions,
        "publication_id",
        list(RECORD_KEYS),
        count_copies=True,
    )
    version_pairs = versions.filter(F.col("next_key").isNotNull()).select(
        F.col("next_key").alias("publication_id"),
        "dashboard_id",
        F.col("publication_id").alias("previous_id"),
    )
    return version_pairs.join(changes, "publication_id", "left").select(
        *version_pairs.columns,
        F.zeroifnull("added").alias("added_records"),
        F.zeroifnull("removed").alias("removed_records"),
        F.zeroifnull("weight_change").alias("weight_change"),
    )


def _has_null_field(entry: Column, fields: Iterable[str]) -> Column:
    return reduce(operator.or_, (entry[name].isNull() for name in fields))


def _is_invalid_record(record: Column) -> Column:
    return _has_null_field(record, RECORD_KEYS) | (
        record["year"] != year_key(record["month_year"])
    )


def _is_invalid_point(point: Column) -> Column:
    error = F.abs(
        point["metric"] - scaled_ratio(point["bio_weight"], point["surg_hours"])
    )
    has_zero_hours = point["surg_hours"] == 0
    return (
        _has_null_field(point, POINT_KEYS) | has_zero_hours | (error > METRIC_TOLERANCE)
    )


def _mismatch_count(listed: Column, used: Column) -> Column:
    """Count labels present in only one of the two arrays, ignoring nulls and placeholders."""
    symmetric_diff = F.array_union(
        F.array_except(listed, used), F.array_except(used, listed)
    )
    return F.array_size(F.array_except(symmetric_diff, F.lit([None, *PLACEHOLDERS])))


def _coalesce_array_size(first: Column, second: Column) -> Column:
    return F.coalesce(F.array_size(first), F.array_size(second)).cast("bigint")
