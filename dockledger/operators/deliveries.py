"""Row overlap, version history and restatements for manifest file deliveries.

The *content* of a delivery is its set of distinct raw cell rows that have a valid date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockledger.execution import checkpoint, join_group_aggregates
from dockledger.functions.dates import month_index, month_key
from dockledger.operators.components import with_connected_component
from dockledger.operators.records import (
    cell_columns,
    clean_rows,
    aggregate_records,
    with_row_key,
)
from dockledger.operators.versions import diff_versions, link_versions


def compute_overlaps(lines: DataFrame) -> DataFrame:
    """Compute how much of each delivery's content first appeared in each earlier delivery."""
    row_counts = _count_rows_by_origin(lines)
    sizes = row_counts.groupBy("delivery_id").agg(F.sum("shared_rows").alias("size"))
    overlaps = row_counts.filter(F.col("delivery_id") != F.col("first_delivery_id"))
    return join_group_aggregates(overlaps, sizes, ["delivery_id"]).select(
        *row_counts.columns,
        (F.col("shared_rows") / F.col("size")).alias("shared_fraction")
    )


def group_connected_deliveries(lines: DataFrame) -> DataFrame:
    """Group deliveries into connected components, using shared rows as edges."""
    row_counts = _count_rows_by_origin(lines)
    is_origin = F.col("delivery_id") == F.col("first_delivery_id")
    new_rows = F.sum(F.when(is_origin, F.col("shared_rows"))).alias("new_rows")
    edges = row_counts.select("delivery_id", "first_delivery_id")
    members = with_connected_component(
        row_counts.groupBy("delivery_id").agg(new_rows), "delivery_id", edges
    )
    members = checkpoint(members.withColumnRenamed("component", "family_id"))
    sizes = members.groupBy("family_id").agg(
        F.count("*").alias("family_size"), F.sum("new_rows").alias("family_records")
    )
    return join_group_aggregates(members, sizes, ["family_id"]).select(
        "delivery_id", *sizes.columns
    )


def build_file_history(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each file version's validity interval and its added and deleted row counts."""
    versions = link_versions(deliveries, "file_path", "landed_at", "delivery_id")
    contents = clean_rows(with_row_key(lines)).select(
        "delivery_id", "row_key", "weight"
    )
    non_deleted_versions = versions.filter(~F.col("removed"))
    changes = diff_versions(
        contents,
        non_deleted_versions,
        "delivery_id",
        ["row_key", "weight"],
        count_copies=False,
    )
    return (
        versions.drop("removed")
        .join(changes, "delivery_id", "left")
        .select(
            "delivery_id",
            "file_path",
            "version_no",
            F.col("landed_at").alias("valid_from"),
            F.col("next_at").alias("valid_to"),
            F.zeroifnull("added").alias("added_rows"),
            F.zeroifnull("removed").alias("deleted_rows"),
            F.zeroifnull("weight_change").alias("weight_change"),
        )
    )


def compute_restatements(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute each service month's running total by the month its records first landed."""
    landed = lines.join(deliveries.select("delivery_id", "landed_at"), "delivery_id")
    first_arrivals = landed.groupBy(cell_columns(lines)).agg(
        month_key(F.min("landed_at")).alias("landed_month")
    )
    increments = aggregate_records(
        clean_rows(first_arrivals), ["month_year", "landed_month"]
    )
    cumulative_window = Window.partitionBy("month_year").orderBy("landed_month")
    return increments.select(
        "month_year",
        "landed_month",
        (month_index("landed_month") - month_index("month_year")).alias("lag_months"),
        "record_count",
        "weight",
        F.sum("weight").over(cumulative_window).alias("known_weight"),
    )


def _count_rows_by_origin(lines: DataFrame) -> DataFrame:
    """Count each delivery's content by origin, the lowest delivery ID that contains the row.

    Each delivery containing a row is linked only to that row's origin (possibly itself), so the
    number of edges per row is linear rather than quadratic in the number of deliveries.
    """
    valid_rows = clean_rows(with_row_key(lines))
    contents = checkpoint(valid_rows.select("row_key", "delivery_id").distinct())
    origins = contents.groupBy("row_key").agg(
        F.min("delivery_id").alias("origin"), F.count("*").alias("holders")
    )
    with_origin = join_group_aggregates(
        contents, origins.filter(F.col("holders") > 1), ["row_key"], "left"
    )
    origin_id = F.coalesce("origin", "delivery_id").alias("first_delivery_id")
    return checkpoint(
        with_origin.groupBy("delivery_id", origin_id).agg(
            F.count("*").alias("shared_rows")
        )
    )
