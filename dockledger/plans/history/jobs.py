"""Delivery version history, overlap analysis and backfills of the incremental tables.

The backfills update a stored table from the full input tables. To apply a single new load, call
the functions in ``dockledger.incremental``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.execution import new_temp_path, scratch_tables
from dockledger.incremental import current_lines, facility_index, monthly_records
from dockledger.operators import deliveries
from dockledger.operators.records import (
    MONTH_SITE_CLASS,
    clean_records,
    aggregate_records,
)
from dockledger.plans.inputs import load_logs
from dockledger.sources.tables import DELIVERIES, MANIFEST_ROWS

# Splits a backfill into two loads: data that landed before this date, then the rest.
DEFAULT_CUTOFF = "2026-07-01"


def delivery_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the row overlap between each delivery and earlier deliveries.

    A duplicate row is attributed to the lowest delivery ID that contains it. If a delivery's
    fractions sum to 1, it added no new rows.
    """
    return deliveries.compute_overlaps(MANIFEST_ROWS.read(spark, tables))


def delivery_families(spark: SparkSession, tables: str) -> DataFrame:
    """Group deliveries connected by shared rows, as they must be reviewed or reloaded together.

    One row per delivery with a dated line. Each family (connected component) is identified by its
    lowest delivery ID.
    """
    return deliveries.group_connected_deliveries(MANIFEST_ROWS.read(spark, tables))


def file_version_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each manifest file's version history, with validity intervals and row changes.

    One row per delivery. An updated row counts as one delete and one insert, and removing a file
    deletes all of its rows.
    """
    lines = MANIFEST_ROWS.read(spark, tables)
    return deliveries.build_file_history(lines, DELIVERIES.read(spark, tables))


def late_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """Track how late-arriving manifests restate each monthly total, to show when it stabilizes.

    One row per service month and arrival month, with the running total as of that arrival month.
    """
    lines = MANIFEST_ROWS.read(spark, tables)
    return deliveries.compute_restatements(lines, DELIVERIES.read(spark, tables))


def current_records_upsert(
    spark: SparkSession, tables: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Sync the stored lines with the folder's current contents and aggregate their records.

    Deliveries are upserted in ``batches`` commits, so an interrupted run loses at most one batch.
    """
    output = output or new_temp_path(spark, "output")
    lines = MANIFEST_ROWS.read(spark, tables)
    delivery_log = DELIVERIES.read(spark, tables)
    batch_expr = F.pmod(F.xxhash64("delivery_id"), batches)
    with scratch_tables(spark) as write_scratch:
        partitioned_lines = write_scratch(
            lines.withColumn("batch_no", batch_expr), partitionBy="batch_no"
        )
        for batch_no in range(batches):
            batch = partitioned_lines.filter(F.col("batch_no") == batch_no).drop(
                "batch_no"
            )
            current_lines.apply_deliveries(
                batch, delivery_log.filter(batch_expr == batch_no), output
            )
    records = clean_records(current_lines.read_current_lines(spark, output))
    return aggregate_records(records, MONTH_SITE_CLASS)


def records_month_refresh(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Store clean records by month and report the months changed by lines landed since ``cutoff``.

    Lines from unknown deliveries are treated as having landed since the cutoff.
    """
    output = output or new_temp_path(spark, "output")
    lines = MANIFEST_ROWS.read(spark, tables)
    initial_deliveries = DELIVERIES.read(spark, tables).filter(_landed_before(cutoff))
    initial_load = f"before {cutoff}"
    incremental_load = f"since {cutoff}"
    monthly_records.load_lines(
        lines.join(initial_deliveries, "delivery_id", "left_semi"), output, initial_load
    )
    monthly_records.load_lines(
        lines.join(initial_deliveries, "delivery_id", "left_anti"),
        output,
        incremental_load,
    )
    return monthly_records.summarize_month_actions(
        monthly_records.read_monthly_records(spark, output), incremental_load
    )


def efficiency_series_upsert(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert each facility's monthly index and report changes from log rows since ``cutoff``."""
    output = output or new_temp_path(spark, "output")
    biowaste, cases = load_logs(spark, tables)
    is_before_cutoff = _landed_before(cutoff)
    for load_name, load_filter in {
        f"before {cutoff}": is_before_cutoff,
        f"since {cutoff}": ~is_before_cutoff,
    }.items():
        facility_index.merge_logs(
            biowaste.filter(load_filter), cases.filter(load_filter), output, load_name
        )
    return facility_index.read_facility_index(spark, output)


def _landed_before(cutoff: str) -> Column:
    return F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
