"""Cleaned records in a plain Parquet table partitioned by ``month_year``.

Each record is keyed by a hash of its raw cells. A load appends only records missing from the table
and never modifies existing files, so it can be replayed, or retried after a failure at any point,
without creating duplicates.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.execution import checkpoint
from dockledger.operators.records import clean_rows, with_row_key
from dockledger.sources.files import FileSystem

log = logging.getLogger(__name__)

STORED_COLUMNS = {
    "row_key": "binary",
    "load_name": "string",
    "year": "string",
    "site_name": "string",
    "material_class": "string",
    "weight": "double",
    "month_year": "string",
}


def load_lines(lines: DataFrame, location: str, load_name: str) -> None:
    """Append new records from ``lines`` to their month partitions, however late they arrive."""
    spark = lines.sparkSession
    cleaned = clean_rows(with_row_key(lines)).withColumn("load_name", F.lit(load_name))
    records = cleaned.select(*STORED_COLUMNS).distinct()

    if FileSystem(spark, location).exists(location):
        records = checkpoint(records)
        # Distinct months are few enough to collect, and filtering on them prunes other partitions.
        months = [
            row.month_year for row in records.select("month_year").distinct().collect()
        ]
        existing_records = read_monthly_records(spark, location).filter(
            F.col("month_year").isin(months)
        )
        records = records.join(existing_records, "row_key", "left_anti")

    # Unlike repartition, rebalance splits a month that is too large for one task.
    writer = records.hint("rebalance", "month_year").write.partitionBy("month_year")
    writer.mode("append").parquet(location)
    log.info("Applied load %s to %s", load_name, location)


def read_monthly_records(spark: SparkSession, location: str) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in STORED_COLUMNS.items()
    )
    return spark.read.schema(schema).parquet(location)


def summarize_month_actions(stored_records: DataFrame, load_name: str) -> DataFrame:
    """Return each stored month's totals and whether the given load kept, added or rewrote it."""
    total_count = F.count("*")
    new_count = F.count_if(F.col("load_name") == load_name)
    action = (
        F.when(new_count == 0, "kept")
        .when(new_count == total_count, "added")
        .otherwise("rewritten")
    )
    return stored_records.groupBy("month_year").agg(
        total_count.alias("record_count"),
        F.sum("weight").alias("weight"),
        new_count.alias("new_records"),
        action.alias("action"),
    )
