"""Stream clean records into an append-only table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.dates import month_key
from dockledger.operators.records import MONTH_SITE_CLASS, clean_rows, with_row_key
from dockledger.sources.tables import MANIFEST_ROWS
from dockledger.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_by_row_key,
    run_stream,
    with_short_keys,
)

STORED_COLUMNS = ("service_day", *MONTH_SITE_CLASS, "weight", "manifest_no")
# The month is derived from service_day after the shuffle. Rows compress best when the string
# columns with the most uniform lengths come first.
_SHUFFLED_COLUMNS = (
    "manifest_no",
    "material_class",
    "site_name",
    "service_day",
    "weight",
)


def append_records(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Append each new clean record exactly once to the Parquet table ``<output>/records``.

    Spark's file sink records each committed batch's files in a metadata log. Readers use that
    log, so partial output from an interrupted batch is never visible.
    """
    rows = clean_rows(
        with_row_key(MANIFEST_ROWS.stream(spark, landing, files_per_batch))
    )
    new_rows = deduplicate_by_row_key(
        with_short_keys(rows, output).select("row_key", *_SHUFFLED_COLUMNS)
    )
    month = month_key(F.col("service_day"))
    new_records = new_rows.withColumn("month_year", month).select(*STORED_COLUMNS)
    table_path = f"{output}/records"
    writer = new_records.writeStream.format("parquet").option("path", table_path)
    run_stream(spark, writer, output, every)
    return spark.read.schema(new_records.schema).parquet(table_path)
