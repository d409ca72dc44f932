"""Load the three manifest feeds into a common schema so any combination can be ingested."""

import re
from collections.abc import Callable, Mapping
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.errors import InputError
from dockledger.execution import checkpoint, empty_dataframe, written
from dockledger.operators import headers, landing, sheets, workbooks
from dockledger.operators.records import RECORD_COLUMNS, clean_rows
from dockledger.operators.workbooks import LOADED, REJECTED
from dockledger.sources.tables import MANIFEST_ROWS, SHEET_HEADERS, SHEET_ROWS
from dockledger.sources.workbooks import UNREADABLE, data_rows, get_sheet_outcomes

_CELL_COLUMNS = (*MANIFEST_ROWS.required, *landing.STANDARD_EXTRA_COLUMNS)
_ROW_SCHEMA = ", ".join(f"{name} string" for name in _CELL_COLUMNS)
_ROW_SCHEMA += ", extras array<struct<name:string,cell:string>>"

# Spark error classes for corrupt files. Other failures are cluster errors and abort the run.
_CORRUPT_FILE_ERROR_PATTERN = "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER"


class FeedLoadResult(NamedTuple):
    """A feed's rows in the landed-line schema, per-source report and sheet counts per column."""

    rows: DataFrame
    report: DataFrame
    census: DataFrame


def landed_feed(spark: SparkSession, tables: str) -> FeedLoadResult:
    lines = MANIFEST_ROWS.read(spark, tables, required=())
    rows = written(landing.as_standard_cells(lines))
    column_names = F.lit(list(landing.sheet_columns(lines))).cast("array<string>")
    column_counts = spark.range(1, numPartitions=1).select(
        F.explode(column_names), F.lit(1)
    )
    report = rows.agg(
        F.lit(MANIFEST_ROWS.path(tables)), F.lit(LOADED), F.count("*"), F.lit(None)
    )
    return FeedLoadResult(rows, report, column_counts)


def sheet_feed(spark: SparkSession, tables: str) -> FeedLoadResult:
    layouts = checkpoint(headers.with_layout(SHEET_HEADERS.read(spark, tables)))
    mapped_rows = sheets.combine_sheets(
        layouts, SHEET_ROWS.read(spark, tables), "sheet_id"
    )
    rows = written(mapped_rows.select("sheet_id", *landing.landed_line_columns()))
    is_rejected = F.col("layout.rejected")
    report = layouts.join(rows.groupBy("sheet_id").count(), "sheet_id", "left").select(
        F.concat_ws("#", "file_path", "sheet_id"),
        F.when(is_rejected, REJECTED).otherwise(LOADED),
        F.zeroifnull("count"),
        F.when(is_rejected, headers.ambiguity_message()),
    )
    column_counts = headers.count_sheets_per_column(
        sheets.filter_accepted_sheets(layouts)
    )
    return FeedLoadResult(rows.drop("sheet_id"), report, column_counts)


def load_workbook_feed(files: DataFrame) -> FeedLoadResult:
    blocks = checkpoint(workbooks.decode_manifest_blocks(files))
    loaded_blocks = workbooks.drop_failed_sources(blocks)
    report = workbooks.summarize_load_outcomes(blocks).drop("missing_columns")
    column_counts = headers.count_sheets_per_column(get_sheet_outcomes(loaded_blocks))
    return FeedLoadResult(
        sheets.map_cells_to_columns(data_rows(loaded_blocks)).select(
            landing.landed_line_columns()
        ),
        report,
        column_counts,
    )


def try_load_feed(
    spark: SparkSession,
    source: str,
    loader: Callable[[SparkSession, str], FeedLoadResult],
) -> FeedLoadResult:
    """Load a feed. If its tables are missing or corrupt, return no rows and report the error."""
    try:
        return loader(spark, source)
    except (InputError, PySparkException, Py4JJavaError) as error:
        if not (
            isinstance(error, InputError)
            or re.search(_CORRUPT_FILE_ERROR_PATTERN, str(error))
        ):
            raise
        report_row = (source, UNREADABLE, 0, str(error).partition("\tat ")[0])
        report = spark.range(1, numPartitions=1).select(*map(F.lit, report_row))
        return FeedLoadResult(
            empty_dataframe(spark, _ROW_SCHEMA),
            report,
            empty_dataframe(spark, "name string, count bigint"),
        )


def combine_feeds(feeds: Mapping[str, FeedLoadResult]) -> FeedLoadResult:
    """Union, deduplicate and clean all feeds. The ``feeds`` column lists each raw row's feeds."""
    feed_names = sorted(feeds)
    rows, report, column_counts = (
        reduce(
            DataFrame.union,
            (df.select(F.lit(name), "*") for name, df in zip(feed_names, dfs)),
        )
        for dfs in zip(*map(feeds.get, feed_names))
    )
    dedup_columns = [*_CELL_COLUMNS, "extras"]
    source_feeds = [
        F.when(F.bool_or(F.col("feed") == name), name) for name in feed_names
    ]
    distinct_rows = (
        rows.toDF("feed", *dedup_columns)
        .groupBy(dedup_columns)
        .agg(F.array(source_feeds).alias("feeds"))
    )
    records = clean_rows(distinct_rows)
    grouped_counts = column_counts.toDF("feed", "final_name", "sheets").groupBy(
        "final_name"
    )
    return FeedLoadResult(
        records.select(*RECORD_COLUMNS, F.array_compact("feeds").alias("feeds")),
        report.toDF("feed", "source", "status", "rows_loaded", "message"),
        grouped_counts.agg(F.sum("sheets").alias("sheet_count")),
    )
