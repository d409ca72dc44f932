"""Discover workbook files and decode their sheets in parallel.

Workbooks are not splittable, so a file is the unit of work. Decoded sheets are emitted as *blocks*
of rows. Each block includes its sheet's status and headers, so downstream steps can interpret a
row without a join and work on both streaming and batch DataFrames.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dockledger.execution import (
    empty_dataframe,
    scratch_tables,
    parallelize_scan,
    written,
)
from dockledger.sources.files import FileSystem
from dockledger.sources.listing import LISTING_SCHEMA, list_files, read_file
from dockledger.sources.tables import WORKBOOKS, build_file_stream_reader
from dockledger.sources.xlsx import Workbook

DECODED = "decoded"
UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"
FIRST_DATA_ROW = 2

# Limits the size of each Spark row and Arrow batch, regardless of sheet length.
CELLS_PER_BLOCK = 50_000

BLOCK_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("sheet_name", pa.string()),
        ("status", pa.string()),
        ("message", pa.string()),
        ("headers", pa.list_(pa.string())),
        ("data_rows", pa.int64()),
        ("first_row_no", pa.int64()),
        ("rows", pa.list_(pa.list_(pa.string()))),
    ]
)

# Workbooks stored in a table have file_bytes; those on the filesystem have a location instead.
_FILES_SCHEMA = f"{LISTING_SCHEMA}, file_bytes binary"


@dataclass(frozen=True)
class Feed:
    """A job's input files: direct children of a folder, matched by case-sensitive suffix."""

    role: str
    folder: str
    endings: tuple[str, ...]

    def in_folder(self, folder: str) -> "Feed":
        return replace(self, folder=folder.strip("/"))

    def owns_file(self) -> Column:
        path = F.col("file_path")
        has_suffix = reduce(operator.or_, map(path.endswith, self.endings))
        name = F.substr(path, F.lit(len(self.folder) + 2))
        return path.startswith(f"{self.folder}/") & has_suffix & ~name.contains("/")


WASTE_FEED = Feed("waste", "inbox", (".xlsx", ".xls"))
SURGICAL_FEED = Feed("surgical", "surgery", (".xlsx",))
FEEDS = (WASTE_FEED, SURGICAL_FEED)


def read_workbooks(
    spark: SparkSession, source: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Return the files from ``scan_workbooks`` that match any of the feeds."""
    files = scan_workbooks(spark, source, [feed.folder for feed in feeds])
    return files.where(reduce(operator.or_, (feed.owns_file() for feed in feeds)))


def scan_workbooks(
    spark: SparkSession, source: str, folders: Sequence[str]
) -> DataFrame:
    """Return all files in the ``workbooks`` table and under the given folders of ``source``.

    Missing tables and folders are ignored. If a path appears in both, the newer file is used.
    Files on the filesystem are not opened until they are decoded.
    """
    fs = FileSystem(spark, source)
    table_files = empty_dataframe(spark, _FILES_SCHEMA)
    if fs.exists(WORKBOOKS.path(source)):
        table_files = _from_table(parallelize_scan(WORKBOOKS.read(spark, source)))
    existing_folders = [folder for folder in folders if fs.exists(f"{source}/{folder}")]
    if not existing_folders:
        return table_files

    stored_times = table_files.select(
        "file_path", F.col("modified_at").alias("stored_at")
    )
    listing = (
        list_files(spark, source, existing_folders)
        .distinct()
        .join(stored_times, "file_path", "left")
    )
    newer_files = written(
        listing.where("stored_at IS NULL OR modified_at > stored_at").drop("stored_at")
    )
    return table_files.join(newer_files, "file_path", "left_anti").unionByName(
        _from_listing(newer_files)
    )


def note_arrivals(
    spark: SparkSession, source: str, feed: Feed, ledger: str, per_file: int
) -> None:
    """Append new files in the feed's folder to the ledger that ``stream_workbooks`` reads."""
    FileSystem(spark, ledger).make_folder(ledger)
    if FileSystem(spark, source).exists(f"{source}/{feed.folder}"):
        listing = list_files(spark, source, [feed.folder]).where(feed.owns_file())
        with scratch_tables(spark) as materialize:
            known_files = spark.read.schema(LISTING_SCHEMA).parquet(ledger)
            new_files = materialize(listing.join(known_files, "file_path", "anti"))
            if not new_files.isEmpty():
                new_files.write.option("maxRecordsPerFile", per_file).parquet(
                    ledger, mode="append"
                )


def stream_workbooks(
    spark: SparkSession, source: str, feed: Feed, ledger: str, files_per_batch: int
) -> DataFrame:
    """Stream one feed's files as they are added to the table or ledger. See ``read_workbooks``."""
    fs, streams = FileSystem(spark, source), []
    if fs.exists(WORKBOOKS.path(source)):
        table_stream = WORKBOOKS.stream(spark, WORKBOOKS.path(source), files_per_batch)
        streams.append(_from_table(table_stream))
    if fs.exists(f"{source}/{feed.folder}") or not streams:
        streams.append(
            _from_listing(
                build_file_stream_reader(spark, LISTING_SCHEMA, 1).parquet(ledger)
            )
        )
    return reduce(DataFrame.unionByName, streams).where(feed.owns_file())


def decode_sheets(
    workbooks: DataFrame, sheets: Sequence[str] | None = None
) -> DataFrame:
    """Decode the named sheets (all by default) into blocks, opening each file once.

    Sheets are never partially decoded. A corrupt or missing sheet yields a single block with an
    error message and no rows, so one bad file never fails a task.
    """
    decode = partial(_decode_batches, sheets=sheets)
    files = workbooks.select("file_path", "file_bytes", "location")
    return files.mapInArrow(decode, from_arrow_schema(BLOCK_SCHEMA))


def get_sheet_outcomes(blocks: DataFrame) -> DataFrame:
    """Return one row of status and metadata per sheet, without the cell data."""
    return blocks.where(F.col("first_row_no") == FIRST_DATA_ROW).drop(
        "first_row_no", "rows"
    )


def data_rows(blocks: DataFrame) -> DataFrame:
    """Explode blocks into data rows with ``row_no`` and ``cells``, including blank rows."""
    rows = blocks.select("*", F.posexplode("rows").alias("offset", "cells"))
    numbered_rows = rows.withColumn("row_no", F.col("first_row_no") + F.col("offset"))
    return numbered_rows.drop("first_row_no", "offset", "rows")


def _from_table(table: DataFrame) -> DataFrame:
    size = F.length("file_bytes").cast("bigint")
    location = F.lit(None).cast("string")
    with_metadata = table.withColumns({"size_bytes": size, "location": location})
    return with_metadata.select(
        "file_path", "modified_at", "size_bytes", "location", "file_bytes"
    )


def _from_listing(listing: DataFrame) -> DataFrame:
    """Repartition a listing across all cores: it is small, but its files are costly to decode."""
    num_partitions = listing.sparkSession.sparkContext.defaultParallelism
    repartitioned = listing.repartition(num_partitions, "file_path")
    return repartitioned.withColumn("file_bytes", F.lit(None).cast("binary"))


def _decode_batches(
    batches: Iterator[pa.RecordBatch], sheets: Sequence[str] | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, cell_count = [], 0
        for path, content, location in zip(*batch.columns):
            for block in _decode_file_blocks(content.as_py(), location.as_py(), sheets):
                buffer.append({"file_path": path.as_py(), **block})
                cell_count += sum(map(len, block["rows"]))
                if cell_count >= CELLS_PER_BLOCK:
                    yield pa.RecordBatch.from_pylist(buffer, BLOCK_SCHEMA)
                    buffer, cell_count = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, BLOCK_SCHEMA)


def _decode_file_blocks(
    content: bytes | None, location: str | None, sheets: Sequence[str] | None
) -> Iterator[dict]:
    try:
        workbook, error_message = _try_decode(
            Workbook, read_file(location) if location else content
        )
    except (FileNotFoundError, PermissionError) as error:
        error_message = str(error)
    if error_message:
        for name in sheets or [None]:
            yield _build_failure_block(
                name, UNREADABLE, f"not an xlsx workbook ({error_message})"
            )
        return
    for name in sheets or workbook.sheet_names:
        if name not in workbook.sheet_names:
            yield _build_failure_block(
                name, NO_SHEET, f"no sheet {name} among {workbook.sheet_names}"
            )
            continue
        rows, error_message = _try_decode(workbook.rows, name)
        if error_message:
            yield _build_failure_block(
                name, UNREADABLE, f"sheet {name} is damaged ({error_message})"
            )
        else:
            yield from _split_sheet_into_blocks(name, rows)


def _try_decode(decode, argument) -> tuple:
    """Return ``(result, error_message)``. Re-raise ``MemoryError``, as it is an executor issue."""
    try:
        return decode(argument), None
    except MemoryError:
        raise
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"


def _split_sheet_into_blocks(name: str, rows: list[list[str | None]]) -> Iterator[dict]:
    headers, *body = rows or [[]]
    width = max(map(len, rows), default=0)
    rows_per_block = CELLS_PER_BLOCK // max(width, 1)
    for start in range(0, max(len(body), 1), rows_per_block):
        yield {
            "sheet_name": name,
            "status": DECODED,
            "headers": headers + [None] * (width - len(headers)),
            "data_rows": len(body),
            "first_row_no": FIRST_DATA_ROW + start,
            "rows": body[start : start + rows_per_block],
        }


def _build_failure_block(name: str | None, status: str, message: str) -> dict:
    return {
        "sheet_name": name,
        "status": status,
        "message": message,
        "first_row_no": FIRST_DATA_ROW,
        "rows": [],
    }
