"""Transformations for workbook files and the row blocks decoded from them."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.functions.text import normalize_text, strip
from dockledger.operators.headers import (
    ambiguity_message,
    missing_column_count,
    with_layout,
)
from dockledger.sources.workbooks import (
    DECODED,
    FEEDS,
    FIRST_DATA_ROW,
    Feed,
    data_rows,
    decode_sheets,
    get_sheet_outcomes,
)

# Name of the manifest workbook sheet that contains the pickups.
MANIFEST_SHEET = "RawData"

LOADED, REJECTED = "loaded", "rejected"
OK, MISSING_COLUMN = "ok", "missing_column"


@dataclass(frozen=True)
class LogSheet:
    """A surgical workbook sheet and its mapping from log column names to headers."""

    name: str
    headers: dict[str, str]
    optional_headers: dict[str, str] = field(default_factory=dict)


# The two sheets of a surgical workbook and their required headers.
BIOWASTE_SHEET = LogSheet(
    "Biowaste_Raw_Data",
    {"year_text": "Year", "month_text": "Month", "weight_lbs": "Weight (lbs)"},
)
CASES_SHEET = LogSheet(
    "OR_Cases_Raw_Data",
    {
        "year_text": "Year",
        "month_text": "Month",
        "surgery_hours": "Surgery Length (Hours)",
    },
    optional_headers={"service_line": "service line"},
)
LOG_SHEETS = (BIOWASTE_SHEET, CASES_SHEET)


def build_inventory(workbooks: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """List each file with its size and feed role. The role is derived from the path only."""
    roles = [F.when(feed.owns_file(), feed.role) for feed in feeds]
    return workbooks.select(
        "file_path",
        F.regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder"),
        "size_bytes",
        "modified_at",
        F.coalesce(*roles, F.lit("ignored")).alias("role"),
    )


def explode_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per non-null cell, including headers, with its sheet row and column."""
    # Every block repeats the headers, so emit them only for the first block of a sheet.
    header_row = F.when(F.col("first_row_no") == FIRST_DATA_ROW, F.col("headers"))
    blocks_with_header = blocks.withColumns(
        {
            "rows": F.array_prepend("rows", header_row),
            "first_row_no": F.col("first_row_no") - 1,
        }
    )
    row_key = ("file_path", "sheet_name", "row_no")
    cells = data_rows(blocks_with_header).select(
        *row_key, F.posexplode("cells").alias("offset", "text")
    )
    return cells.filter(F.col("text").isNotNull()).select(
        *row_key,
        (F.col("offset") + 1).alias("col_no"),
        F.col("text").alias("cell_text")
    )


def find_decode_failures(blocks: DataFrame) -> DataFrame:
    """Return files and sheets that failed to decode. ``sheet_name`` is null for file errors."""
    return blocks.filter(F.col("status") != DECODED).select(
        "file_path", "sheet_name", "message"
    )


def decode_manifest_blocks(workbooks: DataFrame) -> DataFrame:
    """Decode the manifest sheet of each workbook and validate its headers."""
    blocks = with_layout(decode_sheets(workbooks, [MANIFEST_SHEET]))
    decode_failed = F.col("status") != DECODED
    is_rejected = F.col("layout.rejected")
    return blocks.withColumns(
        {
            "status": F.when(decode_failed, F.col("status"))
            .when(is_rejected, REJECTED)
            .otherwise(LOADED),
            "message": F.when(decode_failed, F.col("message")).when(
                is_rejected, ambiguity_message()
            ),
        }
    )


def drop_failed_sources(blocks: DataFrame) -> DataFrame:
    """Keep only the manifest blocks of files that loaded successfully."""
    return blocks.filter(F.col("status") == LOADED)


def summarize_load_outcomes(blocks: DataFrame) -> DataFrame:
    """Return the loaded row count or the skip reason for each manifest workbook."""
    is_loaded = F.col("status") == LOADED
    return get_sheet_outcomes(blocks).select(
        "file_path",
        "status",
        F.when(is_loaded, F.col("data_rows")).otherwise(0).alias("rows_loaded"),
        F.when(is_loaded, missing_column_count()).alias("missing_columns"),
        "message",
    )


def decode_surgical_blocks(workbooks: DataFrame) -> DataFrame:
    """Decode both log sheets of each workbook. Headers are stripped, not normalized."""
    blocks = decode_sheets(workbooks, [sheet.name for sheet in LOG_SHEETS])
    return blocks.withColumn("headers", F.transform("headers", strip))


def validate_surgical_sheets(blocks: DataFrame) -> DataFrame:
    """Report, per workbook and log sheet, whether the sheet exists with all required columns."""
    required_headers = F.coalesce(
        *(
            F.when(_is_sheet(sheet), F.lit(list(sheet.headers.values())))
            for sheet in LOG_SHEETS
        )
    )
    missing_headers = F.array_except(required_headers, "headers")
    status = (
        F.when(F.col("status") != DECODED, F.col("status"))
        .when(F.size(missing_headers) > 0, MISSING_COLUMN)
        .otherwise(OK)
    )
    return get_sheet_outcomes(blocks).select(
        "file_path",
        "sheet_name",
        status.alias("status"),
        F.array_join(missing_headers, ", ").alias("missing_headers"),
        "data_rows",
    )


def filter_valid_surgical_blocks(blocks: DataFrame) -> DataFrame:
    """Keep the blocks of workbooks where both sheets pass ``validate_surgical_sheets``."""
    return blocks.join(
        validate_surgical_sheets(blocks).filter(F.col("status") != OK),
        "file_path",
        "anti",
    )


def extract_surgical_log(
    blocks: DataFrame, sheet: LogSheet, *passthrough_columns: str
) -> DataFrame:
    """Extract ``sheet`` as a raw log with ``file_path`` from every workbook that has its columns.

    Optional headers match regardless of case and spacing, and yield nulls when absent.
    """
    has_required_headers = (
        F.size(F.array_except(F.lit(list(sheet.headers.values())), "headers")) == 0
    )
    normalized_headers = F.transform("headers", normalize_text)
    positions = [
        F.array_position("headers", header) for header in sheet.headers.values()
    ]
    positions += [
        F.array_position(normalized_headers, header)
        for header in sheet.optional_headers.values()
    ]
    sheet_blocks = blocks.filter(_is_sheet(sheet) & has_required_headers).withColumn(
        "places", F.array(positions)
    )
    columns = [
        F.get("cells", F.col("places")[i].cast("int") - 1).alias(name)
        for i, name in enumerate([*sheet.headers, *sheet.optional_headers])
    ]
    return data_rows(sheet_blocks).select("file_path", *passthrough_columns, *columns)


def validation_error_message() -> Column:
    """Aggregate a workbook's ``validate_surgical_sheets`` errors into a message, null if valid."""
    detail = F.concat_ws(" ", "sheet_name", "status", "missing_headers")
    details = F.sort_array(F.collect_list(F.when(F.col("status") != OK, detail)))
    return F.when(F.size(details) > 0, F.array_join(details, "; "))


def find_surgical_failures(blocks: DataFrame, series: DataFrame) -> DataFrame:
    """Return surgical workbooks that have no rows in ``series``, with the reason in ``problem``."""
    reason = F.coalesce(
        validation_error_message(), F.lit("no period is in both sheets")
    ).alias("problem")
    reasons_by_file = validate_surgical_sheets(blocks).groupBy("file_path").agg(reason)
    return reasons_by_file.join(series, "file_path", "left_anti")


def _is_sheet(sheet: LogSheet) -> Column:
    return F.col("sheet_name") == sheet.name
