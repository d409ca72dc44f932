"""Convert decoded workbooks to the raw tables that the reports read, and back to named cells.

A landed manifest line stores the standard fields as columns. Any other columns from its sheet are
kept in ``extras``, so lines that differ only in those columns remain distinct.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.operators import workbooks
from dockledger.operators.headers import REQUIRED_COLUMNS
from dockledger.operators.ranking import with_position
from dockledger.operators.records import cell_columns
from dockledger.operators.sheets import format_cell_entries, map_cells_to_columns
from dockledger.operators.workbooks import BIOWASTE_SHEET, CASES_SHEET, LOADED, OK
from dockledger.sources.tables import BIOWASTE_LOG, DELIVERIES, MANIFEST_ROWS, OR_CASES
from dockledger.sources.workbooks import data_rows

# Maps landed column names to resolved sheet column names, where the two differ.
SHEET_COLUMN_NAMES = {
    "weight_lbs": "weight",
    "manifest_no": "manifest no",
    "container_type": "container type",
}
STANDARD_EXTRA_COLUMNS = ("manifest_no", "hauler", "container_type", "notes")

# Maps each log table to its source sheet and ID column.
LOGS = {
    BIOWASTE_LOG.name: (BIOWASTE_SHEET, "entry_id"),
    OR_CASES.name: (CASES_SHEET, "case_row_id"),
}

# A log line's ID is file_no * IDS_PER_FILE + row_no. This exceeds the maximum rows per sheet.
IDS_PER_FILE = 10_000_000


def assign_file_numbers(files: DataFrame) -> DataFrame:
    """Return ``file_path``, ``landed_at`` and a ``file_no`` assigned in landing order."""
    landed = files.select("file_path", F.col("modified_at").alias("landed_at"))
    numbered = with_position(landed, ["landed_at", "file_path"], kind="bigint")
    return numbered.withColumnRenamed("position", "file_no")


def build_raw_tables(
    files: DataFrame, manifests: DataFrame, logs: DataFrame
) -> dict[str, DataFrame]:
    """Build the four raw tables from ``assign_file_numbers`` output and manifest and log blocks."""
    loaded = workbooks.drop_failed_sources(manifests)
    delivery_id = F.col("file_no").alias("delivery_id")
    manifest_rows = map_cells_to_columns(
        data_rows(loaded.join(files, "file_path")), "file_no", "row_no"
    )
    tables = {
        MANIFEST_ROWS.name: manifest_rows.select(
            delivery_id, "row_no", *landed_line_columns()
        ),
        DELIVERIES.name: files.join(loaded, "file_path", "semi").select(
            delivery_id, "file_path", "landed_at", F.lit(False).alias("removed")
        ),
    }
    valid_blocks = workbooks.filter_valid_surgical_blocks(logs).join(files, "file_path")
    for name, (sheet, id_col) in LOGS.items():
        lines = workbooks.extract_surgical_log(
            valid_blocks, sheet, "file_no", "row_no", "landed_at"
        )
        tables[name] = lines.select(
            (F.col("file_no") * IDS_PER_FILE + F.col("row_no")).alias(id_col),
            F.col("file_path").alias("facility"),
            "landed_at",
            *sheet.headers,
            *sheet.optional_headers,
        )
    return tables


def build_landing_report(manifests: DataFrame, logs: DataFrame) -> DataFrame:
    """Report each workbook's ``status``, ``rows_loaded`` and, if it failed, error ``message``."""
    failure_status = F.min(F.when(F.col("status") != OK, F.col("status")))
    sheets_by_file = workbooks.validate_surgical_sheets(logs).groupBy("file_path")
    outcomes = sheets_by_file.agg(
        F.coalesce(failure_status, F.lit(LOADED)).alias("status"),
        F.when(failure_status.isNull(), F.sum("data_rows"))
        .otherwise(0)
        .alias("rows_loaded"),
        workbooks.validation_error_message().alias("message"),
    )
    return (
        workbooks.summarize_load_outcomes(manifests)
        .select(outcomes.columns)
        .union(outcomes)
    )


def union_landed_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all lines of ``build_raw_tables``, with non-null ``cells`` as sorted ``name=text``."""

    def project_lines(df: DataFrame, table_name: str, cells: Column) -> DataFrame:
        columns = [F.lit(table_name).alias("target"), "row_no", "landed_at"]
        return df.select(
            "file_path", *columns, format_cell_entries(cells).alias("cells")
        )

    manifest_rows = as_named_cells(tables[MANIFEST_ROWS.name], "delivery_id", "row_no")
    cells = F.concat(
        _non_null_cell_entries({name: F.col(name) for name in REQUIRED_COLUMNS}),
        "extras",
    )
    dfs = [
        project_lines(
            manifest_rows.join(tables[DELIVERIES.name], "delivery_id"),
            MANIFEST_ROWS.name,
            cells,
        )
    ]
    for name, (sheet, id_col) in LOGS.items():
        lineage_cols = {
            "file_path": F.col("facility"),
            "row_no": F.col(id_col) % IDS_PER_FILE,
        }
        cells = _non_null_cell_entries(
            {column: F.col(column) for column in sheet.headers}
        )
        dfs.append(project_lines(tables[name].withColumns(lineage_cols), name, cells))
    return reduce(DataFrame.union, dfs)


def sheet_columns(lines: DataFrame) -> dict[str, Column]:
    """Return the landed cell columns except ``extras``, keyed by resolved sheet column name."""
    names = (name for name in cell_columns(lines) if name != "extras")
    return {
        SHEET_COLUMN_NAMES.get(name, name): F.col(name).cast("string") for name in names
    }


def as_named_cells(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Convert landed lines to the ``map_cells_to_columns`` schema for comparison with any sheet."""
    cells = sheet_columns(lines)
    null_string = F.lit(None).cast("string")
    required = [cells.pop(name, null_string).alias(name) for name in REQUIRED_COLUMNS]
    existing_extras = (
        F.coalesce("extras", F.array()) if "extras" in lines.columns else F.array()
    )
    extras = F.sort_array(F.concat(_non_null_cell_entries(cells), existing_extras))
    return lines.select(*keep_cols, *required, extras.alias("extras"))


def as_standard_cells(lines: DataFrame) -> DataFrame:
    """Conform landed lines with any set of columns to the ``landed_line_columns`` schema."""
    standard_cols = [*MANIFEST_ROWS.required, *STANDARD_EXTRA_COLUMNS]
    if set(cell_columns(lines)) != set(standard_cols):
        return as_named_cells(lines).select(landed_line_columns())
    null_extras = (
        F.lit(None).cast("array<struct<name:string,cell:string>>").alias("extras")
    )
    return lines.select(
        *(F.col(name).cast("string") for name in standard_cols), null_extras
    )


def _non_null_cell_entries(cells: Mapping[str, Column]) -> Column:
    entries = [
        F.when(
            cell.isNotNull(), F.struct(F.lit(name).alias("name"), cell.alias("cell"))
        )
        for name, cell in cells.items()
    ]
    return F.array_compact(
        F.array(*entries).cast("array<struct<name:string,cell:string>>")
    )


def landed_line_columns() -> list[Column]:
    """Return expressions that project ``map_cells_to_columns`` output to the landed line schema."""
    standard_names = {
        column: SHEET_COLUMN_NAMES.get(column, column)
        for column in STANDARD_EXTRA_COLUMNS
    }
    extras_map = F.map_from_entries("extras")
    other_extras = F.filter(
        "extras", lambda extra: ~extra["name"].isin(*standard_names.values())
    )
    return [
        *(
            F.col(SHEET_COLUMN_NAMES.get(name, name)).alias(name)
            for name in MANIFEST_ROWS.required
        ),
        *(
            F.try_element_at(extras_map, F.lit(name)).alias(column)
            for column, name in standard_names.items()
        ),
        F.when(F.size(other_extras) > 0, other_extras).alias("extras"),
    ]
