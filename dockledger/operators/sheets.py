"""Normalize sheets with different layouts to a common schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.operators.headers import REQUIRED_COLUMNS
from dockledger.operators.records import clean_records, project_records


def union_sources(sources: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Convert named DataFrames of any schema, such as CSV exports, into sheet headers and rows."""
    spark = next(iter(sources.values())).sparkSession
    headers, sheet_dfs = [], []
    for sheet_id, (name, df) in enumerate(sources.items(), start=1):
        positional_df = df.toDF(*(f"cell_{index}" for index in range(len(df.columns))))
        cells = F.array(
            *(F.col(column).cast("string") for column in positional_df.columns)
        )
        headers.append((sheet_id, name, df.columns))
        sheet_dfs.append(
            positional_df.select(
                F.lit(sheet_id).alias("sheet_id"), cells.alias("cells")
            )
        )
    schema = "sheet_id bigint, file_path string, headers array<string>"
    return spark.createDataFrame(headers, schema), reduce(DataFrame.union, sheet_dfs)


def filter_accepted_sheets(layouts: DataFrame) -> DataFrame:
    """Return the sheets whose headers are unambiguous."""
    return layouts.filter(~F.col("layout.rejected"))


def map_cells_to_columns(rows: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map each row's ``cells`` to the required columns and ``extras`` using its ``layout``.

    Cells are matched to headers by position: missing cells are null and surplus ones are ignored.
    ``extras`` holds the other non-null cells with their names, sorted. A missing column is thus
    equivalent to an empty one, and the output schema does not depend on the input columns.
    """
    cells = F.col("cells")
    required_positions = F.col("layout.taken")
    required_cols = [
        F.get(cells, required_positions[index] - 1).alias(name)
        for index, name in enumerate(REQUIRED_COLUMNS)
    ]

    def build_extra_entry(name: Column, index: Column) -> Column:
        cell = F.get(cells, index)
        entry = F.struct(name.alias("name"), cell.alias("cell"))
        return F.when(
            cell.isNotNull() & ~F.array_contains(required_positions, index + 1), entry
        )

    extras = F.sort_array(
        F.array_compact(F.transform("layout.final_names", build_extra_entry))
    )
    return rows.select(*passthrough_cols, *required_cols, extras.alias("extras"))


def combine_sheets(
    layouts: DataFrame, sheet_rows: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return the raw rows of all accepted sheets in the common schema."""
    accepted = filter_accepted_sheets(layouts).select("sheet_id", "layout")
    return map_cells_to_columns(
        sheet_rows.join(accepted, "sheet_id"), *passthrough_cols
    )


def drop_blank_rows(mapped_rows: DataFrame) -> DataFrame:
    """Drop rows from ``map_cells_to_columns`` whose cells are all null."""
    return mapped_rows.filter(
        F.coalesce(*REQUIRED_COLUMNS).isNotNull() | (F.size("extras") > 0)
    )


def build_sheet_table(layouts: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Return non-blank rows with their source IDs, and extras as sorted ``name=cell`` strings."""
    mapped_rows = drop_blank_rows(
        combine_sheets(layouts, sheet_rows, "sheet_id", "row_no")
    )
    return mapped_rows.withColumn("extras", format_cell_entries(F.col("extras")))


def format_cell_entries(entries: Column) -> Column:
    """Format cell entries as sorted ``name=cell`` strings."""
    formatted = F.transform(
        entries, lambda entry: F.concat_ws("=", entry["name"], entry["cell"])
    )
    return F.sort_array(formatted)


def as_manifest_lines(mapped_rows: DataFrame) -> DataFrame:
    """Rename the output of ``map_cells_to_columns`` to match landed manifest line columns."""
    return mapped_rows.withColumnRenamed("weight", "weight_lbs")


def build_sheet_records(mapped_rows: DataFrame) -> DataFrame:
    """Build published records from ``map_cells_to_columns`` output, deduplicated across sheets."""
    return project_records(clean_records(as_manifest_lines(mapped_rows)))
