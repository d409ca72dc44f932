"""Transform raw manifest lines into clean waste records.

A *line* is a raw row of a sheet. Its *cells* are all columns except the two line ID columns. A
*record* is a distinct combination of raw cells with a valid date. Deduplication runs before
cleaning, so lines that differ only in surrounding whitespace or in an extra cell are different
records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.execution import with_column_evaluated_once
from dockledger.functions.dates import coerce_date, month_key, year_key
from dockledger.functions.numbers import coerce_number
from dockledger.functions.text import MISSING_LABEL, clean_text, digest, is_placeholder

LINE_ID_COLUMNS = ("delivery_id", "row_no")
RECORD_COLUMNS = ("year", "month_year", "site_name", "material_class", "weight")
MONTH_SITE_CLASS = ("month_year", "site_name", "material_class")

# The range reserved for ``row_no`` when a line ID is packed into a single decimal.
_ROW_RANGE = 10**19


def cell_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name not in LINE_ID_COLUMNS]


def is_blank(lines: DataFrame) -> Column:
    """Return whether every cell of a line is null."""
    return F.coalesce(
        *(F.col(name).cast("string") for name in cell_columns(lines))
    ).isNull()


def with_row_key(lines: DataFrame) -> DataFrame:
    """Add ``row_key``, a hash of the cells to store or join on in place of their values."""
    return lines.withColumn("row_key", digest(*sorted(cell_columns(lines))))


def dedupe_rows(lines: DataFrame) -> DataFrame:
    """Return the distinct cell rows. Partial aggregation before the shuffle prevents hot keys."""
    return lines.select(cell_columns(lines)).distinct()


def dedupe_keep_first(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by their cells, keeping the smallest ``(delivery_id, row_no)``.

    The ID is packed into one number because Spark uses hash aggregation for a numeric minimum, but
    would sort all lines for the minimum of a struct.
    """
    cell_cols = cell_columns(lines)
    row_offset = _ROW_RANGE // 2
    packed_id = F.expr(f"delivery_id * {_ROW_RANGE}BD + row_no + {row_offset}BD")
    deduped = lines.groupBy(cell_cols).agg(F.min(packed_id).alias("_line"))
    return deduped.withColumn("_row", F.expr(f"pmod(_line, {_ROW_RANGE}BD)")).select(
        F.expr(f"(_line - _row) div {_ROW_RANGE}BD").alias("delivery_id"),
        (F.col("_row") - row_offset).cast("bigint").alias("row_no"),
        *cell_cols,
    )


def with_clean_columns(
    rows: DataFrame, missing_label: str = MISSING_LABEL
) -> DataFrame:
    """Clean the site and class, and add ``service_day``, ``year``, ``month_year`` and ``weight``.

    A weight that is not a plain number defaults to 0. Other columns pass through unchanged.
    """
    service_day = F.col("service_day")
    return with_column_evaluated_once(
        rows, "service_day", coerce_date("service_date")
    ).withColumns(
        {
            "year": year_key(service_day),
            "month_year": month_key(service_day),
            "site_name": clean_text("site_name", missing_label),
            "material_class": clean_text("material_class", missing_label),
            "weight": coerce_number("weight_lbs"),
        }
    )


def drop_invalid_dates(rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``service_day``, including blank rows."""
    return rows.filter(F.col("service_day").isNotNull())


def clean_rows(rows: DataFrame, missing_label: str = MISSING_LABEL) -> DataFrame:
    """Clean rows and drop those without a valid date. Duplicates are kept."""
    return drop_invalid_dates(with_clean_columns(rows, missing_label))


def clean_records(lines: DataFrame, missing_label: str = MISSING_LABEL) -> DataFrame:
    """Deduplicate and clean lines into records, keeping their extra cells."""
    return clean_rows(dedupe_rows(lines), missing_label)


def identified_records(lines: DataFrame) -> DataFrame:
    """Like ``clean_records``, but keep each record's first line ID to trace it to its sheet."""
    return clean_rows(dedupe_keep_first(lines))


def project_records(records: DataFrame) -> DataFrame:
    """Select the five published columns."""
    return records.select(*RECORD_COLUMNS)


def exclude_placeholders(rows: DataFrame, *label_cols: str) -> DataFrame:
    """Drop rows with a placeholder in any of ``label_cols``."""
    for label_col in label_cols:
        rows = rows.filter(~is_placeholder(label_col))
    return rows


def aggregate_records(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``record_count`` and total ``weight`` per group."""
    return records.groupBy(*by).agg(
        F.count("*").alias("record_count"), F.sum("weight").alias("weight")
    )


def merge_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial aggregates from ``aggregate_records``."""
    return totals.groupBy(*by).agg(
        F.sum("record_count").alias("record_count"), F.sum("weight").alias("weight")
    )


def sum_weight_by(records: DataFrame, *by: str) -> DataFrame:
    """Sum ``weight`` per group."""
    return records.groupBy(*by).agg(F.sum("weight").alias("weight"))
