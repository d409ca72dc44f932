"""Resolve a sheet's headers to the required date, site, class and weight columns.

Headers are stored as one array per sheet, so any number of layouts is resolved in one pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockledger.errors import MissingColumnsError
from dockledger.execution import with_column_evaluated_once
from dockledger.functions.text import normalize_text

# Expected header for each required column, in order of matching priority.
TARGET_HEADERS = {
    "service_date": "service date",
    "site_name": "site name",
    "material_class": "material class",
    "weight": "weight (lbs)",
}
REQUIRED_COLUMNS = tuple(TARGET_HEADERS)

# Maximum number of column names listed in an error message.
MAX_NAMES_IN_MESSAGE = 200


def with_layout(sheets: DataFrame) -> DataFrame:
    """Add a ``layout`` struct derived from the ``headers`` array.

    The struct holds the columns' ``normalized_names`` and ``final_names``, the matched column
    numbers in ``taken`` (in ``REQUIRED_COLUMNS`` order, 0 if unmatched), and whether the sheet is
    ``rejected`` because its names are ambiguous.
    """
    names = F.col("_names")
    matched_positions = F.col("_taken")
    resolved = sheets.withColumn("_names", _fill_unnamed_headers(F.col("headers")))
    resolved = resolved.withColumns(
        {"_names": _normalize_headers(names), "_taken": F.array().cast("array<int>")}
    )
    for target in TARGET_HEADERS.values():
        position = _choose_column(names, matched_positions, target)
        resolved = resolved.withColumn(
            "_taken", F.array_append(matched_positions, position)
        )

    def resolve_final_name(name: Column, offset: Column) -> Column:
        target_position = F.array_position(matched_positions, offset + 1).cast("int")
        return F.coalesce(
            F.get(F.lit(list(REQUIRED_COLUMNS)), target_position - 1), name
        )

    has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
    has_name_collision = F.arrays_overlap(
        _mask_matched_names(names, matched_positions), F.lit(list(REQUIRED_COLUMNS))
    )
    layout = F.struct(
        names.alias("normalized_names"),
        F.transform(names, resolve_final_name).alias("final_names"),
        matched_positions.alias("taken"),
        (has_duplicates | has_name_collision).alias("rejected"),
    )
    return with_column_evaluated_once(resolved, "layout", layout).drop(
        "_names", "_taken"
    )


def explode_resolved_columns(layouts: DataFrame) -> DataFrame:
    """Return one row per column of each ``sheet_id``, with its names and how it was matched."""
    layout = F.col("layout")
    name = F.col("normalized_name")
    columns = layouts.select(
        "*", F.posexplode(layout["normalized_names"]).alias("offset", "normalized_name")
    )
    col_no = F.col("offset") + 1
    target_position = F.array_position(layout["taken"], col_no).cast("int")
    target = F.get(F.lit(list(TARGET_HEADERS.values())), target_position - 1)
    match_kind = (
        F.when(target_position == 0, "extra")
        .when(name == target, "exact")
        .otherwise("substring")
    )
    return columns.select(
        "sheet_id",
        col_no.alias("col_no"),
        name,
        F.get(layout["final_names"], "offset").alias("final_name"),
        match_kind.alias("match_kind"),
        layout["rejected"].alias("rejected"),
    )


def missing_column_count() -> Column:
    """Return the number of required columns missing from the row's layout."""
    return F.size(F.filter("layout.taken", lambda col_no: col_no == 0))


def ambiguity_message() -> Column:
    return F.concat(F.lit("ambiguous headers: "), F.to_json("layout.normalized_names"))


def count_sheets_per_column(layouts: DataFrame) -> DataFrame:
    """Count the sheets that contain each ``final_name``."""
    names = layouts.select(F.explode("layout.final_names").alias("final_name"))
    return names.groupBy("final_name").agg(F.count("*").alias("sheet_count"))


def require_resolved_columns(sheet_counts: DataFrame, source: str) -> None:
    """Raise if a required column is missing from the output of ``count_sheets_per_column``."""
    required = sheet_counts.filter(F.col("final_name").isin(*REQUIRED_COLUMNS))
    found = {row.final_name for row in required.collect()}
    missing = [header for name, header in TARGET_HEADERS.items() if name not in found]
    if missing:
        most_common = sheet_counts.orderBy(F.desc("sheet_count"), "final_name").take(
            MAX_NAMES_IN_MESSAGE
        )
        if (total := sheet_counts.count()) > len(most_common):
            source += f" ({len(most_common)} of {total} columns are shown; see table columns_found)"
        raise MissingColumnsError(
            source, missing, [row.final_name for row in most_common]
        )


def _fill_unnamed_headers(headers: Column) -> Column:
    def fill_header(header: Column, offset: Column) -> Column:
        return F.when(header != "", header).otherwise(
            F.format_string("Unnamed: %d", offset)
        )

    return F.transform(headers, fill_header)


def _normalize_headers(headers: Column) -> Column:
    """Suffix exact duplicate headers as ``name.1``, ``name.2``, then normalize all headers."""

    def normalize_header(header: Column, offset: Column) -> Column:
        prior_count = offset - F.size(
            F.array_remove(F.slice(headers, 1, offset), header)
        )
        return normalize_text(
            F.concat_ws(
                ".", header, F.when(prior_count > 0, prior_count.cast("string"))
            )
        )

    return F.transform(headers, normalize_header)


def _mask_matched_names(names: Column, matched_positions: Column) -> Column:
    """Replace the names of matched columns with empty strings so they cannot match again."""
    return F.transform(
        names,
        lambda name, offset: F.when(
            F.array_contains(matched_positions, offset + 1), ""
        ).otherwise(name),
    )


def _choose_column(names: Column, matched_positions: Column, target: str) -> Column:
    """Return the 1-based position of the best unmatched column for ``target``, or 0 if none.

    Prefer the leftmost exact match, then the leftmost substring match in either direction.
    """
    candidates = _mask_matched_names(names, matched_positions)
    substring_matches = F.transform(
        candidates,
        lambda name: (name != "")
        & (name.contains(target) | F.lit(target).contains(name)),
    )
    exact_position = F.array_position(candidates, target)
    return (
        F.when(exact_position > 0, exact_position)
        .otherwise(F.array_position(substring_matches, True))
        .cast("int")
    )
