"""Schemas and parsers for the dashboard's two JSON documents. Parsing is as strict as a browser's."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.execution import empty_dataframe, with_column_evaluated_once
from dockledger.functions.numbers import plain_number
from dockledger.sources.files import FileSystem

WASTE, EFFICIENCY = "waste", "efficiency"

# Maps each record column to the JSON key that the dashboard expects.
RECORD_KEYS = {
    "year": "Year",
    "month_year": "MonthYear",
    "site_name": "Site Name",
    "material_class": "Material Class",
    "weight": "Weight (lbs)",
}
# Maps each dashboard dropdown list to its source column.
LABEL_LISTS = {"material_classes": "material_class", "site_locations": "site_name"}
# JSON keys of each point in the efficiency series.
POINT_KEYS = ("label", "bio_weight", "surg_hours", "metric")

_NUMBER_FIELDS = ("weight", "bio_weight", "surg_hours", "metric")

# Parse entry fields as strings so that a bad hand-edited value does not invalidate the document.
_RECORD_FIELDS = ", ".join(f"`{key}` string" for key in RECORD_KEYS.values())
_LIST_FIELDS = ", ".join(f"{name} array<variant>" for name in LABEL_LISTS)
_POINT_FIELDS = ", ".join(f"{key} string" for key in POINT_KEYS)
WASTE_SCHEMA = f"struct<{_LIST_FIELDS}, records array<struct<{_RECORD_FIELDS}>>>"
EFFICIENCY_SCHEMA = f"array<struct<{_POINT_FIELDS}>>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_document_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each single-document JSON file into one ``json_text`` row, skipping missing files."""
    existing_paths = [path for path in paths if FileSystem(spark, path).exists(path)]
    if not existing_paths:
        return empty_dataframe(spark, "json_text string")
    return spark.read.text(existing_paths, wholetext=True).withColumnRenamed(
        "value", "json_text"
    )


def parse_waste(df: DataFrame, json_col: Column | str = "json_text") -> DataFrame:
    """Add a ``waste`` struct with both label lists and the typed ``records``, or null if invalid.

    A valid document is an object whose label lists are arrays of strings and whose records are an
    array of objects. Unknown keys are ignored.
    """
    sentinel_args = (
        '{"records":[{"Year":"%s"}]}',
        lambda parsed: parsed["records"]["Year"],
    )
    df, document = _parse_strictly(df, json_col, WASTE_SCHEMA, *sentinel_args)
    is_valid = F.forall(document["records"], lambda record: record.isNotNull())
    for name in LABEL_LISTS:
        is_valid &= F.forall(
            document[name], lambda label: F.schema_of_variant(label) == "STRING"
        )
    typed_document = F.struct(
        *(document[name].cast("array<string>").alias(name) for name in LABEL_LISTS),
        F.transform(
            document["records"], lambda entry: _cast_fields(entry, RECORD_KEYS)
        ).alias("records"),
    )
    return with_column_evaluated_once(
        df, "waste", F.when(is_valid, typed_document)
    ).drop("envelope")


def parse_efficiency(df: DataFrame, json_col: Column | str = "json_text") -> DataFrame:
    """Add the typed series as ``points``, or null if the document is not an array of objects."""
    sentinel_args = '[{"label":"%s"}]', lambda parsed: parsed["label"]
    df, document = _parse_strictly(df, json_col, EFFICIENCY_SCHEMA, *sentinel_args)
    is_valid = F.forall(document, lambda point: point.isNotNull())
    typed_points = F.transform(
        document, lambda entry: _cast_fields(entry, {key: key for key in POINT_KEYS})
    )
    return with_column_evaluated_once(
        df, "points", F.when(is_valid, typed_points)
    ).drop("envelope")


def explode_with_position(df: DataFrame, array_col: str, *keep_cols: str) -> DataFrame:
    """Explode an array of structs into one row per element, with a 1-based ``position``."""
    exploded_df = df.select(
        *keep_cols, F.posexplode(array_col).alias("offset", "entry")
    )
    return exploded_df.select(
        *keep_cols, (F.col("offset") + 1).alias("position"), "entry.*"
    )


def page_record() -> list[Column]:
    """Return the record columns aliased to the JSON keys that the dashboard expects."""
    return [F.col(name).alias(key) for name, key in RECORD_KEYS.items()]


def page_series(order: Sequence[Column | str]) -> Column:
    """Return an aggregate expression that collects rows into a point array sorted by ``order``."""
    keyed_point = F.struct(F.struct(*order), F.struct(*POINT_KEYS).alias("point"))
    return F.sort_array(F.collect_list(keyed_point))["point"]


def to_page_json(value: Column | str) -> Column:
    """Serialize a column to JSON, writing missing values as explicit ``null`` fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def _parse_strictly(
    df: DataFrame,
    json_col: Column | str,
    schema: str,
    sentinel_format: str,
    get_sentinel_hashes: Callable[[Column], Column],
) -> tuple[DataFrame, Column]:
    """Parse JSON and reject trailing content, which ``from_json`` would otherwise ignore.

    The input is wrapped in an envelope between two sentinel documents. The sentinels contain the
    input's own hash, so input that closes or reopens the envelope cannot forge them.
    """
    content_hash = F.sha2(json_col, 256)
    sentinel = F.format_string(sentinel_format, content_hash)
    envelope_json = F.format_string(
        '{"documents":[%1$s,%2$s,%1$s]}', sentinel, json_col
    )
    envelope_schema = f"documents array<{schema}>, corrupt string"
    df = with_column_evaluated_once(
        df,
        "envelope",
        F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS),
    )

    documents = F.col("envelope.documents")
    is_valid = F.col("envelope.corrupt").isNull() & (F.size(documents) == 3)
    for index in (0, 2):
        is_valid &= get_sentinel_hashes(F.get(documents, index)) == F.array(
            content_hash
        )
    return df, F.when(is_valid, F.get(documents, 1))


def _cast_fields(entry: Column, key_mapping: dict[str, str]) -> Column:
    fields = (
        (plain_number(entry[key]) if name in _NUMBER_FIELDS else entry[key]).alias(name)
        for name, key in key_mapping.items()
    )
    return F.struct(*fields)
