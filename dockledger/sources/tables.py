"""Landed input tables, each stored as a Parquet file or folder at ``<tables>/<name>.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from dockledger.errors import InputError, MissingColumnsError
from dockledger.execution import use_small_partitions
from dockledger.sources.files import FileSystem
from dockledger.sources.store import get_current_version


def build_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that ingests every new file, regardless of its modification time."""
    # By default Spark ignores files over a week older than the newest, which can skip copied files.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)


@dataclass(frozen=True)
class Table:
    """An input table with its expected schema and the columns that every job requires."""

    name: str
    schema: str
    required: tuple[str, ...]
    spreadsheet_text: bool = False

    def path(self, tables: str) -> str:
        return f"{tables}/{self.name}.parquet"

    def locate(self, spark: SparkSession, tables: str) -> str:
        """Return the table's default path or, for a versioned location, its current version's path."""
        if FileSystem(spark, tables).exists(self.path(tables)):
            return self.path(tables)
        version = get_current_version(spark, tables)
        return (
            version.paths(self.name)[0] if version.has(self.name) else self.path(tables)
        )

    def read(
        self, spark: SparkSession, tables: str, required: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the table and validate its required columns, keeping any extra columns."""
        try:
            df = spark.read.parquet(self.locate(spark, tables))
        except AnalysisException as error:
            raise InputError(f"cannot read {self.name}: {error}") from error
        required_cols = self.required if required is None else required
        if missing_cols := [name for name in required_cols if name not in df.columns]:
            raise MissingColumnsError(self.name, missing_cols, df.columns)
        return use_small_partitions(df) if self.spreadsheet_text else df

    def fingerprint(self, spark: SparkSession, tables: str) -> int:
        """Hash file metadata to detect added, removed or rewritten files without opening them."""
        files_df = spark.read.load(
            self.locate(spark, tables), "binaryFile", recursiveFileLookup=True
        )
        return files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def stream(
        self, spark: SparkSession, landing_path: str, files_per_batch: int
    ) -> DataFrame:
        """Stream Parquet files as they arrive in a landing folder."""
        return build_file_stream_reader(spark, self.schema, files_per_batch).parquet(
            landing_path
        )


MANIFEST_ROWS = Table(
    "manifest_rows",
    "delivery_id bigint, row_no bigint, service_date string, site_name string, "
    "material_class string, weight_lbs string, manifest_no string, hauler string, "
    "container_type string, notes string",
    required=("service_date", "site_name", "material_class", "weight_lbs"),
    spreadsheet_text=True,
)
DELIVERIES = Table(
    "deliveries",
    "delivery_id bigint, file_path string, landed_at timestamp_ntz, removed boolean",
    required=("delivery_id", "file_path", "landed_at", "removed"),
)
BIOWASTE_LOG = Table(
    "biowaste_log",
    "entry_id bigint, facility string, landed_at timestamp_ntz, year_text string, "
    "month_text string, weight_lbs string",
    required=("year_text", "month_text", "weight_lbs"),
)
OR_CASES = Table(
    "or_cases",
    "case_row_id bigint, facility string, landed_at timestamp_ntz, year_text string, "
    "month_text string, surgery_hours string, service_line string",
    required=("year_text", "month_text", "surgery_hours"),
)
WORKBOOKS = Table(
    "workbooks",
    "file_path string, modified_at timestamp_ntz, file_bytes binary",
    required=("file_path", "modified_at", "file_bytes"),
)
SHEET_HEADERS = Table(
    "sheet_headers",
    "sheet_id bigint, file_path string, headers array<string>",
    required=("sheet_id", "file_path", "headers"),
)
SHEET_ROWS = Table(
    "sheet_rows",
    "sheet_id bigint, row_no bigint, cells array<string>",
    required=("sheet_id", "row_no", "cells"),
    spreadsheet_text=True,
)
PUBLISHED_DOCS = Table(
    "published_docs",
    "publication_id bigint, dashboard_id bigint, doc_kind string, published_at timestamp_ntz, "
    "json_text string",
    required=(
        "publication_id",
        "dashboard_id",
        "doc_kind",
        "published_at",
        "json_text",
    ),
)
FILTER_CHOICES = Table(
    "filter_choices",
    "choice_id bigint, site_choice string, class_choice string",
    required=("choice_id", "site_choice", "class_choice"),
)

ALL_TABLES = (
    MANIFEST_ROWS,
    DELIVERIES,
    BIOWASTE_LOG,
    OR_CASES,
    WORKBOOKS,
    SHEET_HEADERS,
    SHEET_ROWS,
    PUBLISHED_DOCS,
    FILTER_CHOICES,
)
