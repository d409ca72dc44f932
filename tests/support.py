"""Helpers for building input tables and comparing results."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dockledger.plans.duckdb_sql import prepend_ctes
from dockledger.sources.store import Version
from dockledger.sources.tables import ALL_TABLES, Table

LANDED_AT = datetime(2026, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def build_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows in schema column order, padding short rows with nulls."""
    fields = (field.split() for field in table.schema.split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(directory: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            build_arrow_table(table, rows.get(table.name, [])),
            table.path(str(directory)),
        )
    return str(directory)


def read_rows(table: Table, tables: str) -> list[tuple]:
    return [
        tuple(row.values()) for row in pq.read_table(table.path(tables)).to_pylist()
    ]


def build_manifest_lines(
    cell_rows: Iterable[Sequence], delivery_id: int = 1
) -> list[tuple]:
    """Build the manifest lines for one delivery from raw cell values."""
    return [
        (delivery_id, row_no, *cells) for row_no, cells in enumerate(cell_rows, start=2)
    ]


def log_rows(cell_rows: Iterable[Sequence], facility: str = "North") -> list[tuple]:
    """Build rows for either surgical log from raw cell values."""
    return [
        (row_id, facility, LANDED_AT, *cells) for row_id, cells in enumerate(cell_rows)
    ]


def run_sql(statement: str, tables: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on a directory of input tables and return column names and rows."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.read_parquet(table.path(tables)).create_view(table.name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


@cache
def cleaned(name: str, tables: str) -> pd.DataFrame:
    """Compute a cleaned input, such as ``records``, with DuckDB."""
    query = f"SELECT COLUMNS(lambda column_name: column_name <> 'cells') FROM {name}"
    columns, rows = run_sql(prepend_ctes(query), tables)
    return pd.DataFrame(rows, columns=columns)


def read_published_json(version: Version, name: str):
    """Read a published single-file JSON document, rejecting NaN and Infinity as browsers do."""
    (path,) = version.paths(name)
    return json.loads(Path(path).read_text(), parse_constant=int)


def read_published_documents(version: Version) -> dict:
    """Read every document listed in a version's index into a dict by document key."""
    return {
        key: json.loads(Path(version.location, file).read_text(), parse_constant=int)
        for key, file in version.table("index").collect()
    }


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows are equal, ignoring order and floating-point summation error."""
    actual_rows = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            row, expected_row
        ), f"found {tuple(row)}, expected {tuple(expected_row)}"
    assert len(actual_rows) == len(expected_rows)


def assert_equals_sql(result_df: DataFrame, statement: str, tables: str) -> None:
    columns, rows = run_sql(statement, tables)
    assert result_df.columns == columns
    assert_rows_equal(result_df, rows)


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Collect a block's ``shuffled_rows``, ``shuffled_bytes`` and ``written_rows`` on exit."""
    metrics = Counter()
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {n for job in jobs for n in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics["shuffled_rows"] += stage.shuffleWriteRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
        metrics["written_rows"] += stage.outputRecords()


def _sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, int | float | list | None)
    ]
    numbers = [round(value, 6) for value in row if isinstance(value, int | float)]
    return exact_values, [value is None for value in row], numbers


def _is_close(one, other) -> bool:
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, int | float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
