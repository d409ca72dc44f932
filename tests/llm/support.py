"""Synthetic text and small tables for testing the corpus operators."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_rows_equal

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row hash size start end score spans edits n_words words position count a.b".split()


def generate_random_words(num_words: int, seed: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=7))
        for _ in range(num_words)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_cols: bool = True
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` rows, with optional conflicting columns."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_cols = (
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
        if add_conflicting_cols
        else {}
    )
    return spark.createDataFrame(table).withColumns(extra_cols)


def collect_texts_by_id(df: DataFrame) -> dict:
    return dict(df.select("doc_id", "text").collect())


def read_table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def assert_equals_sql(result: DataFrame, query: str, tables_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(query)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


def edit_distance(left, right) -> int:
    distances = [
        [max(i, j) for j in range(len(right) + 1)] for i in range(len(left) + 1)
    ]
    for i, left_item in enumerate(left):
        for j, right_item in enumerate(right):
            substitution_cost = distances[i][j] + (left_item != right_item)
            distances[i + 1][j + 1] = min(
                substitution_cost, distances[i][j + 1] + 1, distances[i + 1][j] + 1
            )
    return distances[-1][-1]
