"""Tests for quarantining dropped lines: correctness and shuffle volume."""

from datetime import datetime

from pyspark.sql import functions as F

from dockledger.operators.quality import find_dropped_lines
from tests.support import assert_rows_equal, measured


def test_rows_are_shuffled_at_most_twice_regardless_of_row_numbers(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    valid_rows = [(1, n, "2024-10-05", str(n)) for n in range(-1_000, 1_000) if n != 63]
    duplicate = (1, 63, "2024-10-05", "-1")
    bad_date = (2, 63, "soon", "x")
    schema = "delivery_id bigint, row_no bigint, service_date string, notes string"
    lines_df = spark.createDataFrame(
        [*valid_rows, valid_rows[0], duplicate, duplicate, bad_date], schema
    )
    with measured(spark) as metrics:
        assert_rows_equal(
            find_dropped_lines(lines_df),
            [(*duplicate, "duplicate"), (*bad_date, "bad_date")],
        )
    assert metrics["shuffled_rows"] < 2.2 * len(valid_rows)


def test_line_text_is_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    notes = F.concat(*(F.sha2(F.concat(F.lit(f"{n} "), "id"), 512) for n in range(4)))
    lines_df = spark.range(2_000).select(
        F.lit(1).cast("bigint").alias("delivery_id"),
        F.col("id").alias("row_no"),
        F.lit("2024-10-05").alias("service_date"),
        notes.alias("notes"),
    )
    text_bytes = lines_df.agg(F.sum(F.octet_length("notes"))).first()[0]
    with measured(spark) as metrics:
        assert_rows_equal(find_dropped_lines(lines_df), [])
    assert metrics["shuffled_bytes"] < 1.5 * text_bytes


def test_handles_nulls_empty_strings_and_duplicate_ids(spark):
    service_date = "2024-10-05"
    valid_rows = [
        (1, 2, service_date, "a", None),
        (1, 3, service_date, None, "a"),
        (1, 4, service_date, "a", ""),
        (1, 5, service_date, "", "a"),
        (1, 6, service_date, "a ", None),
        (1, 6, service_date, "a", None),
    ]
    dropped_rows = [
        (2, 2, service_date, "a", None, "duplicate"),
        (None, 2, service_date, "b", None, "duplicate"),
        (2, None, service_date, "c", None, "duplicate"),
        (2, 3, None, None, None, "blank"),
        (2, 4, None, None, None, "blank"),
        (2, 5, None, "", None, "missing_date"),
        (2, 5, "soon", "", None, "bad_date"),
        (2, 6, "soon", "", None, "duplicate"),
    ]
    schema = "delivery_id bigint, row_no bigint, service_date string, hauler string, notes string"
    lines_df = spark.createDataFrame(
        (valid_rows + [row[:-1] for row in dropped_rows]) * 2, schema
    )
    assert_rows_equal(find_dropped_lines(lines_df), dropped_rows)
    assert_rows_equal(find_dropped_lines(spark.createDataFrame([], schema)), [])


def test_near_identical_values_are_not_duplicates(spark):
    # The malformed text is synthetic: two Latin-1 characters that are invalid UTF-8.
    noon = datetime(2024, 10, 5, 12)
    values = [
        (b"caf\xe9", noon),
        (b"caf\xe8", noon),
        (b"caf\xe9", noon.replace(microsecond=1)),
    ]
    rows = [
        (1, n, "2024-10-05", *fields) for n, fields in enumerate([*values, values[0]])
    ]
    schema = "delivery_id bigint, row_no bigint, service_date string, notes binary, seen timestamp"
    lines_df = spark.createDataFrame(rows, schema).withColumn(
        "notes", F.col("notes").cast("string")
    )
    assert_rows_equal(
        find_dropped_lines(lines_df).select("row_no", "reason"), [(3, "duplicate")]
    )
