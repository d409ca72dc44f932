"""Tests that task sizes stay bounded as the manifest table grows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockledger import execution
from dockledger.plans.inputs import load_identified_records, load_records
from dockledger.sources.tables import MANIFEST_ROWS

SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_task_size_stays_bounded_for_large_table(
    spark, configure, monkeypatch, tmp_path
):
    configure(SETTINGS)
    column_exprs = ["'2024-10-05'", "md5(string(id))", "'Sharps'", "'7'"]
    lines_df = (
        spark.range(24_000, numPartitions=24)
        .selectExpr(*column_exprs)
        .toDF(*MANIFEST_ROWS.required)
    )
    lines_df.write.parquet(MANIFEST_ROWS.path(tmp_path))
    monkeypatch.setattr(execution, "TEXT_BYTES_PER_TASK", 80_000)
    for df in MANIFEST_ROWS.read(spark, str(tmp_path)), load_records(
        spark, str(tmp_path)
    ):
        rows_per_task = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(rows_per_task) == 24_000 and max(rows_per_task) <= 3_000


def test_small_table_leaves_session_config_unchanged(spark, configure, odd):
    configure(SETTINGS)
    MANIFEST_ROWS.read(spark, odd)
    assert {key: spark.conf.get(key) for key in SETTINGS} == SETTINGS


def count_rows_per_partition(df) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.fixture
def one_row_group(spark, tmp_path) -> str:
    """Write 12,000 synthetic lines in one row group. The last 3,000 duplicate the first 3,000."""
    spark.range(12_000, numPartitions=1).selectExpr(
        "id div 100 AS delivery_id",
        "id % 100 AS row_no",
        "'2024-10-05' AS service_date",
        "md5(string(id % 9000)) AS site_name",
        "if(id % 2 = 0, 'Sharps', NULL) AS material_class",
        "'7' AS weight_lbs",
    ).write.parquet(MANIFEST_ROWS.path(tmp_path))
    return str(tmp_path)


@pytest.fixture
def limit_tasks(configure, monkeypatch):
    """Return a helper that lowers the per-task byte and row limits to simulate a large table."""

    def set_task_limits(max_rows: int) -> None:
        configure(SETTINGS)
        monkeypatch.setattr(execution, "TEXT_BYTES_PER_TASK", 200_000)
        monkeypatch.setattr(execution, "TEXT_ROWS_PER_TASK", max_rows)

    return set_task_limits


def test_large_row_group_is_split_across_tasks_without_shuffle(
    spark, one_row_group, limit_tasks, capsys
):
    limit_tasks(1_800)
    lines_df = MANIFEST_ROWS.read(spark, one_row_group)
    rows_per_task = count_rows_per_partition(lines_df)
    assert sum(rows_per_task) == 12_000 and max(rows_per_task) <= 1_800
    lines_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_shuffle_partitions_scale_with_row_count(spark, one_row_group, limit_tasks):
    limit_tasks(1_800)
    rows_per_task = count_rows_per_partition(load_records(spark, one_row_group))
    assert sum(rows_per_task) == 9_000 and max(rows_per_task) <= 1_800


@pytest.mark.parametrize(
    "load", [MANIFEST_ROWS.read, load_records, load_identified_records]
)
def test_splitting_row_group_preserves_schema_and_rows(
    spark, one_row_group, limit_tasks, load
):
    unsplit_df = load(spark, one_row_group)
    expected = Counter(unsplit_df.collect())
    limit_tasks(1_800)
    split_df = load(spark, one_row_group)
    assert (
        split_df.schema == unsplit_df.schema and Counter(split_df.collect()) == expected
    )


def test_split_row_group_keeps_predicate_pushdown_and_column_pruning(
    spark, one_row_group, limit_tasks, capsys
):
    limit_tasks(6_000)
    lines_df = MANIFEST_ROWS.read(spark, one_row_group)
    filtered_df = lines_df.filter("delivery_id = 77").select("row_no")
    assert sorted(row.row_no for row in filtered_df.collect()) == list(range(100))
    filtered_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("EqualTo(delivery_id,77)") == 2 and "site_name" not in plan
