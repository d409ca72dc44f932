"""Tests for physical plan properties that matter on large or skewed tables."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dockledger.errors import DockledgerError
from dockledger.execution import (
    join_group_aggregates,
    scratch_tables,
    get_checkpoint_dir,
    parallelize_scan,
)
from dockledger.operators.records import dedupe_keep_first
from dockledger.plans.dashboard.jobs import filtered_records
from dockledger.plans.ingest.jobs import load_report, waste_records
from dockledger.plans.published.jobs import published_efficiency_view
from dockledger.plans.quality.jobs import audit_sample, grid_reconciliation
from dockledger.plans.reports.jobs import reporting_gaps, top_sites
from dockledger.plans.surgical.jobs import period_coverage
from tests.support import assert_rows_equal


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(job) -> str:
        job(spark, sample).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_filter_is_pushed_down_to_scan(plan_of):
    assert "StringContains(site_name,Quillmarrow" in plan_of(filtered_records)


def test_feed_files_are_filtered_at_scan_and_decoded_once(plan_of):
    plan = plan_of(load_report)
    assert "StringStartsWith(file_path,inbox/)" in plan
    assert len(re.findall(r"\) MapInArrow", plan)) == 1


def test_duplicate_insensitive_job_prunes_columns(plan_of):
    assert "ReadSchema: struct<service_date:string,site_name:string>" in plan_of(
        reporting_gaps
    )


def test_logs_are_aggregated_before_shuffle_and_cleaning_without_join(plan_of):
    plan = plan_of(period_coverage)
    assert len(re.findall(r"\) Exchange", plan)) == 2
    assert (
        plan.index("partial_sum")
        < plan.index(") Exchange")
        < plan.index("trim(month_text")
    )
    assert "Join" not in plan


def test_dates_and_json_are_parsed_once_without_python_udfs(plan_of):
    plan = plan_of(grid_reconciliation)
    assert plan.count("regexp_replace(service_date") == 1
    assert "Python" not in plan
    assert plan_of(published_efficiency_view).count("from_json(") == 1


def test_dedupe_keep_first_handles_extreme_ids_without_sorting(spark, capsys):
    expected = [(-(2**63), 2**62, "a"), (2**63 - 1, -(2**62), "b"), (0, -1, None)]
    duplicates = [(-(2**63) + 1, -(2**62), "a"), (2**63 - 1, 2, "b"), (0, 0, None)]
    df = spark.createDataFrame(
        duplicates + expected, "delivery_id bigint, row_no bigint, notes string"
    )
    assert_rows_equal(dedupe_keep_first(df), expected)
    dedupe_keep_first(df).explain()
    assert "Sort" not in capsys.readouterr().out


def test_publishing_does_not_read_back_json_output(plan_of):
    assert "Scan json" not in plan_of(waste_records)


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        path = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert path.exists()
    assert not path.exists()


@pytest.mark.parametrize("job", [top_sites, audit_sample, published_efficiency_view])
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))


def test_join_group_aggregates_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1_000)
    df = spark.range(300_000, numPartitions=16).withColumn("key", skewed_key)
    joined_df = join_group_aggregates(
        df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("id"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 30_000


def test_parallelize_scan_rebalances_only_underpartitioned_input(spark, tmp_path):
    def create_constant_df(num_files: int):
        path = f"{tmp_path}/{num_files}"
        spark.range(4_000, numPartitions=num_files).select(F.lit(1)).write.parquet(path)
        return spark.read.parquet(path)

    partition_stats = (
        parallelize_scan(create_constant_df(1))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert [row["count"] for row in partition_stats] == pytest.approx(
        [1_000] * 4, rel=0.1
    )
    multi_file_df = create_constant_df(4)
    assert parallelize_scan(multi_file_df) is multi_file_df


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(DockledgerError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
