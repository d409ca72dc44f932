"""Tests that each job with a DuckDB reference query returns the same result as that query."""

import pytest

from dockledger.cli import get_batch_jobs
from dockledger.plans import duckdb_sql
from tests.support import assert_equals_sql

STATEMENTS = duckdb_sql.build_statements()
parametrize_jobs = pytest.mark.parametrize("name", sorted(STATEMENTS))

# Disable auto-broadcast joins and partition coalescing so small tables use large-table plans.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample, name):
    assert_equals_sql(get_batch_jobs()[name](spark, sample), STATEMENTS[name], sample)


@parametrize_jobs
def test_matches_sql_on_edge_case_tables_with_large_table_plans(
    spark, configure, odd, name
):
    configure(LARGE_INPUT_SETTINGS | {"spark.sql.session.timeZone": "Pacific/Apia"})
    assert_equals_sql(get_batch_jobs()[name](spark, odd), STATEMENTS[name], odd)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_equals_sql(get_batch_jobs()[name](spark, empty), STATEMENTS[name], empty)
