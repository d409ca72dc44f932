"""Tests that jobs return the same results from stored clean records and ignore stale ones."""

import pytest

from dockledger.cli import get_batch_jobs
from dockledger.plans import duckdb_sql
from dockledger.plans.ingest.jobs import store_clean_records
from dockledger.plans.inputs import CLEAN_RECORDS, load_records
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_equals_sql, build_manifest_lines, write_tables


@pytest.fixture(scope="module")
def prepared(spark, tmp_path_factory):
    tables_dir = write_edge_case_tables(tmp_path_factory.mktemp("prepared"), seed=8)
    store_clean_records(spark, tables_dir, f"{tables_dir}/{CLEAN_RECORDS}")
    return tables_dir


def test_stored_records_are_used(spark, prepared):
    assert all(
        CLEAN_RECORDS in path for path in load_records(spark, prepared).inputFiles()
    )


@pytest.mark.parametrize(
    "name",
    [
        "filter_cube",
        "dimension_values",
        "zeroed_weights",
        "manifest_conflicts",
        "weight_outliers",
    ],
)
def test_results_from_stored_records_match_sql(spark, prepared, name):
    assert_equals_sql(
        get_batch_jobs()[name](spark, prepared),
        duckdb_sql.build_statements()[name],
        prepared,
    )


def test_stale_records_are_ignored_after_source_changes(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, manifest_rows=build_manifest_lines([("2024-1-1", "North")])
    )
    store_clean_records(spark, tables_dir, f"{tables_dir}/{CLEAN_RECORDS}")
    write_tables(tmp_path, manifest_rows=build_manifest_lines([("2024-1-1", "South")]))
    assert load_records(spark, tables_dir).first().site_name == "South"
