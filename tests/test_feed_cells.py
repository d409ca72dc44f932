"""Tests for the schema used to store and compare feeds."""

from dockledger.operators import landing
from dockledger.plans.ingest import feeds
from dockledger.sources.tables import MANIFEST_ROWS
from tests.support import assert_rows_equal, build_manifest_lines, write_tables


def test_only_nonstandard_cells_are_stored_as_name_value_pairs(spark, tmp_path):
    cells = ("2024-10-05", "North", "Sharps", "7", "M1", None, "Tub", " wet ")
    tables = write_tables(tmp_path, manifest_rows=build_manifest_lines([cells]))
    assert_rows_equal(feeds.landed_feed(spark, tables).rows, [(*cells, None)])

    lines_df = MANIFEST_ROWS.read(spark, tables).withColumnRenamed("notes", "dock")
    assert landing.as_standard_cells(lines_df).collect() == [
        (*cells[:-1], None, [("dock", " wet ")])
    ]
