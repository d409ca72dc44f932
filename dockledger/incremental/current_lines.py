"""Incrementally maintained snapshot of the manifest folder.

Two tables are committed together: ``files`` tracks each file's current delivery, and ``lines``
holds the raw lines. Each batch appends lines only for the latest deliveries and periodically
compacts the newest parts. Lines no longer referenced by ``files`` are filtered out on read and
dropped when their part is next compacted.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.execution import written
from dockledger.operators.ranking import get_top_n_per_group
from dockledger.sources.store import Draft, get_current_version

log = logging.getLogger(__name__)

FILES, LINES = "files", "lines"


def apply_deliveries(lines: DataFrame, deliveries: DataFrame, location: str) -> None:
    """Replace or delete the lines of each file that has a newer version in ``deliveries``.

    ``lines`` must contain all lines for these deliveries; any other lines are ignored. Batches
    can arrive out of order or be replayed.
    """
    draft = Draft(lines.sparkSession, location)
    base_version = draft.base

    file_versions = deliveries.withColumn("is_new", F.lit(True))
    if base_version.has(FILES):
        file_versions = file_versions.unionByName(
            base_version.table(FILES).withColumn("is_new", F.lit(False))
        )
    newest_first = [F.desc("landed_at"), F.desc("delivery_id"), "is_new"]
    latest_files = written(
        get_top_n_per_group(file_versions, 1, newest_first, by=["file_path"])
    )
    changed_file_count = latest_files.filter("is_new").count()
    if base_version.has(FILES) and changed_file_count == 0:
        return

    new_lines = _filter_delivered_lines(lines, latest_files.filter("is_new"))
    draft.extend_table(
        LINES, new_lines, compact=lambda df: _filter_delivered_lines(df, latest_files)
    )
    draft.write_table(FILES, latest_files.select(deliveries.columns))
    draft.commit(changed_files=changed_file_count)
    log.info("Updated %d files in %s", changed_file_count, location)


def read_current_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines of each file's current version, excluding removed files."""
    version = get_current_version(spark, location)
    return _filter_delivered_lines(version.table(LINES), version.table(FILES))


def _filter_delivered_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    return lines.join(files.filter(~F.col("removed")), "delivery_id", "left_semi")
