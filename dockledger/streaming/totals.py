"""Maintain running totals of clean records from incoming manifest lines or workbooks.

Each batch writes partial aggregates of its new records, which are merged on read. The batch ID is
committed with the aggregates, so a batch replayed after a restart is not double-counted.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.execution import checkpoint
from dockledger.functions.dates import month_key
from dockledger.operators import records, sheets
from dockledger.operators.records import MONTH_SITE_CLASS
from dockledger.operators.workbooks import LOADED, decode_manifest_blocks
from dockledger.sources.store import Draft, get_current_version
from dockledger.sources.tables import MANIFEST_ROWS
from dockledger.sources.workbooks import (
    WASTE_FEED,
    data_rows,
    note_arrivals,
    stream_workbooks,
)
from dockledger.streaming.runner import (
    FILES_PER_BATCH,
    deduplicate_by_row_key,
    run_stream,
    with_short_keys,
)

log = logging.getLogger(__name__)

TOTALS, SKIPPED_FILES = "totals", "skipped_files"
MONTH_CLASS = ("month_year", "material_class")


def refresh_totals(
    spark: SparkSession,
    landing: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Aggregate new manifest lines into the stored totals by month, site and class."""
    lines = MANIFEST_ROWS.stream(spark, landing, files_per_batch)
    rows = with_short_keys(records.clean_rows(records.with_row_key(lines)), output)
    # Shuffle the month as a date, which takes half the space of its string form.
    month = F.trunc("service_day", "month").alias("month_year")
    new_records = deduplicate_by_row_key(
        rows.select("row_key", "material_class", "site_name", month, "weight")
    )

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        sums = records.aggregate_records(batch, MONTH_SITE_CLASS)
        _add_totals(
            draft, sums.withColumn("month_year", month_key(F.col("month_year")))
        )

    run_stream(
        spark,
        new_records.writeStream.foreachBatch(
            _make_exactly_once_handler(write_batch, output)
        ),
        output,
        every,
    )
    return read_totals(spark, output, MONTH_SITE_CLASS)


def refresh_workbook_totals(
    spark: SparkSession,
    source: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    inbox: str = WASTE_FEED.folder,
) -> DataFrame:
    """Aggregate new workbooks in the inbox into the stored totals by month and class.

    Files that cannot be loaded are recorded in the ``skipped_files`` table.
    """
    source_args = (
        spark,
        source,
        WASTE_FEED.in_folder(inbox),
        f"{output}/arrivals",
        files_per_batch,
    )
    note_arrivals(*source_args)
    blocks = decode_manifest_blocks(stream_workbooks(*source_args))
    group_cols = [*MONTH_CLASS, "skipped_file", "message"]
    new_rows = deduplicate_by_row_key(
        _decode_records_and_skipped_files(blocks).select(
            "row_key", *group_cols, "weight"
        )
    )

    def write_batch(draft: Draft, batch: DataFrame) -> None:
        sums = checkpoint(records.aggregate_records(batch, group_cols))
        is_skipped = F.col("skipped_file").isNotNull()
        _add_totals(draft, sums.filter(~is_skipped).drop("skipped_file", "message"))
        skipped = sums.filter(is_skipped).select(
            F.col("skipped_file").alias("file_path"), "message"
        )
        if skipped_count := skipped.count():
            draft.extend_table(SKIPPED_FILES, skipped)
            log.warning(
                "Skipped %d workbooks; see %s in %s",
                skipped_count,
                SKIPPED_FILES,
                output,
            )

    writer = new_rows.writeStream.foreachBatch(
        _make_exactly_once_handler(write_batch, output)
    )
    run_stream(
        spark, writer, output, every, meanwhile=partial(note_arrivals, *source_args)
    )
    return read_totals(spark, output, MONTH_CLASS)


def read_totals(spark: SparkSession, output: str, by: Sequence[str]) -> DataFrame:
    """Return totals as of the last committed batch, grouped by some or all stored dimensions."""
    schema = (
        "".join(f"{column} string, " for column in by)
        + "record_count bigint, weight double"
    )
    return records.merge_totals(
        get_current_version(spark, output).table_so_far(TOTALS, schema), by
    )


def _decode_records_and_skipped_files(blocks: DataFrame) -> DataFrame:
    """Return clean rows plus one row with a null date per skipped file, in one decoding pass."""
    is_loaded = F.col("status") == LOADED
    flagged_blocks = blocks.withColumns(
        {
            "rows": F.when(is_loaded, F.col("rows")).otherwise(F.array(F.lit(None))),
            "skipped_file": F.when(~is_loaded, F.col("file_path")),
        }
    )
    mapped_rows = sheets.map_cells_to_columns(
        data_rows(flagged_blocks), "skipped_file", "message"
    )
    rows = records.with_clean_columns(
        records.with_row_key(sheets.as_manifest_lines(mapped_rows))
    )
    return rows.filter(
        F.col("service_day").isNotNull() | F.col("skipped_file").isNotNull()
    )


def _make_exactly_once_handler(
    write_batch: Callable[[Draft, DataFrame], None], output: str
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that writes and commits each batch exactly once."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        draft = Draft(batch.sparkSession, output)
        if batch_id > draft.base.facts.get("batch_id", -1):
            write_batch(draft, batch)
            draft.commit(batch_id=batch_id)
        else:
            # A replayed batch must still be executed so that the state store is updated.
            batch.write.format("noop").mode("append").save()

    return handle_batch


def _add_totals(draft: Draft, totals: DataFrame) -> None:
    group_cols = totals.drop("record_count", "weight").columns
    draft.extend_table(
        TOTALS, totals, compact=lambda df: records.merge_totals(df, group_cols)
    )
