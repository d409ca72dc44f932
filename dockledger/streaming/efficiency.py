"""Incrementally update the efficiency index from two independently arriving surgical logs."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.functions.periods import INDEX_FACTOR
from dockledger.operators.efficiency import (
    PERIOD_COLUMNS,
    get_matched_periods,
    merge_raw_period_sums,
    period_order,
    sum_by_raw_period,
)
from dockledger.sources.documents import POINT_KEYS
from dockledger.sources.publications import write_efficiency
from dockledger.sources.store import Draft, get_current_version
from dockledger.sources.tables import BIOWASTE_LOG, OR_CASES
from dockledger.streaming.runner import FILES_PER_BATCH, run_stream

PERIODS_TABLE = "periods"


def refresh_efficiency(
    spark: SparkSession,
    biowaste_landing: str,
    cases_landing: str,
    output: str,
    factor: float = INDEX_FACTOR,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Republish the monthly index after each micro-batch of either surgical log.

    Both streams feed one aggregation, whose state holds a row of sums per raw period value. A
    period is published only once it appears in both logs. Each batch publishes the full series, so
    replays are idempotent.
    """
    sums = sum_by_raw_period(
        BIOWASTE_LOG.stream(spark, biowaste_landing, files_per_batch),
        OR_CASES.stream(spark, cases_landing, files_per_batch),
    )

    def build_series(all_sums: DataFrame) -> DataFrame:
        return get_matched_periods(merge_raw_period_sums(all_sums), factor).select(
            *PERIOD_COLUMNS, *POINT_KEYS
        )

    def publish(all_sums: DataFrame, batch_id: int) -> None:
        draft = Draft(all_sums.sparkSession, output)
        write_efficiency(
            draft,
            draft.write_table(PERIODS_TABLE, build_series(all_sums)),
            period_order(),
        )
        draft.commit(batch_id=batch_id)

    run_stream(
        spark,
        sums.writeStream.outputMode("complete").foreachBatch(publish),
        output,
        every,
    )
    return get_current_version(spark, output).table_so_far(
        PERIODS_TABLE, build_series(sums).schema
    )
