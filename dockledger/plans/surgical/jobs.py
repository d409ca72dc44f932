"""Jobs that compute and analyze the efficiency index (biohazard pounds per operating-room hour)."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.execution import checkpoint
from dockledger.functions.periods import INDEX_FACTOR
from dockledger.operators import efficiency, facilities, payloads, workbooks
from dockledger.operators.selections import filter_records_from_lines
from dockledger.plans.inputs import load_logs
from dockledger.plans.publishing import (
    open_draft,
    publish_efficiency,
    report_rejected_inputs,
)
from dockledger.sources.publications import write_documents
from dockledger.sources.tables import BIOWASTE_LOG, MANIFEST_ROWS
from dockledger.sources.workbooks import SURGICAL_FEED, read_workbooks


def surgical_efficiency(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    factor: float = INDEX_FACTOR,
) -> DataFrame:
    """Publish the monthly index of biohazard pounds per operating-room hour.

    Returns one row per period present in both logs, in chronological order. The metric is
    ``factor`` times total pounds divided by total hours. If the logs have no period in common, the
    previously published series is retained.
    """
    series_df = efficiency.build_efficiency_series(*load_logs(spark, tables), factor)
    series_df = checkpoint(efficiency.project_efficiency(series_df))
    publish_efficiency(open_draft(spark, output), series_df)
    return series_df


def surgical_workbook_efficiency(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    factor: float = INDEX_FACTOR,
    surgery: str = SURGICAL_FEED.folder,
) -> DataFrame:
    """Publish a monthly index for each surgical workbook, directly from its two sheets.

    A workbook that produces no series keeps its previous one and is listed in ``failed_workbooks``.
    """
    blocks_df = checkpoint(_load_workbook_blocks(spark, source, surgery))
    log_dfs = [
        workbooks.extract_surgical_log(blocks_df, sheet)
        for sheet in workbooks.LOG_SHEETS
    ]
    series_df = efficiency.build_efficiency_series_by(
        *log_dfs, owner="file_path", factor=factor
    )
    series_df = checkpoint(efficiency.project_efficiency(series_df, "file_path"))

    draft = open_draft(spark, output)
    documents_df = payloads.build_series_documents(series_df, "file_path")
    write_documents(draft, documents_df, "file_path", keep_others=True)
    report_rejected_inputs(
        draft,
        "failed_workbooks",
        workbooks.find_surgical_failures(blocks_df, series_df),
    )
    draft.commit()
    return series_df


def surgical_workbook_check(
    spark: SparkSession, source: str, surgery: str = SURGICAL_FEED.folder
) -> DataFrame:
    """Validate that each surgical workbook has both sheets and their required columns.

    Returns two rows per workbook, each ``ok``, ``unreadable``, ``no_sheet`` or ``missing_column``.
    """
    return workbooks.validate_surgical_sheets(
        _load_workbook_blocks(spark, source, surgery)
    )


def period_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the monthly totals of both logs, including periods excluded from the index.

    A ``waste_only`` or ``cases_only`` period usually indicates a misspelled month or a late log.
    """
    return efficiency.with_coverage_status(
        efficiency.sum_by_period(*load_logs(spark, tables))
    )


def facility_efficiency(
    spark: SparkSession, tables: str, factor: float = INDEX_FACTOR
) -> DataFrame:
    """Compute the monthly index for every facility in one run.

    Returns one row per facility and period present in both logs, numbered chronologically.
    """
    series_df = efficiency.build_efficiency_series_by(
        *load_logs(spark, tables), "facility", factor
    )
    return series_df.select(
        "facility", "year", "month", "position", "bio_weight", "surg_hours", "metric"
    )


def efficiency_repaired_periods(
    spark: SparkSession, tables: str, factor: float = INDEX_FACTOR
) -> DataFrame:
    """Recompute the index with normalized month names to include otherwise unmatched rows.

    ``OCTOBER``, ``Oct`` and ``10`` all map to October. Returns one row per calendar month present
    in both logs, with the number of rows that needed normalizing.
    """
    return efficiency.build_repaired_series(
        efficiency.sum_by_period(*load_logs(spark, tables)), factor
    )


def efficiency_month_over_month(
    spark: SparkSession, tables: str, factor: float = INDEX_FACTOR
) -> DataFrame:
    """Decompose the month-over-month change in the index into waste and hours effects.

    The waste effect is the change with hours held constant, and the hours effect is the remainder.
    Both are null if the previous calendar month has no index.
    """
    monthly_df = efficiency.operating_months(*load_logs(spark, tables))
    return facilities.decompose_monthly_changes(monthly_df, factor)


def efficiency_spikes(
    spark: SparkSession, tables: str, threshold: float = facilities.SPIKE_THRESHOLD
) -> DataFrame:
    """Flag the months in which a facility's index spikes, for a compliance review.

    A spike exceeds ``threshold`` times the median of the preceding twelve months, at least six of
    which must have an index.
    """
    return facilities.detect_spikes(_load_facility_months(spark, tables), threshold)


def facility_annual_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank facilities by annual index and compare them with the network-wide index.

    The annual index is a ratio of sums, so busy months carry more weight. The lowest ranks first.
    """
    return facilities.rank_facilities_by_year(_load_facility_months(spark, tables))


def waste_hours_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Regress biohazard waste on hours to estimate each facility's fixed and per-hour amounts.

    Returns one row per facility. The fit is null with fewer than three months or constant hours.
    """
    return facilities.fit_hours_regression(_load_facility_months(spark, tables))


def bag_utilization(spark: SparkSession, tables: str) -> DataFrame:
    """Compute biohazard load utilization per facility and month.

    A load is light if it weighs less than half of the facility's median load. Many light loads
    indicate that bags are shipped underfilled.
    """
    return facilities.compute_load_utilization(BIOWASTE_LOG.read(spark, tables))


def biohazard_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each facility's biohazard log with the weights on its dock manifests.

    Returns one row per facility and month in either source. Sites without a log are excluded.
    """
    shipped_df = filter_records_from_lines(
        MANIFEST_ROWS.read(spark, tables), material=facilities.BIOHAZARD
    )
    return facilities.reconcile_biohazard(shipped_df, BIOWASTE_LOG.read(spark, tables))


def _load_workbook_blocks(
    spark: SparkSession, source: str, surgery_folder: str
) -> DataFrame:
    files_df = read_workbooks(spark, source, [SURGICAL_FEED.in_folder(surgery_folder)])
    return workbooks.decode_surgical_blocks(files_df)


def _load_facility_months(spark: SparkSession, tables: str) -> DataFrame:
    return efficiency.operating_months(*load_logs(spark, tables), by=["facility"])
