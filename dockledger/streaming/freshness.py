"""Track data freshness per site and flag sites with overdue reports."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.execution import checkpoint, empty_dataframe
from dockledger.operators.records import clean_rows, exclude_placeholders
from dockledger.sources.store import Draft, get_current_version
from dockledger.sources.tables import DELIVERIES, MANIFEST_ROWS
from dockledger.streaming.runner import FILES_PER_BATCH, run_stream

STATUS_TABLE = "status"
STATUS_SCHEMA = (
    "site_name string, last_landed_at timestamp_ntz, last_service_day date, "
    "silent_days int, overdue boolean"
)
PENDING_TABLE = "waiting"
PENDING_SCHEMA = "delivery_id bigint, site_name string, service_day date"

OVERDUE_AFTER_DAYS = 90

_REPORT_COLUMNS = ("site_name", "last_landed_at", "last_service_day")


def refresh_site_status(
    spark: SparkSession,
    landing: str,
    tables: str,
    output: str,
    overdue_after: int = OVERDUE_AFTER_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Track each site's latest report as manifest lines arrive, and flag overdue sites.

    ``deliveries`` in ``tables`` is reloaded for every batch. Reports with no matching delivery are
    stored in the ``waiting`` table and retried on every run and trigger interval, even if no new
    lines arrive. The two stored tables are the only state. They hold maximum values, so replaying
    a batch is idempotent.
    """
    lines = MANIFEST_ROWS.stream(spark, landing, files_per_batch)
    rows = exclude_placeholders(clean_rows(lines), "site_name")
    write_lock = Lock()

    def update_status(batch: DataFrame) -> None:
        with write_lock:
            draft = Draft(batch.sparkSession, output)
            matched = _match_reports_to_deliveries(
                draft, batch, DELIVERIES.read(batch.sparkSession, tables)
            )
            reports = (
                draft.base.table_so_far(STATUS_TABLE, STATUS_SCHEMA)
                .select(*_REPORT_COLUMNS)
                .union(matched)
            )
            draft.write_table(STATUS_TABLE, compute_site_status(reports, overdue_after))
            draft.commit()

    def retry_pending_reports() -> None:
        pending = get_current_version(spark, output).table_so_far(
            PENDING_TABLE, PENDING_SCHEMA
        )
        if not pending.join(
            DELIVERIES.read(spark, tables), "delivery_id", "semi"
        ).isEmpty():
            update_status(empty_dataframe(spark, PENDING_SCHEMA))

    report_stream = rows.select("delivery_id", "site_name", "service_day")
    writer = report_stream.writeStream.foreachBatch(
        lambda batch, _: update_status(batch)
    )
    run_stream(spark, writer, output, every, meanwhile=retry_pending_reports)
    retry_pending_reports()
    return get_current_version(spark, output).table_so_far(STATUS_TABLE, STATUS_SCHEMA)


def compute_site_status(
    reports: DataFrame, overdue_after: int = OVERDUE_AFTER_DAYS
) -> DataFrame:
    """Return each site's latest report and its age relative to the latest overall, not today."""
    latest = checkpoint(
        reports.groupBy("site_name")
        .agg(F.max("last_landed_at"), F.max("last_service_day"))
        .toDF(*_REPORT_COLUMNS)
    )
    landed_date = F.col("last_landed_at").cast("date")
    (as_of_date,) = latest.agg(F.max(landed_date)).first()
    age_days = F.datediff(F.lit(as_of_date), landed_date)
    return latest.withColumns(
        {"silent_days": age_days, "overdue": age_days > overdue_after}
    )


def _match_reports_to_deliveries(
    draft: Draft, batch: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return new and pending reports that match a delivery, and store the rest as pending."""
    reports = batch.union(draft.base.table_so_far(PENDING_TABLE, PENDING_SCHEMA))
    latest = reports.groupBy("delivery_id", "site_name").agg(
        F.max("service_day").alias("service_day")
    )
    joined = checkpoint(
        latest.join(deliveries.drop("file_path"), "delivery_id", "left")
    )
    is_matched = F.col("landed_at").isNotNull()
    draft.write_table(PENDING_TABLE, joined.filter(~is_matched).select(latest.columns))
    return joined.filter(is_matched).select("site_name", "landed_at", "service_day")
