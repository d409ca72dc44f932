"""The publish step of the waste and surgical jobs, which replaces the dashboard's data."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from dockledger.errors import InputError
from dockledger.execution import new_temp_path, written
from dockledger.operators.selections import distinct_labels
from dockledger.sources import publications
from dockledger.sources.store import Draft

log = logging.getLogger(__name__)


def open_draft(spark: SparkSession, output: str | None) -> Draft:
    """Open a draft of the next version of ``output``, defaulting to a new temporary location."""
    return Draft(spark, output or new_temp_path(spark, "output"))


def store_table(df: DataFrame, output: str | None, table_name: str) -> DataFrame:
    """Overwrite a single table and return the stored result."""
    draft = open_draft(df.sparkSession, output)
    stored_table = draft.write_table(table_name, df)
    draft.commit()
    return stored_table


def publish_records(draft: Draft, records: DataFrame) -> DataFrame:
    """Publish records and their label lists in one commit and return the published records."""
    published_records = written(records)
    publications.write_records(draft, published_records)
    publications.write_labels(draft, distinct_labels(published_records))
    record_count = published_records.count()
    draft.commit(record_count=record_count)
    log.info("Published %d records", record_count)
    return published_records


def publish_efficiency(draft: Draft, series: DataFrame) -> None:
    """Publish a series ordered by ``position``. If it is empty, keep the previous series."""
    period_count = series.count()
    if period_count == 0:
        log.warning("No period is in both surgical logs; keeping the earlier series")
        return
    publications.write_efficiency(draft, series, ["position"])
    draft.commit(period_count=period_count)
    log.info("Published %d periods", period_count)


def run_independently(jobs: Mapping[str, Callable[[], object]], strict: bool) -> None:
    """Run publishing jobs. A failed job keeps its previous output and does not block the others.

    With ``strict``, any failure raises ``InputError`` after all jobs have been attempted.
    """
    failed_jobs = []
    for name, job in jobs.items():
        try:
            job()
        except Exception:
            log.exception("%s failed; its earlier output stays in place", name)
            failed_jobs.append(name)
    if failed_jobs and strict:
        raise InputError(f"the refresh failed in {', '.join(failed_jobs)}")


def report_rejected_inputs(
    draft: Draft, table_name: str, rejected_inputs: DataFrame
) -> None:
    """Write rejected inputs to a table and log a warning if there are any."""
    if count := draft.write_table(table_name, rejected_inputs).count():
        log.warning(
            "%d %s, listed in %s",
            count,
            table_name.replace("_", " "),
            draft.path(table_name),
        )
