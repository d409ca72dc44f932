"""Input loaders shared across jobs.

Deduplication shuffles every manifest line and dominates the cost of any report. Jobs therefore
reuse the records that ``store_clean_records`` wrote to ``<tables>/clean_records``, as long as the
stored fingerprint still matches the ``manifest_rows`` files.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockledger.operators.records import clean_records, clean_rows, identified_records
from dockledger.sources.store import get_current_version
from dockledger.sources.tables import BIOWASTE_LOG, MANIFEST_ROWS, OR_CASES

log = logging.getLogger(__name__)

CLEAN_RECORDS = "clean_records"


def load_records(spark: SparkSession, tables: str) -> DataFrame:
    """Load the clean records for all landed manifest lines."""
    return _load_stored_or_clean(clean_records, spark, tables)


def load_identified_records(spark: SparkSession, tables: str) -> DataFrame:
    """Load the clean records with the ``delivery_id`` and ``row_no`` of their first occurrence."""
    return _load_stored_or_clean(identified_records, spark, tables)


def load_clean_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Load clean lines that may have duplicates, saving a shuffle for jobs unaffected by them."""
    return _load_stored_or_clean(clean_rows, spark, tables)


def load_logs(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Load the raw biohazard log and case log."""
    return BIOWASTE_LOG.read(spark, tables), OR_CASES.read(spark, tables)


def _load_stored_or_clean(
    clean_fn: Callable[[DataFrame], DataFrame], spark: SparkSession, tables: str
) -> DataFrame:
    version = get_current_version(spark, f"{tables}/{CLEAN_RECORDS}")
    if version.has(CLEAN_RECORDS):
        if version.facts["made_from"] == MANIFEST_ROWS.fingerprint(spark, tables):
            return version.table(CLEAN_RECORDS)
        log.warning(
            "%s is out of date; cleaning the manifest lines afresh", version.location
        )
    return clean_fn(MANIFEST_ROWS.read(spark, tables))
