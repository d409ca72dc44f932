"""Ingestion jobs for landed manifest lines, text sheets and workbooks.

For the workbook jobs, ``source`` is a folder containing the ``workbooks`` table, folders of raw
files, or both. ``inbox`` and ``surgery`` name the manifest and surgical log folders.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.errors import InputError
from dockledger.execution import checkpoint, written
from dockledger.functions.text import MISSING_LABEL
from dockledger.operators import headers, landing, sheets, workbooks
from dockledger.operators.records import (
    clean_records,
    identified_records,
    project_records,
)
from dockledger.plans.ingest import feeds
from dockledger.plans.inputs import CLEAN_RECORDS
from dockledger.plans.publishing import (
    open_draft,
    publish_records,
    report_rejected_inputs,
    store_table,
)
from dockledger.sources.store import Draft
from dockledger.sources.tables import MANIFEST_ROWS, SHEET_HEADERS, SHEET_ROWS
from dockledger.sources.workbooks import (
    SURGICAL_FEED,
    WASTE_FEED,
    data_rows,
    decode_sheets,
    read_workbooks,
    scan_workbooks,
    get_sheet_outcomes,
)

log = logging.getLogger(__name__)

INBOX = WASTE_FEED.folder
SURGERY = SURGICAL_FEED.folder


def waste_records(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    missing_label: str = MISSING_LABEL,
) -> DataFrame:
    """Publish clean records from all landed manifest lines, the basis of every waste report.

    Returns the published records, one per distinct raw line with a valid date. Records have no ID,
    so the output can contain identical rows.
    """
    records = clean_records(MANIFEST_ROWS.read(spark, tables), missing_label)
    return publish_records(open_draft(spark, output), project_records(records))


def store_clean_records(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Materialize the clean records with all columns so reports can skip the cleaning step.

    Other jobs reuse them if ``output`` is ``<tables>/clean_records``.
    """
    draft = open_draft(spark, output)
    # Fingerprint before reading, so files that land during the run mark the records as stale.
    source_fingerprint = MANIFEST_ROWS.fingerprint(spark, tables)
    stored_records = draft.write_table(
        CLEAN_RECORDS, identified_records(MANIFEST_ROWS.read(spark, tables))
    )
    draft.commit(made_from=source_fingerprint)
    return stored_records


def waste_sheet_ingest(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish clean records from text sheets with varying headers and column order.

    Sheets with ambiguous headers are skipped and listed in the ``rejected_sheets`` table.
    """
    draft = open_draft(spark, output)
    layouts = checkpoint(headers.with_layout(SHEET_HEADERS.read(spark, tables)))
    column_names = F.col("layout.normalized_names").alias("column_names")
    rejected_sheets = layouts.filter("layout.rejected").select(
        "sheet_id", "file_path", column_names
    )
    report_rejected_inputs(draft, "rejected_sheets", rejected_sheets)

    column_counts = headers.count_sheets_per_column(
        sheets.filter_accepted_sheets(layouts)
    )
    headers.require_resolved_columns(
        draft.write_table("columns_found", column_counts), SHEET_HEADERS.name
    )
    rows = sheets.combine_sheets(layouts, SHEET_ROWS.read(spark, tables))
    return publish_records(draft, sheets.build_sheet_records(rows))


def waste_workbook_ingest(
    spark: SparkSession, source: str, output: str | None = None, inbox: str = INBOX
) -> DataFrame:
    """Publish clean records from the workbooks in the inbox, skipping unreadable files.

    The ``load_report`` table records the load status of each file.
    """
    draft = open_draft(spark, output)
    blocks = checkpoint(
        workbooks.decode_manifest_blocks(_read_inbox_files(spark, source, inbox))
    )
    loaded_blocks = workbooks.drop_failed_sources(blocks)
    column_counts = headers.count_sheets_per_column(get_sheet_outcomes(loaded_blocks))
    _require_usable_sources(
        draft, workbooks.summarize_load_outcomes(blocks), column_counts, "workbook"
    )
    return publish_records(
        draft,
        sheets.build_sheet_records(
            sheets.map_cells_to_columns(data_rows(loaded_blocks))
        ),
    )


def combined_feed_ingest(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    sheet_source: str | None = None,
    workbook_source: str | None = None,
    inboxes: Sequence[str] = (INBOX,),
) -> DataFrame:
    """Publish a single set of clean records from dock lines, hauler sheets and workbooks.

    Raw rows are deduplicated, and the ``feeds`` column lists every feed that contains the row.
    ``sheet_source`` and ``workbook_source`` default to ``tables``. Missing or invalid sources are
    skipped; the ``load_report`` table records the status of each source.
    """

    def load_inbox_workbooks(
        session: SparkSession, source: str
    ) -> feeds.FeedLoadResult:
        inbox_feeds = [WASTE_FEED.in_folder(inbox) for inbox in inboxes]
        return feeds.load_workbook_feed(read_workbooks(session, source, inbox_feeds))

    draft = open_draft(spark, output)
    records, report, column_counts = feeds.combine_feeds(
        {
            "manifest": feeds.try_load_feed(spark, tables, feeds.landed_feed),
            "sheet": feeds.try_load_feed(
                spark, sheet_source or tables, feeds.sheet_feed
            ),
            "workbook": feeds.try_load_feed(
                spark, workbook_source or tables, load_inbox_workbooks
            ),
        }
    )
    _require_usable_sources(draft, report, column_counts, "source")
    return publish_records(draft, records)


def workbook_landing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str = INBOX,
    surgery: str = SURGERY,
) -> DataFrame:
    """Land workbooks as raw tables so any report can use ``output`` as its ``tables`` input.

    ``manifest_rows``, ``deliveries``, ``biowaste_log`` and ``or_cases`` are replaced in one commit.
    Each manifest file is one delivery and each surgical file is one facility. Invalid files are
    skipped entirely and listed in the ``load_report`` table. Returns all lines as stored.
    """
    input_feeds = WASTE_FEED.in_folder(inbox), SURGICAL_FEED.in_folder(surgery)
    files = read_workbooks(spark, source, input_feeds)
    manifest_blocks = checkpoint(
        workbooks.decode_manifest_blocks(files.filter(input_feeds[0].owns_file()))
    )
    surgical_blocks = checkpoint(
        workbooks.decode_surgical_blocks(files.filter(input_feeds[1].owns_file()))
    )

    draft = open_draft(spark, output)
    raw_tables = landing.build_raw_tables(
        written(landing.assign_file_numbers(files)), manifest_blocks, surgical_blocks
    )
    stored_tables = {
        name: draft.write_table(name, df) for name, df in raw_tables.items()
    }
    _report_outcomes(
        draft, landing.build_landing_report(manifest_blocks, surgical_blocks)
    )
    draft.commit()
    return landing.union_landed_lines(stored_tables)


def header_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Report which columns of each text sheet resolve to date, site, class and weight.

    One row per sheet and column, with the resolved name, the match type (exact or substring) and
    whether the whole sheet is rejected as ambiguous.
    """
    return headers.explode_resolved_columns(
        headers.with_layout(SHEET_HEADERS.read(spark, tables))
    )


def sheet_union(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Union all text sheets into one stored table with raw values, extra columns and lineage.

    One row per non-blank row of an accepted sheet. Nothing is cleaned or deduplicated, so the table
    shows exactly what each hauler sent.
    """
    layouts = headers.with_layout(SHEET_HEADERS.read(spark, tables))
    return store_table(
        sheets.build_sheet_table(layouts, SHEET_ROWS.read(spark, tables)),
        output,
        "rows",
    )


def workbook_inventory(
    spark: SparkSession, source: str, inbox: str = INBOX, surgery: str = SURGERY
) -> DataFrame:
    """List every input file with its feed role, so ignored files are visible.

    The role is ``waste``, ``surgical`` or ``ignored`` and is derived from the path only, so files
    in a subfolder or with an uppercase extension are ignored.
    """
    input_feeds = WASTE_FEED.in_folder(inbox), SURGICAL_FEED.in_folder(surgery)
    return workbooks.build_inventory(
        scan_workbooks(spark, source, [feed.folder for feed in input_feeds]),
        input_feeds,
    )


def workbook_cells(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    folders: Sequence[str] = (INBOX, SURGERY),
) -> DataFrame:
    """Store every cell of every workbook as text.

    Files and sheets that fail to decode are listed in the ``unreadable_parts`` table.
    """
    draft = open_draft(spark, output)
    blocks = checkpoint(decode_sheets(scan_workbooks(spark, source, folders)))
    cells = draft.write_table("cells", workbooks.explode_cells(blocks))
    report_rejected_inputs(
        draft, "unreadable_parts", workbooks.find_decode_failures(blocks)
    )
    draft.commit()
    return cells


def load_report(spark: SparkSession, source: str, inbox: str = INBOX) -> DataFrame:
    """Report the loaded row count or the skip reason for each manifest workbook.

    The status is ``loaded``, ``unreadable``, ``no_sheet`` or, for ambiguous headers, ``rejected``.
    """
    return workbooks.summarize_load_outcomes(
        workbooks.decode_manifest_blocks(_read_inbox_files(spark, source, inbox))
    )


def _read_inbox_files(spark: SparkSession, source: str, inbox: str) -> DataFrame:
    return read_workbooks(spark, source, [WASTE_FEED.in_folder(inbox)])


def _report_outcomes(draft: Draft, report: DataFrame) -> dict[str, int]:
    status_counts = dict(
        draft.write_table("load_report", report).groupBy("status").count().collect()
    )
    log.info("Sources by outcome: %s; see %s", status_counts, draft.path("load_report"))
    return status_counts


def _require_usable_sources(
    draft: Draft, report: DataFrame, column_counts: DataFrame, source_type: str
) -> None:
    if workbooks.LOADED not in _report_outcomes(draft, report):
        raise InputError(
            f"no {source_type} could be loaded; see {draft.path('load_report')}"
        )
    columns_found = draft.write_table("columns_found", column_counts)
    headers.require_resolved_columns(
        columns_found, f"all {source_type}s, listed in {draft.path('')}"
    )
