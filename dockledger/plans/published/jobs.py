"""Views, imports and audits of published dashboard files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dockledger.execution import checkpoint
from dockledger.operators import published
from dockledger.operators.selections import ALL, CHOICE_COLUMNS
from dockledger.operators.summary import CHART_YEARS
from dockledger.plans.publishing import open_draft, report_rejected_inputs
from dockledger.sources.documents import EFFICIENCY, WASTE
from dockledger.sources.tables import PUBLISHED_DOCS


def published_waste_view(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    years: Sequence[str] = CHART_YEARS,
    site: str = ALL,
    material: str = ALL,
) -> DataFrame:
    """Compute each dashboard's default view, or a given selection, from its latest waste file.

    Dashboards whose latest file fails to load are listed in the ``broken_dashboards`` table.
    """
    parsed_docs = _load_latest_waste_documents(spark, tables, output)
    return published.build_selection_views(parsed_docs, site, material, years).drop(
        *CHOICE_COLUMNS
    )


def published_selection_views(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    years: Sequence[str] = CHART_YEARS,
    site: str | None = None,
    material: str | None = None,
) -> DataFrame:
    """Compute each dashboard's view for every filter combination from its latest waste file only.

    Each combination has ``total``, ``trend`` and ``annual`` rows. Pass ``site`` or ``material`` to
    pin that filter. Files that fail to load are listed in the ``broken_dashboards`` table.
    """
    parsed_docs = _load_latest_waste_documents(spark, tables, output)
    return published.build_selection_views(parsed_docs, site, material, years).drop(
        "publication_id"
    )


def published_efficiency_view(spark: SparkSession, tables: str) -> DataFrame:
    """Return the chart points and captions of each dashboard's latest efficiency series.

    The series is optional, so a dashboard whose latest file is missing or invalid has no rows.
    """
    return published.extract_chart_points(
        published.get_latest_documents(PUBLISHED_DOCS.read(spark, tables), EFFICIENCY)
    )


def published_records_import(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Import the records of all published waste files into one typed table.

    Invalid files are written with their raw text to the ``quarantined_documents`` table.
    """
    parsed_docs = checkpoint(
        published.parse_waste_documents(PUBLISHED_DOCS.read(spark, tables))
    )
    draft = open_draft(spark, output)
    records = draft.write_table(
        "imported_records", published.explode_document_records(parsed_docs)
    )
    report_rejected_inputs(
        draft, "quarantined_documents", published.find_invalid_documents(parsed_docs)
    )
    draft.commit()
    return records


def published_doc_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each published file is loadable by the dashboard and internally consistent.

    One row per file. For valid files, counts incomplete or inconsistent entries and mismatches
    between the label lists and the records.
    """
    return published.audit_documents(PUBLISHED_DOCS.read(spark, tables))


def publication_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Diff each dashboard's consecutive valid waste files.

    Records are compared on all fields as a multiset: order is ignored, but duplicates count.
    """
    parsed_docs = published.parse_waste_documents(
        PUBLISHED_DOCS.read(spark, tables)
    ).drop("json_text")
    return published.diff_documents(checkpoint(parsed_docs))


def _load_latest_waste_documents(
    spark: SparkSession, tables: str, output: str | None
) -> DataFrame:
    latest_docs = published.get_latest_documents(
        PUBLISHED_DOCS.read(spark, tables), WASTE
    )
    parsed_docs = checkpoint(published.parse_waste_documents(latest_docs))
    draft = open_draft(spark, output)
    invalid_docs = published.find_invalid_documents(parsed_docs).drop("json_text")
    report_rejected_inputs(draft, "broken_dashboards", invalid_docs)
    draft.commit()
    return parsed_docs
