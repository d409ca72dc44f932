"""Waste dashboard jobs: dropdown values, selections, lookup tables and the daily refresh."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from dockledger.execution import checkpoint, new_temp_path
from dockledger.functions.periods import INDEX_FACTOR
from dockledger.operators import efficiency, payloads, selections, summary, workbooks
from dockledger.operators.facilities import BIOHAZARD
from dockledger.operators.records import project_records
from dockledger.operators.selections import ALL
from dockledger.operators.summary import CHART_YEARS
from dockledger.plans.ingest.jobs import waste_records, waste_workbook_ingest
from dockledger.plans.inputs import load_clean_lines, load_records
from dockledger.plans.publishing import (
    open_draft,
    publish_efficiency,
    run_independently,
    store_table,
)
from dockledger.plans.surgical.jobs import surgical_efficiency
from dockledger.sources import publications
from dockledger.sources.store import get_current_version
from dockledger.sources.tables import FILTER_CHOICES, MANIFEST_ROWS
from dockledger.sources.workbooks import SURGICAL_FEED, WASTE_FEED, read_workbooks

# The network's largest site, used as the default selection.
MAIN_SITE = "Quillmarrow Medical Center"


def daily_refresh(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Rebuild all dashboard data and return a summary read back from the published files.

    If a job fails, the error is logged, its previous output is kept and the other job still runs.
    With ``strict``, any failure raises an error after both jobs have been attempted.
    """
    output = output or new_temp_path(spark, "output")
    jobs = {
        "waste_records": lambda: waste_records(spark, tables, output),
        "surgical_efficiency": lambda: surgical_efficiency(spark, tables, output),
    }
    run_independently(jobs, strict)
    return publications.describe_published(get_current_version(spark, output))


def workbook_dashboard(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    inbox: str = WASTE_FEED.folder,
    surgery: str = SURGICAL_FEED.folder,
    years: Sequence[str] = CHART_YEARS,
    factor: float = INDEX_FACTOR,
    strict: bool = False,
) -> DataFrame:
    """Build the dashboard end to end from workbooks and return metrics from the published files.

    The sections are ``total``, ``trend``, ``annual`` and ``efficiency``. The last pools the logs of
    all surgical workbooks that have both sheets. Failures are handled as in ``daily_refresh``.
    """
    output = output or new_temp_path(spark, "output")

    def publish_pooled_efficiency() -> None:
        files = read_workbooks(spark, source, [SURGICAL_FEED.in_folder(surgery)])
        blocks = workbooks.filter_valid_surgical_blocks(
            checkpoint(workbooks.decode_surgical_blocks(files))
        )
        logs = [
            workbooks.extract_surgical_log(blocks, sheet)
            for sheet in workbooks.LOG_SHEETS
        ]
        series = efficiency.project_efficiency(
            efficiency.build_efficiency_series(*logs, factor)
        )
        publish_efficiency(open_draft(spark, output), checkpoint(series))

    jobs = {
        "the waste half": lambda: waste_workbook_ingest(spark, source, output, inbox),
        "the surgical half": publish_pooled_efficiency,
    }
    run_independently(jobs, strict)
    version = get_current_version(spark, output)
    records = publications.read_records(version)
    series = publications.read_efficiency(version)
    return summary.build_unfiltered_page(records, series, years)


def waste_summary(
    spark: SparkSession,
    tables: str,
    sites: Sequence[str] = (ALL, MAIN_SITE),
    classes: Sequence[str] = (ALL, BIOHAZARD),
    years: Sequence[str] = CHART_YEARS,
) -> DataFrame:
    """Compute the total, monthly trend and annual grid for each requested site and class pair.

    Each row is one dashboard metric in the ``total``, ``trend`` or ``annual`` section. The trend
    omits months without records, while the grid zero-fills missing class and year combinations.
    """
    site_class_pairs = list(product(sites, classes))
    return summary.summarize_selections(
        load_records(spark, tables), site_class_pairs, years
    )


def dimension_values(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the sites and material classes that fill the page's dropdowns, in order.

    Returns each label with its position. Labels that occur only on dropped lines are not offered.
    """
    labels = checkpoint(selections.distinct_labels(load_clean_lines(spark, tables)))
    draft = open_draft(spark, output)
    publications.write_labels(draft, labels)
    draft.commit()
    return selections.sort_labels(labels)


def filtered_records(
    spark: SparkSession, tables: str, site: str = MAIN_SITE, material: str = BIOHAZARD
) -> DataFrame:
    """Return the clean records that match one dropdown selection. ``ALL`` disables a filter."""
    lines = MANIFEST_ROWS.read(spark, tables)
    return project_records(selections.filter_records_from_lines(lines, site, material))


def selection_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the headline total and its caption for every saved selection.

    One row per saved selection. The total is 0 if no records match, e.g. for a closed site.
    """
    return selections.compute_saved_selection_totals(
        load_records(spark, tables), FILTER_CHOICES.read(spark, tables)
    )


def trend_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return each saved selection's monthly trend as parallel arrays for charting.

    One row per distinct filter combination, with empty arrays if no records match.
    """
    return selections.compute_saved_selection_trends(
        load_records(spark, tables), FILTER_CHOICES.read(spark, tables)
    )


def filter_cube(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write a lookup table of precomputed totals for every filter combination.

    A dropdown change then needs only one lookup. Combinations without records are omitted and
    should be treated as 0.
    """
    return store_table(
        selections.compute_choice_totals(load_records(spark, tables)), output, "totals"
    )


def filter_cube_by_period(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write monthly and yearly totals so the dashboard does not need record-level data.

    One row per filter combination and period with records, at ``month`` or ``year`` grain.
    """
    cube = selections.compute_choice_totals_by_period(load_records(spark, tables))
    return store_table(cube, output, "totals_by_period")


def annual_pivot(
    spark: SparkSession, tables: str, years: Sequence[str] = CHART_YEARS
) -> DataFrame:
    """Build each site's stacked annual chart, with one row per class and one column per year.

    Every site, including ``ALL``, lists every class in the network so all charts share one legend.
    """
    return summary.build_annual_charts(load_records(spark, tables), years)


def site_payload_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish one small dashboard file per site, as the full dataset is too large for a browser.

    Returns each site's document as ``payload``. The ``index`` table holds the file locations.
    """
    documents = checkpoint(payloads.build_site_documents(load_records(spark, tables)))
    draft = open_draft(spark, output)
    publications.write_documents(draft, documents, "site_name")
    draft.commit()
    return documents
