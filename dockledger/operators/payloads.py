"""Build the small JSON payloads that the dashboard page loads, one per site or workbook."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.functions.text import is_placeholder
from dockledger.operators.records import (
    MONTH_SITE_CLASS,
    exclude_placeholders,
    sum_weight_by,
)
from dockledger.sources.documents import page_record, page_series, to_page_json


def build_site_documents(records: DataFrame) -> DataFrame:
    """Build each site's waste document as ``payload``, with ``entry_count`` and total ``weight``.

    The page only sums records, so they are pre-aggregated by month and class. This gives the same
    totals and keeps the document size independent of the site's record count.
    """
    entries = exclude_placeholders(
        sum_weight_by(records, "year", *MONTH_SITE_CLASS), "site_name"
    )
    listed_class = F.when(~is_placeholder("material_class"), F.col("material_class"))
    document = F.struct(
        F.sort_array(F.collect_set(listed_class)).alias("material_classes"),
        F.array("site_name").alias("site_locations"),
        F.sort_array(F.collect_list(F.struct(page_record()))).alias("records"),
    )
    return entries.groupBy("site_name").agg(
        F.count("*").alias("entry_count"),
        F.sum("weight").alias("weight"),
        to_page_json(document).alias("payload"),
    )


def build_series_documents(series: DataFrame, owner: str) -> DataFrame:
    """Build one efficiency ``payload`` per ``owner`` value, with points ordered by ``position``."""
    return series.groupBy(owner).agg(
        to_page_json(page_series(["position"])).alias("payload")
    )
