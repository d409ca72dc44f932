"""Monthly index per facility, updated incrementally from new log rows.

The table stores running totals, even for periods present in only one log so far, so old rows are
never reread. Merged row ids are committed with the totals, so loads can overlap or be replayed.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.execution import checkpoint
from dockledger.functions.periods import INDEX_FACTOR
from dockledger.operators import efficiency
from dockledger.sources.store import Draft, get_current_version

log = logging.getLogger(__name__)

PERIODS = "periods"
PERIOD_KEY = ("facility", *efficiency.PERIOD_COLUMNS)


def merge_logs(
    biowaste: DataFrame, cases: DataFrame, location: str, load_name: str
) -> None:
    """Merge previously unseen log rows into the stored totals.

    Replaying a load under the same name is a no-op. A new load with no new rows is still recorded
    and marks every period as ``unchanged``.
    """
    draft = Draft(biowaste.sparkSession, location)
    applied_loads = draft.base.facts.get("loads", [])
    new_rows = _register_new_rows(draft, biowaste, "entry_id"), _register_new_rows(
        draft, cases, "case_row_id"
    )
    totals = checkpoint(efficiency.sum_by_period(*new_rows, ["facility"]))
    totals = totals.withColumns({"touched": F.lit(True), "was_listed": F.lit(False)})
    if draft.base.has(PERIODS):
        if load_name in applied_loads and totals.isEmpty():
            log.info("%s already holds the load %s", location, load_name)
            return
        flags = {"touched": F.lit(False), "was_listed": efficiency.in_both_logs()}
        totals = totals.unionByName(
            draft.base.table(PERIODS).drop("action").withColumns(flags)
        )

    action = F.when(~F.bool_or("was_listed"), "inserted").when(
        F.bool_or("touched"), "updated"
    )
    merged = totals.groupBy(*PERIOD_KEY).agg(
        *efficiency.summed_measures(), action.otherwise("unchanged").alias("action")
    )
    draft.write_table(PERIODS, merged)
    draft.commit(loads=sorted({*applied_loads, load_name}))


def read_facility_index(
    spark: SparkSession, location: str, factor: float = INDEX_FACTOR
) -> DataFrame:
    """Read the index for periods present in both logs, with the last load's merge action."""
    periods = efficiency.get_matched_periods(
        get_current_version(spark, location).table(PERIODS), factor
    )
    return periods.select(*PERIOD_KEY, "bio_weight", "surg_hours", "metric", "action")


def _register_new_rows(draft: Draft, df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows whose ids have not been merged yet, and append those ids to the draft."""
    ids_table = f"merged_{id_column}s"
    if draft.base.has(ids_table):
        # Ids are assigned at ingestion, so predicate pushdown skips nearly all earlier loads.
        (min_id,) = df.agg(F.min(id_column)).first()
        existing_ids = draft.base.table(ids_table).filter(F.col(id_column) >= min_id)
        df = checkpoint(df.join(existing_ids, id_column, "left_anti"))
    draft.extend_table(ids_table, df.select(id_column))
    return df
