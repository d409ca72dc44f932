"""Link and diff consecutive versions of a dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.execution import written
from dockledger.functions.numbers import sum_or_zero
from dockledger.operators.ranking import with_position


def link_versions(versions: DataFrame, series: str, moment: str, key: str) -> DataFrame:
    """Add ``version_no`` within each ``series``, and the successor's ``next_key`` and ``next_at``.

    Versions are ordered by ``moment`` and then ``key``. Series sizes may be arbitrarily skewed.
    """
    numbered = with_position(versions, order=[moment, key], by=[series])
    numbered = numbered.withColumnRenamed("position", "version_no")
    successors = numbered.select(
        series,
        (F.col("version_no") - 1).alias("version_no"),
        F.col(key).alias("next_key"),
        F.col(moment).alias("next_at"),
    )
    return written(numbered.join(successors, [series, "version_no"], "left"))


def diff_versions(
    version_rows: DataFrame,
    linked_versions: DataFrame,
    key: str,
    row_key_cols: Sequence[str],
    count_copies: bool,
) -> DataFrame:
    """Compute the ``added`` and ``removed`` row counts and the ``weight_change`` per version.

    A version is included only if it or its predecessor has rows. ``version_rows`` holds the rows of
    all versions. ``row_key_cols`` identify a row and must include ``weight``. Each row is counted
    once for its own version and once against the successor, so a single aggregation compares all
    consecutive versions.
    """
    exploded = version_rows.join(linked_versions.select(key, "next_key"), key).select(
        *row_key_cols,
        F.posexplode(F.array_compact(F.array(key, "next_key"))).alias("side", key)
    )
    current_count = F.count_if(F.col("side") == 0)
    previous_count = F.count_if(F.col("side") == 1)
    if not count_copies:
        current_count = F.least(current_count, F.lit(1))
        previous_count = F.least(previous_count, F.lit(1))
    change = F.col("change")
    return (
        exploded.groupBy(key, *row_key_cols)
        .agg((current_count - previous_count).alias("change"))
        .groupBy(key)
        .agg(
            F.sum(F.greatest(change, F.lit(0))).alias("added"),
            F.sum(F.greatest(-change, F.lit(0))).alias("removed"),
            sum_or_zero(change * F.col("weight")).alias("weight_change"),
        )
    )
