"""Row numbers, running totals and exact quantiles over groups of any size.

A window function processes a whole group in one task. These operators range-partition the rows
evenly, count within each partition, and add an offset for the group's preceding partitions.

The sort order must be deterministic across task retries. Sums of doubles can differ in the last bit
between attempts, so checkpoint them before ordering by them.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.execution import checkpoint


def with_running_count(
    df: DataFrame, count: Column, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_count`` and ``group_count``: each group's cumulative and total ``count``."""
    # A struct makes the group a valid join key even if its columns are null or ``by`` is empty.
    key_exprs = {"_group": F.struct(F.lit(True), *by), "_slice": F.spark_partition_id()}
    key_cols = list(key_exprs)
    subtotal = F.col("_size")
    group_window = Window.partitionBy("_group")

    # Range boundaries are sampled, so checkpoint to give both branches the same partitioning.
    partitioned = checkpoint(df.repartitionByRange(*by, *order).withColumns(key_exprs))
    subtotals = partitioned.groupBy(key_cols).agg(F.sum(count).alias("_size"))
    offsets = subtotals.select(
        *key_cols,
        (F.sum(subtotal).over(group_window.orderBy("_slice")) - subtotal).alias(
            "_offset"
        ),
        F.sum(subtotal).over(group_window).alias("group_count"),
    )
    running_window = (
        Window.partitionBy(key_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_count = F.col("_offset") + F.sum(count).over(running_window)
    return partitioned.join(offsets, key_cols).select(
        *df.columns, running_count.alias("running_count"), "group_count"
    )


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    kind: str = "int",
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, cast to the type ``kind``."""
    numbered = with_running_count(df, F.lit(1), order, by)
    return numbered.select(
        *df.columns, F.col("running_count").cast(kind).alias("position")
    )


def compute_order_statistics(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return the values at the given ascending ranks within each group.

    ``histogram`` holds each value's frequency in ``count``. ``rank_fns`` maps each output column
    to a function that computes its 1-based rank from the group size.
    """
    cumulative = with_running_count(histogram, F.col("count"), [value_col], by)
    running_count = F.col("running_count")
    group_size = F.col("group_count")
    statistics = [
        F.min(F.when(running_count >= rank_fn(group_size), F.col(value_col))).alias(
            name
        )
        for name, rank_fn in rank_fns.items()
    ]
    return cumulative.groupBy(*by, "group_count").agg(*statistics)


def get_top_n_per_group(
    df: DataFrame, limit: int, order: Sequence[Column | str], by: Sequence[str]
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in
    every task before the shuffle, so a skewed group is never shuffled in full to one task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
