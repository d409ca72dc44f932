"""Materialization, join and partitioning helpers that control how Spark executes a plan.

Intermediate results are written to the shared checkpoint directory, so they survive executor loss.
"""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockledger.errors import DockledgerError
from dockledger.sources.files import FileSystem

# A function that writes a DataFrame to a table and reads it back, like ``written``.
Materializer = Callable[..., DataFrame]

BROADCAST_ROWS = 1_000_000

# Input bytes per task. Spreadsheet text expands to about 20x its Parquet size in memory.
TEXT_BYTES_PER_TASK = 16 << 20
# Row limit per task (about 400 MB). A byte limit is not enough, as Spark never splits a row group.
TEXT_ROWS_PER_TASK = 1_500_000

_BYTES_PER_CORE = 32 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise DockledgerError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="dockledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/dockledger/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage so consumers do not recompute it."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame, **options: str) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table that is deleted on application exit.

    Unlike ``checkpoint``, this allows column pruning and gives the planner the actual size instead
    of an estimate, which would otherwise grow with every iteration of a join loop.
    """
    location = new_temp_path(frame.sparkSession, "scratch")
    materialized_df = _materialize_table(frame, location, **options)
    fs = FileSystem(frame.sparkSession, location)
    fs.hadoop.deleteOnExit(fs.path(location))
    return materialized_df


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``written`` whose tables are deleted when the context exits."""
    scratch_dir = new_temp_path(spark, "scratch")
    try:
        yield lambda frame, **options: _materialize_table(
            frame, f"{scratch_dir}/{uuid.uuid4().hex}", **options
        )
    finally:
        fs = FileSystem(spark, scratch_dir)
        fs.hadoop.delete(fs.path(scratch_dir), True)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame has at most ``BROADCAST_ROWS`` rows.

    Expects a materialized table with a few fixed-width columns. Larger tables fall back to a
    shuffle join, with the same result.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` tells the optimizer it is empty, so no task runs."""
    return spark.createDataFrame([], schema).limit(0)


def with_column_evaluated_once(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it, but does
    not inline generator output.
    """
    return frame.withColumn(name, F.explode(F.array(value)))


def join_group_aggregates(
    rows: DataFrame, facts: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates back to each group's rows, handling skewed keys.

    ``facts`` is materialized first so Spark can broadcast it if its actual size allows, avoiding a
    shuffle of ``rows``. Otherwise adaptive query execution splits the skewed partitions, which it
    cannot do when one side of the join comes directly from an aggregation on the join keys.
    """
    return rows.join(written(facts), list(join_keys), how)


def use_small_partitions(scan: DataFrame) -> DataFrame:
    """Limit scan and shuffle partition sizes for spreadsheet text in any Parquet file layout.

    Spark has no per-table setting for this, so the session's split size is lowered and its shuffle
    partition count raised as needed, never the reverse. Splits that still have too many rows are
    subdivided across multiple tasks.
    """
    spark = scan.sparkSession
    num_splits = math.ceil(_estimate_file_bytes(scan) / TEXT_BYTES_PER_TASK)
    if num_splits <= 1:
        return scan
    sql_conf = spark._jsparkSession.sessionState().conf()
    if sql_conf.filesMaxPartitionBytes() > TEXT_BYTES_PER_TASK:
        spark.conf.set("spark.sql.files.maxPartitionBytes", TEXT_BYTES_PER_TASK)
    total_rows, max_split_rows = _count_split_rows(scan)
    num_tasks = max(num_splits, math.ceil(total_rows / TEXT_ROWS_PER_TASK))
    if num_tasks > sql_conf.defaultNumShufflePartitions():
        spark.conf.set("spark.sql.shuffle.partitions", num_tasks)
    if max_split_rows <= TEXT_ROWS_PER_TASK:
        return scan
    return _subdivide_splits(scan, math.ceil(max_split_rows / TEXT_ROWS_PER_TASK))


def parallelize_scan(scan: DataFrame) -> DataFrame:
    """Repartition a Parquet scan across all cores for expensive per-row processing.

    Tables with enough bytes or files are returned unchanged. Others are partitioned by file row
    index, which avoids data skew and is deterministic across task retries.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    size_bytes = scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size_bytes >= num_cores * _BYTES_PER_CORE or len(scan.inputFiles()) >= num_cores:
        return scan
    return scan.repartition(num_cores, scan.metadataColumn("_metadata")["row_index"])


def _estimate_file_bytes(scan: DataFrame) -> float:
    factor = scan.sparkSession.conf.get("spark.sql.sources.fileCompressionFactor")
    return scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() / float(
        factor
    )


def _count_split_rows(scan: DataFrame) -> tuple[int, int]:
    """Return the row counts of the whole scan and its largest split, without decoding columns."""
    split_counts = scan.select().groupBy(F.spark_partition_id()).count()
    return tuple(
        split_counts.agg(
            F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
        ).first()
    )


def _subdivide_splits(scan: DataFrame, num_buckets: int) -> DataFrame:
    """Distribute each split's rows round-robin across ``num_buckets`` tasks.

    Every task decodes the whole split. A shuffle would avoid that, but would write every row to
    disk again and could buffer the whole split in one task.
    """
    bucket = scan.metadataColumn("_metadata")["row_index"] % num_buckets
    return reduce(
        DataFrame.union, (scan.filter(bucket == i) for i in range(num_buckets))
    )


def _materialize_table(frame: DataFrame, location: str, **options: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, cleaning up the now unneeded shuffle files."""
    spark = frame.sparkSession
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(location, **options)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
    return spark.read.schema(frame.schema).parquet(location)
