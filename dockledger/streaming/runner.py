"""Shared streaming utilities for query execution and stateful deduplication."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dockledger.functions.text import truncate_digest
from dockledger.sources.files import FileSystem

FILES_PER_BATCH = 1_000

_CHECKPOINT = "checkpoint"
_STATE_STORE = "spark.sql.streaming.stateStore"
# State grows with every distinct row, so use RocksDB to keep it on disk instead of on the heap.
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    every: str | None,
    meanwhile: Callable[[], None] | None = None,
) -> None:
    """Process all available data and stop, or keep running if ``every`` is set.

    ``every`` is a trigger interval such as ``5 minutes``. While the query runs, ``meanwhile`` is
    called at that interval even if no new data arrives.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{output}/{_CHECKPOINT}").trigger(
        **trigger
    )
    with _apply_default_settings(spark, STATE_SETTINGS):
        query = writer.start()
    try:
        if every and meanwhile:
            interval = spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
                every
            )
            while not query.awaitTermination(max(interval.intervalMs() / 1000, 1)):
                meanwhile()
        query.awaitTermination()
    finally:
        query.stop()


def with_short_keys(df: DataFrame, output: str) -> DataFrame:
    """Truncate ``row_key``, unless the stream in ``output`` was started with full-length keys.

    A digest is incompressible, so it dominates the size of a shuffled row. Truncated keys would
    not match full-length keys in existing state, so they are used only if a marker file was
    written when the checkpoint was created.
    """
    fs = FileSystem(df.sparkSession, output)
    checkpoint_path = f"{output}/{_CHECKPOINT}"
    marker_path = f"{checkpoint_path}/short_keys"
    if not fs.exists(checkpoint_path):
        fs.write_text(marker_path, "")
    return (
        df.withColumn("row_key", truncate_digest("row_key"))
        if fs.exists(marker_path)
        else df
    )


def deduplicate_by_row_key(df: DataFrame) -> DataFrame:
    """Deduplicate by ``row_key`` across all batches, then drop the key column.

    The state store holds only the keys. Streaming deduplication has no map-side step, so rows are
    first deduplicated locally to avoid shuffling every duplicate of a row to a single task.
    """
    locally_deduplicated = df.mapInArrow(_deduplicate_arrow_batches, df.schema)
    return locally_deduplicated.dropDuplicates(["row_key"]).drop("row_key")


def _deduplicate_arrow_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
