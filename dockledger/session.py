"""Spark session configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spreadsheet text compresses very well, so a table is far larger when broadcast than on disk.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Keep sketch aggregation hash-based for a report's few hundred groups. By default, Spark falls
    # back to sort-based aggregation beyond 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "dockledger", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
