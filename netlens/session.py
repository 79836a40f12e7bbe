"""SparkSession factory with default settings tuned for netlens jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The default timestamp encoding has no statistics, so time filters could not skip data within a sorted file.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even when that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoint files, which would otherwise accumulate in a long-running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loops and micro-batches repeat their plans, which generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    name: str = "netlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The library works with any other session too."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
