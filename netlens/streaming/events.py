"""Streaming ingestion and live counts of intrusion events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netlens.functions.times import bucket_start
from netlens.operators import events
from netlens.operators.events import ColumnTransforms, EventRules
from netlens.sources.index import Index
from netlens.streaming.running import LiveTable, StreamSettings

OBSERVATION_NAME = "ingest"


def stream_event_ingest(
    lines: DataFrame,
    index: Index,
    settings: StreamSettings,
    rules: EventRules = EventRules(),
    transforms: ColumnTransforms | None = None,
) -> StreamingQuery:
    """Append events from incoming log files to the index exactly once.

    Progress is tracked by file, not by a high-water mark, so late events are kept. Each batch's progress
    report includes its line counts in the observed metrics, under ``ingest``.
    """
    validated = events.parse_and_validate_lines(lines, rules, index.schema).observe(
        OBSERVATION_NAME, *events.outcome_counts()
    )
    valid_events = events.flatten_events(
        validated.filter(F.col("reason").isNull()), index.schema, transforms
    )
    return settings.start(index.stream_writer(valid_events))


def open_event_count_table(spark: SparkSession, path: str) -> LiveTable:
    """Open the output table of ``stream_event_counts``."""
    return LiveTable(spark, path, ["sensor", "event_type", "bucket_start"])


def stream_event_counts(
    lines: DataFrame,
    path: str,
    settings: StreamSettings,
    rules: EventRules = EventRules(),
    interval: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Maintain the ``events`` and ``blocked`` counts per sensor, event type and time bucket."""
    table = open_event_count_table(lines.sparkSession, path)
    start = bucket_start(F.timestamp_millis("timestamp_ms"), interval)
    bucketed = settings.bounded(
        events.ingest_events(lines, rules).withColumn("bucket_start", start),
        "bucket_start",
    )
    counts = bucketed.groupBy(*table.keys).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("alert_action") == "blocked").alias("blocked"),
    )
    return table.follow(counts, settings)
