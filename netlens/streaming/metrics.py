"""Minute-aligned host metrics from a stream of raw samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from netlens.functions.times import TimeRange
from netlens.jobs.metric_sync import MonitoredHosts
from netlens.operators import metrics
from netlens.streaming.running import LiveTable, StreamSettings

_KEYS = ("ip", "timestamp_ms")


def stream_metric_sync(
    history: DataFrame,
    monitored: MonitoredHosts,
    index_path: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Maintain per-minute metrics for each address. The state holds the nearest sample per host, minute and metric.

    A late sample that is closer to a slot updates that minute, even if it is invalid and therefore clears a value.
    """
    metric_names = monitored.cleaner.names
    candidates = settings.bounded(
        metrics.explode_candidate_slots(monitored.cleaner.clean(history)), "slot"
    )
    minute_metrics = metrics.attach_host_addresses(
        metrics.asof_nearest(candidates, metric_names),
        monitored.addresses,
        metric_names,
    )
    return LiveTable(history.sparkSession, index_path, _KEYS).follow(
        minute_metrics, settings
    )


def read_streamed_metrics(
    spark: SparkSession,
    index_path: str,
    within: TimeRange | None = None,
    keep_partial_rows: bool = False,
) -> DataFrame:
    """Read the stream's current per-minute metrics. By default, rows with a missing metric are dropped."""
    df = LiveTable(spark, index_path, _KEYS).read(within)
    metric_names = [name for name in df.columns if name not in (*_KEYS, "hostname")]
    return (
        df.dropna(how="all", subset=metric_names)
        if keep_partial_rows
        else metrics.drop_incomplete_rows(df, metric_names)
    )
