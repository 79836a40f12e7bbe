"""Deduplicate a live alert stream into incidents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from netlens.jobs.incident_sync import sync_incidents
from netlens.operators.incidents import DEFAULT_PROJECT
from netlens.streaming.running import StreamSettings


def stream_incidents(
    alerts: DataFrame,
    read_tracked: Callable[[SparkSession], DataFrame],
    store_path: str,
    settings: StreamSettings,
    project: str = DEFAULT_PROJECT,
) -> StreamingQuery:
    """Update the incident table and the outbox from alerts that arrive in ``alert_id`` order.

    Order within a batch does not matter, but a later batch must not contain lower ids. Read ``alerts`` without a
    limit on files per batch, as ``stream_table`` does by default.

    An alert adds a comment to the incidents that were open when it fired. The tracker table is reloaded for each
    batch so that closures take effect; ``stream_tracked_incidents`` reads them from a stream instead. State lives in
    the stored incident table rather than in per-key streaming state, because an alert without an address matches
    across keys, and alerts may be heavily skewed towards one rule.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        sync_incidents(
            batch,
            read_tracked(batch.sparkSession),
            store_path,
            project,
            at_alert_time=True,
        )

    return settings.start(alerts.writeStream.foreachBatch(process_batch))
