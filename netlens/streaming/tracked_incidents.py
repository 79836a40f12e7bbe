"""Deduplicate a live alert stream against a stream of the tracker's incident open and close events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netlens.functions.columns import fill_null
from netlens.functions.times import TimeRange
from netlens.jobs.incident_sync import IncidentStore
from netlens.operators.endpoints import ENDPOINTS
from netlens.operators.incident_spans import (
    CHANGE_SCHEMA,
    SPAN_SCHEMA,
    apply_changes,
    spans_to_incidents,
    opened_spans,
)
from netlens.operators.incidents import DEFAULT_PROJECT, IncidentMatcher
from netlens.operators.sets import union_relaxed
from netlens.schemas import LONG, TIME, extend_schema, make_struct
from netlens.sources.index import Index
from netlens.sources.memory import JobStateStore
from netlens.streaming.running import StreamSettings
from netlens.workspace import checkpoint


def stream_tracked_incidents(
    alerts: DataFrame,
    changes: DataFrame,
    store_path: str,
    settings: StreamSettings,
    project: str = DEFAULT_PROJECT,
) -> StreamingQuery:
    """Update the incident table and the outbox from ``alerts`` and the tracker's ``changes``.

    An alert adds a comment to the incidents whose span contains its event time, or else opens a new incident, which a
    close event can also end. Alerts must arrive in ``alert_id`` order and each incident's changes in time order, but
    order within a batch does not matter, and duplicates in either stream are harmless. Actions are final: a backdated
    change that arrives after an alert affects only later alerts.

    The tracker table is never read. Open incidents are kept in state, and closed ones are partitioned by end date, so a
    batch skips the partitions before its oldest row while still supporting arbitrarily late alerts.
    """
    spark = alerts.sparkSession
    checkpoint_path = settings.checkpoint_path
    state_store = settings.memory(spark, SPAN_SCHEMA, project=project)
    closed_index = Index.create(
        spark,
        f"{checkpoint_path}/ended",
        extend_schema(SPAN_SCHEMA, batch_id=LONG),
        "until",
    )
    processed_index = Index.create(
        spark,
        f"{checkpoint_path}/handled",
        make_struct(alert_id=LONG, ts=TIME, batch_id=LONG),
        "ts",
    )
    processor = _IncidentBatchProcessor(
        project,
        IncidentStore(spark, store_path),
        state_store,
        closed_index,
        processed_index,
    )
    streams = (
        alerts.select(
            F.struct("alert_id", "ts", "alert_name", *ENDPOINTS).alias("alert")
        ),
        changes.select(F.struct(*CHANGE_SCHEMA.names).alias("change")),
    )
    return settings.start_batches(
        union_relaxed(streams),
        state_store,
        processor.handle,
        [closed_index, processed_index],
    )


@dataclass(frozen=True)
class _IncidentBatchProcessor:
    """Processes alerts and changes. Index rows carry their batch id so that a replay ignores its own earlier writes."""

    project: str
    store: IncidentStore
    memory: JobStateStore
    ended: Index
    handled: Index

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        alerts, changes = (
            batch.filter(F.isnotnull(source)).select(f"{source}.*")
            for source in ("alert", "change")
        )
        oldest_ms = fill_null(
            F.min(F.unix_millis(F.coalesce("alert.ts", "change.changed_at"))), 0
        )
        oldest_ms, *alert_id_range = batch.agg(
            oldest_ms, F.min("alert.alert_id"), F.max("alert.alert_id")
        ).first()
        time_range = TimeRange.covering_ms(oldest_ms)
        is_earlier_batch = F.col("batch_id") < batch_id
        closed_spans, processed_alerts = (
            index.read(time_range).filter(is_earlier_batch).drop("batch_id")
            for index in (self.ended, self.handled)
        )

        spans = checkpoint(
            apply_changes(self.memory.rows(), closed_spans, changes, self.project)
        )
        active_spans = spans.filter(F.isnull("until"))
        if alert_id_range[0] is not None:
            new_alerts = alerts.distinct().join(
                processed_alerts, "alert_id", "left_anti"
            )
            matcher = IncidentMatcher(new_alerts, self.project, at_alert_time=True)
            active_spans = active_spans.unionByName(
                self._act(matcher, spans.unionByName(closed_spans), alert_id_range)
            )
            self._file(self.handled, matcher.alerts, batch_id)
        self._file(self.ended, spans.filter(F.isnotnull("until")), batch_id)
        self.memory.commit(batch_id, active_spans, replace=True)

    def _file(self, index: Index, df: DataFrame, batch_id: int) -> None:
        index.append_once(
            df.withColumn("batch_id", F.lit(batch_id)), self.memory.label(batch_id)
        )

    def _act(
        self, matcher: IncidentMatcher, spans: DataFrame, alert_id_range: list[int]
    ) -> DataFrame:
        """Write the alerts' incidents and actions, and return the spans of the new incidents."""
        new_incidents = checkpoint(
            matcher.new_incidents(spans_to_incidents(spans, self.project))
        )
        self.store.incidents.append_missing(
            new_incidents, F.col("opened_by").between(*alert_id_range)
        )
        new_spans = opened_spans(new_incidents)
        actions = matcher.actions(
            spans_to_incidents(spans.unionByName(new_spans), self.project)
        )
        self.store.outbox.append_missing(
            actions, F.col("alert_id").between(*alert_id_range)
        )
        return new_spans
