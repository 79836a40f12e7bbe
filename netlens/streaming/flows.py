"""Streaming jobs that label and summarise flows."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netlens.functions.columns import fill_null
from netlens.functions.times import TimeRange
from netlens.jobs.service_history import ServiceHistory
from netlens.schemas import FLOWS, INT, extend_schema, string_fields
from netlens.sources.index import Index
from netlens.sources.subnet_versions import SubnetVersions
from netlens.streaming.running import StreamSettings

LABEL_FIELDS = {
    "lookup_version": INT,
    **string_fields("client_name", "client_privacy", "server_name", "server_privacy"),
}


def open_labelled_flow_index(spark: SparkSession, path: str) -> Index:
    """Open or create the output index of ``stream_labelled_flows``."""
    return Index.create(spark, path, extend_schema(FLOWS, **LABEL_FIELDS), "ts")


def stream_labelled_flows(
    flows: DataFrame, versions: SubnetVersions, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Append each flow exactly once, enriched with the name and privacy of both endpoints as of its ``ts``.

    Each batch rereads the list of lookup ``versions``, so a newly published one takes effect without a restart, and a
    late flow still uses the version valid at its event time. Input flows are not deduplicated.
    """
    index = open_labelled_flow_index(flows.sparkSession, path)
    state_store = settings.memory(flows.sparkSession)

    def label_batch(batch: DataFrame, batch_id: int) -> None:
        time_bounds = (
            fill_null(agg_fn(F.unix_millis("ts")), 0) for agg_fn in (F.min, F.max)
        )
        history = versions.during(
            TimeRange.covering_ms(*batch.agg(*time_bounds).first())
        )
        index.append_once(history.label_flows(batch), state_store.label(batch_id))
        state_store.commit(batch_id)

    return settings.start_batches(flows, state_store, label_batch, [index])


def stream_service_history(
    flows: DataFrame, history: ServiceHistory, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the port summaries. Flows are counted however late they arrive, and no aggregation state is kept."""
    state_store = settings.memory(flows.sparkSession)

    def summarise_batch(batch: DataFrame, batch_id: int) -> None:
        history.add(batch, state_store.label(batch_id))
        state_store.commit(batch_id)
        if settings.compacts_after(batch_id):
            history.compact(datetime.now(UTC))

    return settings.start_batches(flows, state_store, summarise_batch)
