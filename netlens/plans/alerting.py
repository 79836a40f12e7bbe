"""Queries that turn alerts into incidents, notifications and investigation context."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.jobs.alert_outbox import (
    get_card_outbox,
    queue_alerts,
    queue_cards,
    ingest_webhook_messages,
    get_routed_outbox,
)
from netlens.jobs.alert_triage import triage_alerts
from netlens.jobs.incident_sync import IncidentStore, sync_incidents
from netlens.operators import investigation, messages, related
from netlens.operators.incident_spans import CHANGE_SCHEMA, extract_status_changes
from netlens.operators.incidents import DEFAULT_PROJECT, IncidentMatcher
from netlens.operators.sets import union_relaxed
from netlens.plans import AS_OF
from netlens.sources.stored_lookups import parse_alert_routes
from netlens.sources.tables import read_table, spread
from netlens.streaming.incidents import stream_incidents
from netlens.streaming.replay import split_into_batches, replay_table
from netlens.streaming.running import StreamSettings, stream_table
from netlens.streaming.tracked_incidents import stream_tracked_incidents
from netlens.workspace import new_folder


def _read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alerts")


def _read_saved_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "saved_payloads"))


def incident_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all alerts against unresolved incidents and return the queued open and comment actions."""
    store = IncidentStore(spark, new_folder(spark, "incidents"))
    sync_incidents(
        _read_alerts(spark, data_dir),
        read_table(spark, data_dir, "incidents"),
        store.path,
    )
    return store.outbox.read()


def incident_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alerts, match each against the incidents open when it fired, and return the queued actions."""
    store = IncidentStore(spark, new_folder(spark, "incidents"))
    read_tracked = partial(read_table, data_dir=data_dir, name="incidents")
    start_stream = partial(
        stream_incidents, read_tracked=read_tracked, store_path=store.path
    )
    replay_table(spark, data_dir, "alerts", "alert_id", start_stream)
    return store.outbox.read()


def incident_stream_closures(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Match alerts against a stream of the tracker's open and close events, and return the queued actions.

    Each batch arrives with the status changes up to its latest alert, simulating a tracker with no lag.
    """
    base_dir = new_folder(spark, "incidents")
    store = IncidentStore(spark, f"{base_dir}/store")
    settings = StreamSettings(f"{base_dir}/checkpoint", until_done=True)
    pending_changes = extract_status_changes(read_table(spark, data_dir, "incidents"))
    for alerts in split_into_batches(
        _read_alerts(spark, data_dir), "alert_id", batches
    ):
        is_due = F.unix_micros("changed_at") <= (
            alerts.agg(F.max(F.unix_micros("ts"))).first()[0] or 0
        )
        pending_changes.filter(is_due).write.mode("append").parquet(
            f"{base_dir}/changes"
        )
        spread(alerts).write.mode("append").parquet(f"{base_dir}/alerts")
        pending_changes = pending_changes.filter(~is_due)
        streams = stream_table(spark, f"{base_dir}/alerts", "alerts"), stream_table(
            spark, f"{base_dir}/changes", CHANGE_SCHEMA
        )
        stream_tracked_incidents(*streams, store.path, settings).awaitTermination()
    return store.outbox.read()


def incident_related_alerts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """List all alerts matched by each new incident's related-alerts link, newest first."""
    alerts = _read_alerts(spark, data_dir)
    new_incidents = IncidentMatcher(alerts).new_incidents(
        read_table(spark, data_dir, "incidents")
    )
    return related.list_related_alerts(
        related.incident_seeds(new_incidents, alerts, now), alerts, "issue_key"
    )


def incident_ticket_bodies(
    spark: SparkSession, data_dir: str, detailed: bool = True
) -> DataFrame:
    """Render the ticket for each new incident, with its details table and links."""
    alerts = _read_alerts(spark, data_dir)
    new_incidents = IncidentMatcher(alerts).new_incidents(
        read_table(spark, data_dir, "incidents")
    )
    triggering_alerts = alerts.distinct().join(
        new_incidents.select(F.col("opened_by").alias("alert_id")), "alert_id", "semi"
    )
    return messages.render_incidents(
        triggering_alerts, DEFAULT_PROJECT, detailed=detailed
    )


def incident_comment_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a recurrence comment for each match between an alert and an open incident."""
    matcher = IncidentMatcher(_read_alerts(spark, data_dir))
    tracked_incidents = read_table(spark, data_dir, "incidents")
    return messages.render_comments(
        matcher.comments(
            union_relaxed([tracked_incidents, matcher.new_incidents(tracked_incidents)])
        )
    )


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue every alert for the chat, card and ticket destinations of its routes, and return the outbox."""
    path = new_folder(spark, "alert-outbox")
    queue_alerts(
        _read_alerts(spark, data_dir),
        parse_alert_routes(read_table(spark, data_dir, "lookup_rows")),
        path,
    )
    return get_routed_outbox(spark, path).read()


def alert_message_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the saved webhook messages, apply display defaults and quarantine malformed messages."""
    return ingest_webhook_messages(
        _read_saved_payloads(spark, data_dir), new_folder(spark, "broken-messages")
    )


def alert_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a card, styled by severity, for every valid webhook message, and return the outbox."""
    base_dir = new_folder(spark, "cards")
    queue_cards(
        _read_saved_payloads(spark, data_dir),
        f"{base_dir}/outbox",
        f"{base_dir}/broken",
    )
    return get_card_outbox(spark, f"{base_dir}/outbox").read()


def alert_chat_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each alert as a chat message with a header, four fields and a link button."""
    return messages.render_chat_blocks(_read_alerts(spark, data_dir).distinct())


def alert_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert URL and related-alerts URL for each alert."""
    alerts = (
        _read_alerts(spark, data_dir)
        .select("alert_id", "alert_name", "client_ip", "server_ip")
        .distinct()
    )
    return messages.alert_links(alerts).select("alert_id", "alert_url", "related_url")


def related_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alert, count the alerts with the same rule and endpoints in the preceding 30 days."""
    return investigation.related_alerts(_read_alerts(spark, data_dir))


def related_alert_search(
    spark: SparkSession, data_dir: str, seed_every: int = 50
) -> DataFrame:
    """Find the earlier related alerts for each alert whose ID is divisible by ``seed_every``."""
    alerts = _read_alerts(spark, data_dir)
    seeds = related.alert_seeds(alerts.filter(F.col("alert_id") % seed_every == 0))
    return related.list_related_alerts(seeds, alerts, "seed_id")


def alert_flow_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flows between each alert's endpoints in the hour before it fired."""
    return investigation.flow_evidence(
        _read_alerts(spark, data_dir), read_table(spark, data_dir, "flows")
    )


def alert_endpoint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alert endpoints into connected components, so that each can be investigated as a unit."""
    return investigation.endpoint_clusters(_read_alerts(spark, data_dir))


def alert_reach_hops(
    spark: SparkSession, data_dir: str, alert_name: str = "Horizontal Scan"
) -> DataFrame:
    """Find the addresses reachable from the clients of scan alerts over observed connections, by hop count."""
    scan_alerts = _read_alerts(spark, data_dir).filter(
        F.col("alert_name") == alert_name
    )
    return investigation.find_reachable_addresses(
        scan_alerts, read_table(spark, data_dir, "flows")
    )


def alert_false_positive_scores(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Predict the false-positive probability of each alert in the ``lookback`` window, training on earlier labelled alerts."""
    return triage_alerts(
        _read_alerts(spark, data_dir), new_folder(spark, "triage-model"), now - lookback
    ).scores
