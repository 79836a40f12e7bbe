"""Queue notifications in outbox tables for a separate sender to deliver. Reruns are idempotent."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.operators import messages
from netlens.operators.incidents import DEFAULT_PROJECT
from netlens.operators.messages import ConsoleLinkBuilder
from netlens.schemas import LONG, make_struct, string_fields
from netlens.sources.ledger import Ledger
from netlens.sources.payloads import parse_payloads

log = logging.getLogger(__name__)

ROUTED_MESSAGE_SCHEMA = make_struct(
    alert_id=LONG,
    **string_fields("destination", "alert_name", "threshold_level", "body"),
)
CARD_SCHEMA = make_struct(
    payload_id=LONG,
    **string_fields("title", "style", "severity_label", "threshold_label", "body"),
)
MALFORMED_MESSAGE_SCHEMA = make_struct(
    payload_id=LONG, **string_fields("defect", "body")
)


def get_routed_outbox(spark: SparkSession, path: str) -> Ledger:
    """Return the outbox table that ``queue_alerts`` writes to."""
    return Ledger(
        spark,
        path,
        ROUTED_MESSAGE_SCHEMA,
        ["alert_id", "destination"],
        folders_by=["destination"],
    )


def get_card_outbox(spark: SparkSession, path: str) -> Ledger:
    """Return the outbox table that ``queue_cards`` writes to."""
    return Ledger(spark, path, CARD_SCHEMA, ["payload_id"])


def queue_alerts(
    alerts: DataFrame,
    routes: DataFrame,
    outbox_path: str,
    link_builder: ConsoleLinkBuilder = ConsoleLinkBuilder(),
    project: str = DEFAULT_PROJECT,
) -> int:
    """Route alerts and queue their messages, partitioned by destination. Return the number of messages added."""
    outbox = get_routed_outbox(alerts.sparkSession, outbox_path)
    # Message bodies are much larger than alerts, so exclude already queued alerts before rendering.
    new_alerts = outbox.missing(
        messages.route_alerts(alerts, routes), outbox.id_range(alerts)
    )
    queued_count = outbox.append(
        messages.render_routed(new_alerts, project, link_builder)
    )
    log.info("queued %d messages in %s", queued_count, outbox_path)
    return queued_count


def ingest_webhook_messages(payloads: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse stored webhook messages into flat rows, quarantining bodies that are not JSON objects."""
    parsed = parse_payloads(
        payloads, ["alert_message"], messages.WEBHOOK_MESSAGE_SCHEMA
    )
    quarantine_table = Ledger(
        payloads.sparkSession, quarantine_path, MALFORMED_MESSAGE_SCHEMA, ["payload_id"]
    )
    malformed_count = quarantine_table.append_missing(
        parsed.filter(F.col("defect").isNotNull())
    )
    log.info("set aside %d broken messages in %s", malformed_count, quarantine_path)
    return messages.normalize_alerts(parsed)


def queue_cards(
    payloads: DataFrame,
    outbox_path: str,
    quarantine_path: str,
    link_builder: ConsoleLinkBuilder = ConsoleLinkBuilder(),
) -> int:
    """Queue an Adaptive Card for each valid webhook message. Return the number of cards added."""
    outbox = get_card_outbox(payloads.sparkSession, outbox_path)
    new_messages = outbox.missing(
        ingest_webhook_messages(payloads, quarantine_path), outbox.id_range(payloads)
    )
    queued_count = outbox.append(
        messages.render_adaptive_cards(new_messages, link_builder)
    )
    log.info("queued %d cards in %s", queued_count, outbox_path)
    return queued_count
