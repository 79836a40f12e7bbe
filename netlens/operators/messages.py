"""Notifications: normalize webhook messages, build console links, and render chat, card and ticket bodies.

Templates are nested dicts with columns as leaves. They compile to a single string concatenation, so rendering
needs neither Python workers nor a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName, column, fill_null, recode
from netlens.functions.json_values import render_json
from netlens.functions.text import concat_parts, is_filled, percent_encode
from netlens.functions.times import format_iso_time
from netlens.operators.checks import SEVERITIES
from netlens.operators.lookup import Lookup
from netlens.schemas import LONG, TEXT, make_struct, string_fields

CHAT, CARD, TICKET = "chat", "card", "ticket"
# Display placeholders for a missing alert name, rule type, or any other field.
UNNAMED_ALERT = "Alert"
NO_RULE_TYPE = "n/a"
MISSING = "-"

THRESHOLD_LEVELS = ("Critical", "Major", "Minor")
# Adaptive Cards container styles, keyed by lowercase severity.
CARD_STYLES = {
    "critical": "attention",
    "high": "attention",
    "medium": "warning",
    "low": "good",
}
PLAIN_CARD_STYLE = "emphasis"

CHAT_FIELDS = {
    "time_text": "Fired at",
    "client_ip": "Client",
    "threshold_level": "Level",
    "server_ip": "Server",
}
ENDPOINT_DETAILS = {"client_ip": "Client address", "server_ip": "Server address"}
ATTACK_DETAILS = {
    "mitre_tactic": "Attack tactic",
    "mitre_technique": "Attack technique",
    "mitre_id": "Technique id",
}

WEBHOOK_MESSAGE_SCHEMA = make_struct(
    **string_fields(
        "id", "name", "ruleType", "severity", "alertFlagThresholdLevel", "timestamp"
    ),
    unixTimestamp=LONG,
    clientIp=make_struct(addressString=TEXT),
    serverIp=make_struct(addressString=TEXT),
    **string_fields("mitreTactic", "mitreTechnique", "mitreId"),
)


@dataclass(frozen=True)
class ConsoleLinkBuilder:
    """Builds alert console links by appending a URL-encoded filter to ``base_url``."""

    base_url: str = "https://console.example/alerts?q="

    def alert_url(self, alert_id: ColumnOrName = "alert_id") -> Column:
        return self._link(concat_parts('id = "', column(alert_id), '"'))

    def related_url(self) -> Column:
        """Build a link to alerts with the same name and, where present, the same client and server IPs."""
        address_clauses = (
            F.when(
                is_filled(ip_column),
                concat_parts(f' and {field} = "', F.col(ip_column), '"'),
            ).otherwise("")
            for ip_column, field in (
                ("client_ip", "clientIp"),
                ("server_ip", "serverIp"),
            )
        )
        return self._link(
            concat_parts(
                'alertName = "', fill_null("alert_name", ""), '"', *address_clauses
            )
        )

    def _link(self, condition: Column) -> Column:
        return concat_parts(self.base_url, percent_encode(condition))


def alert_links(
    alerts: DataFrame, console: ConsoleLinkBuilder = ConsoleLinkBuilder()
) -> DataFrame:
    """Add the ``alert_url`` and ``related_url`` console links to each alert."""
    return alerts.withColumns(
        {"alert_url": console.alert_url(), "related_url": console.related_url()}
    )


def add_display_columns(
    alerts: DataFrame, console: ConsoleLinkBuilder = ConsoleLinkBuilder()
) -> DataFrame:
    """Add ``title``, ``time_text`` and links for the templates, and fill null display values with placeholders."""
    display_columns = (
        "severity",
        "threshold_level",
        *ENDPOINT_DETAILS,
        *ATTACK_DETAILS,
    )
    return alert_links(alerts, console).withColumns(
        {
            "title": fill_null("alert_name", UNNAMED_ALERT),
            "rule_type": fill_null("rule_type", NO_RULE_TYPE),
            "time_text": format_iso_time("ts"),
            **{name: fill_null(name, MISSING) for name in display_columns},
        }
    )


def normalize_alerts(messages: DataFrame) -> DataFrame:
    """Flatten payloads parsed with ``WEBHOOK_MESSAGE_SCHEMA``, dropping malformed ones. Defaults replace only nulls."""

    def extract_field(path: str, name: str, default: str = MISSING) -> Column:
        return fill_null(f"parsed.{path}", default).alias(name)

    return messages.filter(F.col("defect").isNull()).select(
        "payload_id",
        F.col("parsed.id").alias("message_id"),
        extract_field("name", "title", UNNAMED_ALERT),
        extract_field("ruleType", "rule_type", NO_RULE_TYPE),
        F.coalesce(
            "parsed.timestamp", F.col("parsed.unixTimestamp").cast("string")
        ).alias("time_text"),
        extract_field("severity", "severity"),
        extract_field("alertFlagThresholdLevel", "threshold_level"),
        extract_field("clientIp.addressString", "client_ip"),
        extract_field("serverIp.addressString", "server_ip"),
        extract_field("mitreTactic", "mitre_tactic"),
        extract_field("mitreTechnique", "mitre_technique"),
        extract_field("mitreId", "mitre_id"),
    )


def label_severity(alerts: DataFrame) -> DataFrame:
    """Add the card ``style`` and canonical labels for recognized severities and threshold levels."""
    severity = F.lower("severity")
    level = F.lower("threshold_level")
    return alerts.withColumns(
        {
            "style": recode(severity, CARD_STYLES, PLAIN_CARD_STYLE),
            "severity_label": recode(
                severity, {name.lower(): name for name in SEVERITIES}, MISSING
            ),
            "threshold_label": recode(
                level, {name.lower(): name for name in THRESHOLD_LEVELS}, MISSING
            ),
        }
    )


def _chat_header() -> Column:
    return concat_parts(F.col("rule_type"), " Alert: ", F.col("title"))


def _chat_body() -> Column:
    def to_plain_text(text: Column | str) -> dict:
        """Wrap text as plain text to prevent markup injection, since the traffic's sender partly controls it."""
        return {"type": "plain_text", "text": text}

    fields = [
        to_plain_text(concat_parts(f"{label}\n", F.col(name)))
        for name, label in CHAT_FIELDS.items()
    ]
    button = {
        "type": "button",
        "text": to_plain_text("Open the alert"),
        "url": F.col("alert_url"),
    }
    blocks = [
        {"type": "header", "text": to_plain_text(_chat_header())},
        {"type": "section", "fields": fields},
        {"type": "divider"},
        {
            "type": "context",
            "elements": [to_plain_text(concat_parts("Severity: ", F.col("severity")))],
        },
        {"type": "actions", "elements": [button]},
    ]
    return render_json({"blocks": blocks})


def _card_body() -> Column:
    label = F.col("threshold_label")
    raw_level = F.col("threshold_level")
    facts = {
        "Fired at": fill_null("time_text", MISSING),
        "Level": F.when(label == raw_level, label).otherwise(
            concat_parts(label, " (sent as ", raw_level, ")")
        ),
        "Client": F.col("client_ip"),
        "Server": F.col("server_ip"),
    }
    subtitle = concat_parts(
        "Severity ", F.col("severity_label"), ", rule type ", F.col("rule_type")
    )
    banner = [
        {"type": "TextBlock", "text": F.col("title"), "style": "heading", "wrap": True},
        {"type": "TextBlock", "text": subtitle, "wrap": True},
    ]
    return render_json(
        {
            "type": "AdaptiveCard",
            "version": "1.5",
            "body": [
                {"type": "Container", "style": F.col("style"), "items": banner},
                {
                    "type": "FactSet",
                    "facts": [
                        {"title": title, "value": value}
                        for title, value in facts.items()
                    ],
                },
            ],
            "actions": [
                {
                    "type": "Action.OpenUrl",
                    "title": "Open the alert",
                    "url": F.col("alert_url"),
                }
            ],
        }
    )


def _document(*content: dict) -> dict:
    return {"type": "doc", "version": 1, "content": list(content)}


def _paragraph(text: Column | str, link: str | None = None) -> dict:
    marks = (
        {"marks": [{"type": "link", "attrs": {"href": F.col(link)}}]} if link else {}
    )
    return {"type": "paragraph", "content": [{"type": "text", "text": text, **marks}]}


def _table_row(cell_type: str, *cells: Column | str) -> dict:
    return {
        "type": "tableRow",
        "content": [
            {"type": cell_type, "content": [_paragraph(cell)]} for cell in cells
        ],
    }


def _ticket_details(detailed: bool) -> dict[str, str]:
    return {**ENDPOINT_DETAILS, **(ATTACK_DETAILS if detailed else {})}


def _ticket_body(project: str, detailed: bool = True) -> Column:
    rows = [
        _table_row("tableCell", label, F.col(name))
        for name, label in _ticket_details(detailed).items()
    ]
    content = [
        _paragraph(concat_parts("Fired at ", F.col("time_text"), ".")),
        _paragraph(
            concat_parts(
                "Level ",
                F.col("threshold_level"),
                ", severity ",
                F.col("severity"),
                ".",
            )
        ),
        {
            "type": "table",
            "content": [_table_row("tableHeader", "Detail", "Value"), *rows],
        },
        _paragraph("Open the alert", link="alert_url"),
    ]
    if detailed:
        content.append(_paragraph("Find related alerts", link="related_url"))
    fields = {
        "project": {"key": project},
        "summary": F.col("title"),
        "issuetype": {"name": "Incident"},
        "labels": ["security"],
        "clientIp": F.col("client_ip"),
        "serverIp": F.col("server_ip"),
        "description": _document(*content),
    }
    return render_json({"fields": fields})


def render_chat_blocks(
    alerts: DataFrame, console: ConsoleLinkBuilder = ConsoleLinkBuilder()
) -> DataFrame:
    """Render a chat message for each alert, with its ``header``, four ``field_values`` and ``body``."""
    return add_display_columns(alerts, console).select(
        "alert_id",
        _chat_header().alias("header"),
        F.array(*CHAT_FIELDS).alias("field_values"),
        _chat_body().alias("body"),
    )


def render_adaptive_cards(
    messages: DataFrame, console: ConsoleLinkBuilder = ConsoleLinkBuilder()
) -> DataFrame:
    """Render an Adaptive Card for each normalized webhook message, styled by severity."""
    enriched = label_severity(messages).withColumn(
        "alert_url", console.alert_url(fill_null("message_id", ""))
    )
    body = _card_body().alias("body")
    return enriched.select(
        "payload_id", "title", "style", "severity_label", "threshold_label", body
    )


def render_incidents(
    alerts: DataFrame,
    project: str,
    console: ConsoleLinkBuilder = ConsoleLinkBuilder(),
    detailed: bool = True,
) -> DataFrame:
    """Render a ticket for each alert. ``detailed=False`` omits the MITRE ATT&CK fields and the related alerts link."""
    return add_display_columns(alerts, console).select(
        "alert_id",
        F.col("title").alias("summary"),
        "time_text",
        F.array(*_ticket_details(detailed)).alias("details"),
        _ticket_body(project, detailed).alias("body"),
    )


def render_comments(
    matches: DataFrame, console: ConsoleLinkBuilder = ConsoleLinkBuilder()
) -> DataFrame:
    """Render an incident comment reporting a recurring alert for each ``(alert_id, issue_key, ts)`` row."""
    notice = _paragraph(
        concat_parts("The alert fired again at ", F.col("time_text"), ".")
    )
    body = render_json(
        {"body": _document(notice, _paragraph("Open the alert", link="alert_url"))}
    )
    enriched = matches.withColumns(
        {"time_text": format_iso_time("ts"), "alert_url": console.alert_url()}
    ).drop("ts")
    return enriched.withColumn("body", body)


def route_alerts(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Join alerts to routes on name and threshold level, returning one row per distinct alert and ``destination``."""
    valid_routes = routes.filter(
        F.col("destination").isin(CHAT, CARD, TICKET)
    ).distinct()
    return (
        Lookup(valid_routes, ["alert_name", "threshold_level"])
        .attach(alerts, how="inner")
        .distinct()
    )


def render_routed(
    routed_alerts: DataFrame,
    project: str,
    console: ConsoleLinkBuilder = ConsoleLinkBuilder(),
) -> DataFrame:
    """Render each routed alert using the template for its destination."""
    bodies = {CHAT: _chat_body(), CARD: _card_body(), TICKET: _ticket_body(project)}
    return label_severity(add_display_columns(routed_alerts, console)).select(
        "alert_id",
        "destination",
        "alert_name",
        "threshold_level",
        recode("destination", bodies).alias("body"),
    )
