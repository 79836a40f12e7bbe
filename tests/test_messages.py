import json
from urllib.parse import quote

import pytest

from netlens.jobs.alert_outbox import queue_alerts, queue_cards
from netlens.operators.messages import ConsoleLinkBuilder
from netlens.plans import alerting
from netlens.sources.stored_lookups import parse_alert_routes
from netlens.sources.tables import read_table
from tests.support import to_dicts, run_reference_query, read_rows

DETAIL_FIELDS = (
    "client_ip",
    "server_ip",
    "mitre_tactic",
    "mitre_technique",
    "mitre_id",
)


def value_or_default(value, default="-"):
    return default if value is None else value


def extract_strings(node):
    if isinstance(node, dict | list):
        return [
            text
            for child in (node.values() if isinstance(node, dict) else node)
            for text in extract_strings(child)
        ]
    return [node] if isinstance(node, str) else []


def contains_values(node, *values):
    texts = extract_strings(node)
    return all(any(value in text for text in texts) for value in values)


@pytest.fixture
def alerts(any_data):
    """Return alerts keyed by ID, enriched with their links and a formatted timestamp."""
    links = {
        row["alert_id"]: row
        for row in to_dicts(run_reference_query("alert_links", any_data))
    }
    return {
        alert["alert_id"]: alert
        | links[alert["alert_id"]]
        | {"time_text": f"{alert['ts']:%Y-%m-%dT%H:%M:%SZ}"}
        for alert in read_rows(any_data, "alerts")
    }


def actions(data_dir, action_type):
    rows = to_dicts(run_reference_query("incident_sync", data_dir))
    return sorted(
        (row["alert_id"], row["issue_key"])
        for row in rows
        if row["action"] == action_type
    )


def test_chat_messages(spark, any_data, alerts):
    rows = to_dicts(alerting.alert_chat_blocks(spark, any_data))
    assert sorted(row["alert_id"] for row in rows) == sorted(alerts)
    for row in rows:
        alert, blocks = alerts[row["alert_id"]], json.loads(row["body"])["blocks"]
        assert (
            row["header"]
            == f"{value_or_default(alert['rule_type'], 'n/a')} Alert: {value_or_default(alert['alert_name'], 'Alert')}"
        )
        fields = ("time_text", "client_ip", "threshold_level", "server_ip")
        assert row["field_values"] == [value_or_default(alert[name]) for name in fields]
        assert [block["type"] for block in blocks] == [
            "header",
            "section",
            "divider",
            "context",
            "actions",
        ]
        assert contains_values(blocks[0], row["header"])
        assert all(
            contains_values(field, value)
            for field, value in zip(
                blocks[1]["fields"], row["field_values"], strict=True
            )
        )
        assert [button["url"] for button in blocks[4]["elements"]] == [
            alert["alert_url"]
        ]


def test_cards(spark, any_data):
    messages = {
        row["payload_id"]: row
        for row in to_dicts(run_reference_query("alert_message_normalize", any_data))
    }
    styles = {
        "Critical": "attention",
        "High": "attention",
        "Medium": "warning",
        "Low": "good",
        "Info": "emphasis",
    }
    rows = to_dicts(alerting.alert_cards(spark, any_data))
    assert sorted(row["payload_id"] for row in rows) == sorted(messages)
    for row in rows:
        message, card = messages[row["payload_id"]], json.loads(row["body"])
        severity = message["severity"].capitalize()
        level = message["threshold_level"].capitalize()
        assert row["severity_label"] == (severity if severity in styles else "-")
        assert row["threshold_label"] == (
            level if level in ("Critical", "Major", "Minor") else "-"
        )
        assert (card["type"], card["version"], row["title"]) == (
            "AdaptiveCard",
            "1.5",
            message["title"],
        )
        assert (
            card["body"][0]["style"] == row["style"] == styles.get(severity, "emphasis")
        )
        assert message["title"] in extract_strings(card["body"][0])
        assert contains_values(
            card["body"][0], row["severity_label"], message["rule_type"]
        )
        assert contains_values(card, message["time_text"] or "", row["threshold_label"])
        assert contains_values(card, message["client_ip"], message["server_ip"])
        link = ConsoleLinkBuilder.base_url + quote(
            f'id = "{message["message_id"] or ""}"', safe=""
        )
        assert [action["url"] for action in card["actions"]] == [link]


def test_routing(spark, any_data, alerts):
    body_keys = {"chat": "blocks", "card": "actions", "ticket": "fields"}
    routes = [
        row["cells"]
        for row in read_rows(any_data, "lookup_rows")
        if row["lookup_name"] == "routes"
    ]
    expected = {
        (alert_id, route[1])
        for alert_id, alert in alerts.items()
        for route in routes
        if None not in (alert["alert_name"], alert["threshold_level"])
        if alert["threshold_level"] in route[2:]
        and route[0] == alert["alert_name"]
        and route[1] in body_keys
    }
    rows = to_dicts(alerting.alert_outbox(spark, any_data))
    assert sorted((row["alert_id"], row["destination"]) for row in rows) == sorted(
        expected
    )
    for row in rows:
        alert, body = alerts[row["alert_id"]], json.loads(row["body"])
        assert (row["alert_name"], row["threshold_level"]) == (
            alert["alert_name"],
            alert["threshold_level"],
        )
        assert body_keys[row["destination"]] in body
        assert contains_values(
            body, alert["alert_name"], alert["threshold_level"], alert["alert_url"]
        )
        assert contains_values(body, alert["client_ip"] or "", alert["server_ip"] or "")


def test_rerun_queues_only_missing_messages(spark, sample_data, tmp_path):
    alerts_df, lookups_df, payloads_df = (
        read_table(spark, sample_data, t)
        for t in ("alerts", "lookup_rows", "saved_payloads")
    )
    outbox_path, cards_path, quarantine_path = (
        str(tmp_path / name) for name in ("outbox", "cards", "broken")
    )
    batches = (alerts_df.filter("alert_id < 900"), alerts_df, alerts_df)
    counts = [
        queue_alerts(batch_df, parse_alert_routes(lookups_df), outbox_path)
        for batch_df in batches
    ]
    assert counts[0] > 0 and counts[1] > 0 and counts[2] == 0
    assert spark.read.parquet(outbox_path).select(
        "alert_id", "destination"
    ).distinct().count() == sum(counts)
    assert len(list((tmp_path / "outbox").glob("destination=*"))) == 3

    queued_count, rerun_count = (
        queue_cards(payloads_df, cards_path, quarantine_path) for _ in range(2)
    )
    assert rerun_count == 0
    assert (
        queued_count + spark.read.parquet(quarantine_path).count()
        == payloads_df.filter("kind = 'alert_message'").count()
    )
