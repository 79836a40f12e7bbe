"""Test the alert and tracker change streams against a sequential reference model, using synthetic data."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from netlens.jobs.incident_sync import IncidentStore
from netlens.operators.incident_spans import CHANGE_SCHEMA, SPAN_SCHEMA
from netlens.schemas import ALERTS
from netlens.sources.memory import JobStateStore
from netlens.streaming.running import StreamSettings, stream_table
from netlens.streaming.tracked_incidents import stream_tracked_incidents
from tests.plain import EPOCH, IP_COLUMNS
from tests.support import ago, to_multiset, table


class IncidentStreamHarness:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.store = IncidentStore(spark, str(folder / "store"))
        self.settings = StreamSettings(
            str(folder / "checkpoint"), until_done=True, batches_per_compaction=2
        )

    def deliver(self, alerts, changes):
        sources = []
        for name, schema, rows in (
            ("alerts", ALERTS, alerts),
            ("changes", CHANGE_SCHEMA, changes),
        ):
            table(self.spark, schema, rows).write.mode("append").parquet(
                str(self.folder / name)
            )
            sources.append(stream_table(self.spark, str(self.folder / name), schema))
        stream_tracked_incidents(
            *sources, self.store.path, self.settings
        ).awaitTermination()

    def remembered(self):
        return sorted(
            row.issue_key
            for row in self.settings.memory(self.spark, SPAN_SCHEMA, project="IT")
            .rows()
            .collect()
        )


class ReferenceIncidentTracker:
    """Reference model that stores each incident's full change history and recomputes its state for every alert."""

    def __init__(self):
        self.changes, self.actions = defaultdict(list), []

    def state_at(self, key, timestamp):
        states = [
            change for change in self.changes[key] if change["changed_at"] <= timestamp
        ]
        return (
            states[-1]
            if states and states[-1]["is_open"] and states[-1]["project"] == "IT"
            else None
        )

    def handle(self, alert):
        fields = {"summary": alert["alert_name"]} | {
            column: alert[column] for column in IP_COLUMNS if alert[column]
        }
        states = {key: self.state_at(key, alert["ts"]) or {} for key in self.changes}
        matches = [
            key for key, state in states.items() if fields.items() <= state.items()
        ]
        self.actions += [(alert["alert_id"], key, "comment") for key in matches]
        if not matches:
            key = f"NEW-{alert['alert_id']}"
            self.changes[key].append(
                fields
                | {
                    "issue_key": key,
                    "project": "IT",
                    "changed_at": EPOCH,
                    "is_open": True,
                }
            )
            self.actions.append((alert["alert_id"], key, "open"))


def test_incident_changes_apply_at_event_time_despite_duplicates_and_crash(
    spark, tmp_path
):
    def fail_commit(*_, **__):
        raise RuntimeError("stopped")

    def random_alert_fields():
        return rng.choice(["Scan", "Flood"]), {
            column: rng.choice(["10.0.0.1", "10.0.0.2", None]) for column in IP_COLUMNS
        }

    rng = Random(4)
    harness = IncidentStreamHarness(spark, tmp_path)
    model = ReferenceIncidentTracker()
    sent_alerts = []
    sent_changes = []
    for day in (3, 2, 1):
        changes, alerts = [], []
        for hour in range(20, 0, -2):
            for key in rng.sample(sorted({*model.changes, "IT-1", "IT-2", "IT-3"}), 3):
                name, ip_fields = random_alert_fields()
                state = {
                    "project": rng.choice(["IT"] * 5 + ["OPS"]),
                    "is_open": rng.random() < 0.4,
                }
                state |= {"summary": name, **ip_fields}
                changes.append(
                    {"issue_key": key, "changed_at": ago(days=day, hours=hour), **state}
                )
                model.changes[key].append(changes[-1])
        for alert_id in range(len(sent_alerts), len(sent_alerts) + 60):
            name, ip_fields = random_alert_fields()
            fired_at = ago(days=day, hours=rng.randrange(60))
            alerts.append(
                {"alert_id": alert_id, "alert_name": name, "ts": fired_at, **ip_fields}
            )
            model.handle(alerts[-1])
        sent_alerts = sent_alerts + alerts
        sent_changes = sent_changes + changes
        batch = alerts[::-1] + rng.sample(sent_alerts, 20), changes[::-1] + rng.sample(
            sent_changes, 20
        )
        if day != 2:
            harness.deliver(*batch)
            continue
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(JobStateStore, "commit", fail_commit)
            harness.deliver(*batch)

    assert sorted(to_multiset(harness.store.outbox.read()).elements()) == sorted(
        model.actions
    )
    opened_keys = sorted(key for _, key, action in model.actions if action == "open")
    assert (
        sorted(row.issue_key for row in harness.store.incidents.read().collect())
        == opened_keys
    )
    still_open_keys = sorted(key for key in model.changes if model.state_at(key, ago()))
    assert harness.remembered() == still_open_keys and set(opened_keys) - set(
        still_open_keys
    )
