from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from netlens.cli import main
from netlens.jobs.incident_sync import IncidentReport, IncidentStore, sync_incidents
from netlens.plans.alerting import incident_stream
from netlens.schemas import ALERTS, INCIDENTS
from netlens.sources.ledger import Ledger
from netlens.sources.tables import read_table
from netlens.streaming import replay
from tests.support import ago, to_multiset, read_rows, table


def expected_ticket_actions(data_dir, at_alert_time):
    """Compute the expected ticket actions by processing alerts sequentially."""
    incidents_by_summary = defaultdict(list)
    actions = Counter()
    for incident in read_rows(data_dir, "incidents"):
        if incident["project"] == "IT":
            incidents_by_summary[incident["summary"]].append(incident)

    def is_open(incident, alert_ts):
        if "created" not in incident:
            return True
        not_done = incident["status_category"] != "Done"
        closed_later = (
            incident["closed_at"] is not None and incident["closed_at"] > alert_ts
        )
        return (
            incident["created"] <= alert_ts and (not_done or closed_later)
            if at_alert_time
            else not_done
        )

    for alert_id, alert in sorted(
        {alert["alert_id"]: alert for alert in read_rows(data_dir, "alerts")}.items()
    ):
        candidates = incidents_by_summary[
            "Alert" if alert["alert_name"] is None else alert["alert_name"]
        ]
        ip_cols = [col for col in ("client_ip", "server_ip") if alert[col]]
        matches = [
            i
            for i in candidates
            if all(alert[col] == i[col] != "-" for col in ip_cols)
            and is_open(i, alert["ts"])
        ]
        actions.update(
            (alert_id, incident["issue_key"], "comment") for incident in matches
        )
        if not matches:
            actions[alert_id, f"NEW-{alert_id}", "open"] += 1
            candidates.append(alert | {"issue_key": f"NEW-{alert_id}"})
    return actions


@pytest.mark.parametrize("at_alert_time", [False, True])
def test_overlapping_and_interrupted_runs_queue_actions_exactly_once(
    spark, awkward_data, tmp_path, monkeypatch, at_alert_time
):
    alerts_df, incidents_df = (
        read_table(spark, awkward_data, name) for name in ("alerts", "incidents")
    )
    store = IncidentStore(spark, str(tmp_path))
    original_append = Ledger.append

    def run_sync(max_alert_id):
        batch_df = alerts_df.filter(F.col("alert_id") <= max_alert_id)
        return sync_incidents(
            batch_df, incidents_df, store.path, at_alert_time=at_alert_time
        )

    def run_interrupted_sync(max_alert_id, failing_ledger):
        def append_or_crash(ledger, df):
            if ledger == failing_ledger:
                raise KeyboardInterrupt
            return original_append(ledger, df)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Ledger, "append", append_or_crash)
            run_sync(max_alert_id)

    run_sync(30)
    run_interrupted_sync(200, failing_ledger=store.outbox)
    run_interrupted_sync(300, failing_ledger=store.handled)
    run_sync(10_000)
    assert run_sync(10_000) == IncidentReport(incidents_opened=0, actions_queued=0)

    expected = expected_ticket_actions(awkward_data, at_alert_time)
    assert to_multiset(store.outbox.read()) == expected
    assert to_multiset(store.incidents.read().select("issue_key")) == Counter(
        (key,) for _, key, action in expected if action == "open"
    )


def test_stream_command_does_not_split_delivery_of_over_1000_files(
    spark, sample_data, tmp_path
):
    alerts = pq.read_table(f"{sample_data}/alerts.parquet").sort_by(
        [("alert_id", "descending")]
    )
    (tmp_path / "arrivals" / "delivery").mkdir(parents=True)
    for part in range(1100):
        pq.write_table(
            alerts[part::1100], tmp_path / "arrivals" / "delivery" / f"{part}.parquet"
        )
    path_args = [
        f"--{name}={tmp_path / name}" for name in ("arrivals", "store", "checkpoint")
    ]
    main(["stream-incidents", f"--data={sample_data}", *path_args, "--until-done"])
    assert to_multiset(
        IncidentStore(spark, str(tmp_path / "store")).outbox.read()
    ) == expected_ticket_actions(sample_data, True)


def test_replay_runs_one_micro_batch_per_delivery(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "spread", lambda df: df.repartition(40))
    monkeypatch.setattr(replay, "new_folder", lambda *_: str(tmp_path))
    assert to_multiset(incident_stream(spark, awkward_data)) == expected_ticket_actions(
        awkward_data, True
    )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 2


def test_opened_incident_can_be_closed_in_tracker(spark, tmp_path):
    store = IncidentStore(spark, str(tmp_path))

    def run_sync(alert_ids, tracker_incidents):
        alerts_df = table(
            spark,
            ALERTS,
            ({"alert_id": n, "ts": ago(), "client_ip": "10.0.0.1"} for n in alert_ids),
        )
        sync_incidents(
            alerts_df,
            table(spark, INCIDENTS, tracker_incidents),
            store.path,
            project="SEC",
        )

    run_sync([1, 2], [])
    opened_incidents = store.incidents.read().toArrow().to_pylist()
    incident_details = to_multiset(
        store.incidents.read().select("project", "summary", "client_ip", "server_ip")
    )
    assert incident_details == {("SEC", "Alert", "10.0.0.1", "-"): 1}
    run_sync([1, 2, 3], [opened_incidents[0] | {"status_category": "Done"}])
    assert set(to_multiset(store.outbox.read())) == {
        (1, "NEW-1", "open"),
        (2, "NEW-1", "comment"),
        (3, "NEW-3", "open"),
    }
