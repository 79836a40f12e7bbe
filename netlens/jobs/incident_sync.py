"""Convert alerts to incidents and comments, and queue them in an outbox for separate delivery to the issue tracker."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from netlens.operators.endpoints import ENDPOINTS
from netlens.operators.incidents import (
    ACTION_SCHEMA,
    DEFAULT_PROJECT,
    OPENED_INCIDENT_SCHEMA,
    IncidentMatcher,
    merge_opened_incidents,
)
from netlens.schemas import LONG, make_struct
from netlens.sources.ledger import Ledger

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncidentStore:
    """A directory of tables for incidents opened from alerts, the action outbox, and processed alert IDs."""

    spark: SparkSession
    path: str

    @property
    def incidents(self) -> Ledger:
        return Ledger(
            self.spark, f"{self.path}/incidents", OPENED_INCIDENT_SCHEMA, ["issue_key"]
        )

    @property
    def outbox(self) -> Ledger:
        return Ledger(
            self.spark, f"{self.path}/outbox", ACTION_SCHEMA, ["alert_id", "issue_key"]
        )

    @property
    def handled(self) -> Ledger:
        return Ledger(
            self.spark, f"{self.path}/handled", make_struct(alert_id=LONG), ["alert_id"]
        )


@dataclass(frozen=True)
class IncidentReport:
    """Counts of the rows added by one run."""

    incidents_opened: int
    actions_queued: int


def sync_incidents(
    alerts: DataFrame,
    tracker_incidents: DataFrame,
    store_path: str,
    project: str = DEFAULT_PROJECT,
    at_alert_time: bool = False,
) -> IncidentReport:
    """Open incidents and queue actions for unprocessed alerts, given the issue tracker's existing incidents.

    Incidents are written first, then actions, and alerts are marked as handled last. A rerun after an interruption
    derives the same incidents and actions from the same alerts and appends only the missing ones.
    """
    store = IncidentStore(alerts.sparkSession, store_path)
    alert_id_range = store.handled.id_range(alerts)
    if alert_id_range is not None:
        alerts = store.handled.missing(
            alerts.select("alert_id", "ts", "alert_name", *ENDPOINTS).distinct(),
            alert_id_range,
        )
    matcher = IncidentMatcher(alerts, project, at_alert_time)
    opened_count = store.incidents.append_missing(
        matcher.new_incidents(
            merge_opened_incidents(tracker_incidents, store.incidents.read())
        )
    )
    queued_count = store.outbox.append_missing(
        matcher.actions(
            merge_opened_incidents(tracker_incidents, store.incidents.read())
        ),
        alert_id_range,
    )
    store.handled.append(matcher.alerts)
    report = IncidentReport(opened_count, queued_count)
    log.info("synced incidents in %s: %s", store_path, report)
    return report
