"""Deduplicate alerts into incidents.

The result is equivalent to processing alerts sequentially in ``alert_id`` order. An alert comments on every open
incident that matches its name and whichever addresses it specifies. If none matches, it opens a new incident, which
later alerts can match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import all_of, any_of, fill_null
from netlens.functions.text import concat_parts, empty_to_null
from netlens.functions.times import utc_date
from netlens.operators.endpoints import (
    ENDPOINTS,
    to_endpoint_pattern,
    explode_endpoint_patterns,
)
from netlens.operators.lookup import HotKeyLookup
from netlens.operators.messages import MISSING, UNNAMED_ALERT
from netlens.operators.sets import union_relaxed
from netlens.schemas import INCIDENTS, LONG, TEXT, extend_schema, make_struct
from netlens.workspace import checkpoint, observe_metrics

OPEN, COMMENT = "open", "comment"
TO_DO, DONE = "To Do", "Done"
DEFAULT_PROJECT = "IT"

OPENED_INCIDENT_SCHEMA = extend_schema(INCIDENTS, opened_by=LONG)
ACTION_SCHEMA = make_struct(alert_id=LONG, issue_key=TEXT, action=TEXT)

_MATCH_KEY = ("summary", *ENDPOINTS)
_DAILY_MATCH_KEY = (*_MATCH_KEY, "day")
_ALL_DAYS_SENTINEL = 2**31 - 1


class IncidentMatcher:
    """Matches one batch of alerts against the incidents of a project.

    By default an incident is open unless it is done. With ``at_alert_time`` it must have been open when the alert
    fired, which suits streaming or replay. Incidents opened by an alert store its id in ``opened_by`` and are visible
    to all alerts with a greater id.
    """

    def __init__(
        self,
        alerts: DataFrame,
        project: str = DEFAULT_PROJECT,
        at_alert_time: bool = False,
    ) -> None:
        keyed_alerts = alerts.select(
            "alert_id",
            "ts",
            fill_null("alert_name", UNNAMED_ALERT).alias("summary"),
            *ENDPOINTS,
        )
        day = _day("ts")
        keyed_alerts, day_range = observe_metrics(
            to_endpoint_pattern(keyed_alerts).distinct(),
            first=F.min(day),
            last=F.max(day),
        )
        self.project = project
        self.at_alert_time = at_alert_time
        self.alerts = checkpoint(keyed_alerts)
        self._first_day, self._last_day = (
            F.lit(day_range.get[bound] or 0) for bound in ("first", "last")
        )

    def new_incidents(self, incidents: DataFrame) -> DataFrame:
        """Return the incidents opened by alerts that match no existing incident."""
        return self._openers(self._unmatched(incidents)).select(
            concat_parts("NEW-", F.col("alert_id")).alias("issue_key"),
            F.lit(self.project).alias("project"),
            "summary",
            F.lit(None).cast("string").alias("assignee"),
            F.lit("Open").alias("status"),
            F.lit(TO_DO).alias("status_category"),
            F.col("ts").alias("created"),
            F.lit(None).cast("timestamp").alias("closed_at"),
            *(
                fill_null(empty_to_null(endpoint), MISSING).alias(endpoint)
                for endpoint in ENDPOINTS
            ),
            F.col("alert_id").alias("opened_by"),
        )

    def comments(self, incidents: DataFrame) -> DataFrame:
        """Return ``(alert_id, issue_key, ts)`` for each match. ``incidents`` must include the newly opened ones."""
        incident_lookup = HotKeyLookup(self._listings(incidents), _DAILY_MATCH_KEY)
        matches = (
            incident_lookup.attach(self.alerts, join_key, "inner", provided=_is_open())
            for join_key in self._listing_keys()
        )
        return union_relaxed(matches).select("alert_id", "issue_key", "ts")

    def actions(self, incidents: DataFrame) -> DataFrame:
        """Return each alert's ``open`` row or ``comment`` rows. ``incidents`` must include the newly opened ones."""
        opened_incidents = incidents.select(
            F.col("opened_by").alias("alert_id"), "issue_key"
        )
        opened_in_batch = opened_incidents.join(self.alerts, "alert_id", "semi")
        comments = self.comments(incidents).drop("ts")
        return opened_in_batch.withColumn("action", F.lit(OPEN)).unionByName(
            comments.withColumn("action", F.lit(COMMENT))
        )

    def _unmatched(self, incidents: DataFrame) -> DataFrame:
        # Checking whether any incident matches only requires the earliest of those with the same end time.
        grouped_incidents = self._listings(incidents).groupBy(
            *_DAILY_MATCH_KEY, "until", F.isnull("opened_by").alias("tracked")
        )
        incident_lookup = HotKeyLookup(
            grouped_incidents.agg(
                F.min("opened_by").alias("opened_by"), F.min("since").alias("since")
            ),
            _DAILY_MATCH_KEY,
        )
        unmatched_alerts = self.alerts
        for join_key in self._listing_keys():
            unmatched_alerts = incident_lookup.attach(
                unmatched_alerts, join_key, "left_anti", provided=_is_open()
            )
        return unmatched_alerts

    def _openers(self, unmatched_alerts: DataFrame) -> DataFrame:
        """Return the alerts that open an incident.

        No iteration is needed because matching is transitive: if an alert matches an earlier unmatched alert, it
        also matches the incident that the earlier alert opened or matched. An alert therefore opens an incident
        exactly when it is the first unmatched alert that fits its own name and endpoint pattern.
        """
        original_endpoints = {
            f"own_{endpoint}": F.col(endpoint) for endpoint in ENDPOINTS
        }
        is_original_pattern = all_of(
            F.col(endpoint) == F.col(f"own_{endpoint}") for endpoint in ENDPOINTS
        )
        first_per_pattern = (
            _explode_incident_patterns(unmatched_alerts.withColumns(original_endpoints))
            .groupBy(*_MATCH_KEY)
            .agg(
                F.min("alert_id").alias("alert_id"),
                F.min_by("ts", "alert_id").alias("ts"),
                F.min_by(is_original_pattern, "alert_id").alias("opens"),
            )
        )
        # An alert with the literal address "missing" matches no incident, not even the one it opened.
        unmatchable_alerts = self.alerts.filter(
            any_of(F.col(endpoint) == MISSING for endpoint in ENDPOINTS)
        )
        return (
            first_per_pattern.filter("opens")
            .drop("opens")
            .unionByName(unmatchable_alerts)
        )

    def _listings(self, incidents: DataFrame) -> DataFrame:
        """Explode the project's incidents into lookup rows for each endpoint pattern that matches them.

        ``since`` and ``until`` bound the time an incident was open; null means unbounded. A closed incident gets rows
        only for the batch days on which it was open, so a recurring alert is not compared with its entire history.
        """
        if "opened_by" not in incidents.columns:
            incidents = incidents.withColumn("opened_by", F.lit(None).cast("long"))
        is_done = F.col("status_category") == DONE
        unbounded = F.lit(None).cast("timestamp")
        since = (
            F.when(F.isnull("opened_by"), F.col("created"))
            if self.at_alert_time
            else unbounded
        )
        until = F.when(is_done, F.col("closed_at")) if self.at_alert_time else unbounded
        first_day = F.greatest(_day(since), self._first_day)
        last_day = F.least(_day(until), self._last_day)
        days = F.when(~is_done, F.lit([_ALL_DAYS_SENTINEL])).when(
            until.isNotNull() & (first_day <= last_day), F.sequence(first_day, last_day)
        )
        project_incidents = incidents.filter(
            F.col("project") == self.project
        ).withColumn("day", F.explode(days))
        return _explode_incident_patterns(
            project_incidents.select(
                *_DAILY_MATCH_KEY,
                "issue_key",
                "opened_by",
                since.alias("since"),
                until.alias("until"),
            )
        )

    def _listing_keys(self) -> list[list[Column | str]]:
        """Return the join keys for unresolved incidents and, with ``at_alert_time``, closed ones on the alert's day."""
        days = (
            [F.lit(_ALL_DAYS_SENTINEL), _day("ts")]
            if self.at_alert_time
            else [F.lit(_ALL_DAYS_SENTINEL)]
        )
        return [[*_MATCH_KEY, day] for day in days]


def _day(timestamp: Column | str) -> Column:
    return F.unix_date(utc_date(timestamp))


def _is_open() -> Column:
    """Return the join condition that an incident is visible to the alert and open at its timestamp."""
    conditions = (
        F.col("opened_by") < F.col("alert_id"),
        F.col("since") <= F.col("ts"),
        F.col("until") > F.col("ts"),
    )
    return all_of(fill_null(condition, True) for condition in conditions)


def _explode_incident_patterns(incidents: DataFrame) -> DataFrame:
    return explode_endpoint_patterns(
        incidents.withColumns(
            {endpoint: F.nullif(endpoint, F.lit(MISSING)) for endpoint in ENDPOINTS}
        )
    )


def merge_opened_incidents(
    tracker_incidents: DataFrame, opened_incidents: DataFrame
) -> DataFrame:
    """Merge the tracker's incidents with those opened by alerts. The tracker's state takes precedence."""
    with_opened_by = tracker_incidents.select(*INCIDENTS.names).join(
        opened_incidents.select("issue_key", "opened_by"), "issue_key", "left"
    )
    return with_opened_by.unionByName(
        opened_incidents.join(tracker_incidents, "issue_key", "left_anti")
    )
