"""Queries that check every monitored host."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.times import TimeRange
from netlens.jobs.address_timeline import AddressTimeline
from netlens.jobs.host_poll import (
    get_hosts_to_check,
    resolve_group_overrides,
    poll_hosts,
    refresh_problems,
)
from netlens.jobs.service_history import ServiceHistory
from netlens.operators import checks, events, triggers
from netlens.operators.profiles import ProfileMatcher
from netlens.operators.scorecard import OVERRIDE_SCHEMA, CheckOptions
from netlens.operators.sets import literal_table
from netlens.operators.sliding_peers import SlidingProfilePeerCounter
from netlens.operators.subnets import PrivacyClassifier
from netlens.plans import AS_OF
from netlens.sources import check_replies, stored_lookups
from netlens.sources.tables import read_table, spread
from netlens.streaming import hosts as live
from netlens.streaming.flows import stream_service_history
from netlens.streaming.peer_polls import open_peer_poll_table, stream_peer_polls
from netlens.streaming.replay import split_into_batches, replay_table
from netlens.streaming.scorecard import StreamedChecks, poll_from_streams
from netlens.workspace import new_folder, write_through

EXTRA_ALERTS = ('Beacon-like "heartbeat" & retry',)
GROUP_SETTINGS = {
    "Core": {"alerts_minutes": 1440, "server_only": True, "ephemeral_ports": True},
    "Web servers": {"alerts_minutes": 1440},
    "Databases": {"services_minutes": 1440, "server_only": True},
    "App servers": {"profiles_minutes": 240},
    "Workstations": {"connections_minutes": 120},
    "Storage": {"ephemeral_ports": True},
}


def _privacy(spark: SparkSession, data_dir: str) -> PrivacyClassifier:
    return PrivacyClassifier(read_table(spark, data_dir, "subnet_lookup"))


def _load_profile_matcher(spark: SparkSession, data_dir: str) -> ProfileMatcher:
    return ProfileMatcher(
        stored_lookups.parse_traffic_profiles(
            read_table(spark, data_dir, "lookup_rows")
        )
    )


def _alerts_by_quarter_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.assign_tumbling_windows(
        read_table(spark, data_dir, "alerts"), checks.ALERT_LOOKBACK
    )


def _alerts_by_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.assign_sliding_windows(read_table(spark, data_dir, "alerts"))


def _flows_by_window(spark: SparkSession, data_dir: str, width: timedelta) -> DataFrame:
    return checks.assign_tumbling_windows(read_table(spark, data_dir, "flows"), width)


def host_scorecard(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Poll every host once, store its 33 alert, service, profile and connection items, and return them."""
    return poll_hosts(spark, data_dir, new_folder(spark, "host-items"), now)


def host_summarised_scorecard(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, loads: int = 2
) -> DataFrame:
    """Build port summaries in ``loads`` batches, then poll the same 33 items using only the last hour of raw flows."""
    history = ServiceHistory.create(spark, new_folder(spark, "service-history"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "flows"), "flow_id", loads
    ):
        history.add(batch)
    return poll_hosts(
        spark, data_dir, new_folder(spark, "host-items"), now, service_history=history
    )


def host_configured_poll(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    extra_alerts: Sequence[str] = EXTRA_ALERTS,
    group_settings: Mapping[str, Mapping[str, int | bool]] = GROUP_SETTINGS,
) -> DataFrame:
    """Poll every host with its host groups' lookback and flag overrides, adding items for ``extra_alerts``."""
    rows = [
        (group, *map(settings.get, OVERRIDE_SCHEMA.names[1:]))
        for group, settings in group_settings.items()
    ]
    group_overrides = literal_table(spark, OVERRIDE_SCHEMA, rows).withColumnRenamed(
        "host_ip", "host_group"
    )
    overrides = resolve_group_overrides(
        read_table(spark, data_dir, "mon_hosts"), group_overrides
    )
    options = CheckOptions(alert_names=(*checks.WATCHED_ALERTS, *extra_alerts))
    return poll_hosts(
        spark,
        data_dir,
        new_folder(spark, "host-items"),
        now,
        options=options,
        overrides=overrides,
    )


def host_triggers(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Evaluate triggers against each host's current alert counts, then store and return the open problems."""
    return refresh_problems(spark, data_dir, new_folder(spark, "host-problems"), now)


def host_drilldown(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """Index flows, alerts and IDS events by address, and return each problem host's timeline over ``lookback``."""
    flows, alerts, lines = (
        read_table(spark, data_dir, name) for name in ("flows", "alerts", "ids_log")
    )
    timeline = AddressTimeline.create(spark, new_folder(spark, "address-timeline"))
    timeline.add(flows, alerts, write_through(events.ingest_events(spread(lines))))
    return timeline.look_up(
        host_triggers(spark, data_dir, now), TimeRange.before(now, lookback)
    )


def host_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, acknowledged and false-positive alerts for the six watched rules, per host and 15-minute window."""
    return checks.count_alerts_by_rule(
        _alerts_by_quarter_hour(spark, data_dir), get_hosts_to_check(spark, data_dir)
    )


def host_alert_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent (alert name, severity) pairs per host and 15-minute window."""
    return checks.alert_breakdown(
        _alerts_by_quarter_hour(spark, data_dir), get_hosts_to_check(spark, data_dir)
    )


def host_severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise alerts by severity per host and 15-minute window, with a human-readable message."""
    return checks.severity_summary(host_alert_breakdown(spark, data_dir))


def host_active_services(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the ports and applications that each host served in the last seven days."""
    flows = read_table(
        spark, data_dir, "flows", TimeRange.before(now, checks.SERVICE_LOOKBACK)
    )
    applications = stored_lookups.applications(
        read_table(spark, data_dir, "lookup_rows")
    )
    return checks.active_services(
        flows, applications, get_hosts_to_check(spark, data_dir)
    )


def host_profile_peer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count public and private peers per host and hour, split by whether they match a traffic profile."""
    profiles = _load_profile_matcher(spark, data_dir)
    flows = _flows_by_window(spark, data_dir, checks.PROFILE_LOOKBACK)
    return checks.profile_peer_counts(
        flows, profiles, _privacy(spark, data_dir), get_hosts_to_check(spark, data_dir)
    )


def host_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct private and public peers, inbound and outbound, per host and 30-minute window."""
    flows = _flows_by_window(spark, data_dir, checks.CONNECTION_LOOKBACK)
    return checks.connection_counts(
        flows, _privacy(spark, data_dir), get_hosts_to_check(spark, data_dir)
    )


def host_inbound_by_first_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct clients per host and 30-minute window, all as private or public based on the first client."""
    flows = _flows_by_window(spark, data_dir, checks.CONNECTION_LOOKBACK)
    return checks.inbound_by_first_client(
        flows, _privacy(spark, data_dir), get_hosts_to_check(spark, data_dir)
    )


def host_external_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each host's distinct external clients over the trailing hour, at every five-minute poll."""
    flows = read_table(spark, data_dir, "flows")
    return checks.unique_external_peers(
        flows, _privacy(spark, data_dir), get_hosts_to_check(spark, data_dir)
    )


def host_rolling_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts per host and rule over the trailing 15 minutes, at every five-minute poll."""
    counts = checks.count_alerts(
        _alerts_by_poll(spark, data_dir),
        get_hosts_to_check(spark, data_dir),
        "alert_name",
    )
    return counts.select(
        "host_ip", "alert_name", F.col("window_end").alias("poll_time"), "alert_count"
    )


def host_problem_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, peak count and recovery time of each host's alert trigger episodes."""
    counts = checks.count_alerts(
        _alerts_by_poll(spark, data_dir), get_hosts_to_check(spark, data_dir)
    )
    return triggers.find_problem_episodes(counts)


def host_stream_alert_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's rolling alert counts and trigger level at every poll, using a streaming query."""
    path = new_folder(spark, "alert-levels")
    start_query = partial(
        live.stream_alert_levels, hosts=get_hosts_to_check(spark, data_dir), path=path
    )
    replay_table(spark, data_dir, "alerts", "alert_id", start_query)
    return live.open_alert_level_table(spark, path).read()


def host_stream_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct private and public peers per host and 30-minute window, using a streaming query."""
    path = new_folder(spark, "connections")
    privacy = _privacy(spark, data_dir)
    hosts = get_hosts_to_check(spark, data_dir)
    start_query = partial(
        live.stream_connections, privacy=privacy, hosts=hosts, path=path
    )
    replay_table(spark, data_dir, "flows", "flow_id", start_query)
    return live.open_connection_table(spark, path).read()


def host_stream_peer_polls(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Stream flows to count each host's distinct peers over the trailing 30 minutes, at every five-minute poll.

    Each active period ends with a row of zeros. The archive is replayed in event-time order, so no flows arrive late.
    """
    path = new_folder(spark, "peer-polls")
    privacy = _privacy(spark, data_dir)
    hosts = get_hosts_to_check(spark, data_dir)
    start_query = partial(stream_peer_polls, privacy=privacy, hosts=hosts, path=path)
    replay_table(spark, data_dir, "flows", F.unix_seconds("ts"), start_query, batches)
    return open_peer_poll_table(spark, path).read()


def host_stream_profile_polls(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Count each host's peers with and without a profile match over the trailing hour, at every five-minute poll.

    A streaming query updates the eight counts. Each active period ends with a row of zeros.
    """
    path = new_folder(spark, "profile-polls")
    peer_counter = SlidingProfilePeerCounter(
        profiles=_load_profile_matcher(spark, data_dir)
    )
    privacy = _privacy(spark, data_dir)
    hosts = get_hosts_to_check(spark, data_dir)
    start_query = partial(
        stream_peer_polls, privacy=privacy, hosts=hosts, path=path, polls=peer_counter
    )
    replay_table(spark, data_dir, "flows", F.unix_seconds("ts"), start_query, batches)
    return open_peer_poll_table(spark, path).read()


def host_streamed_scorecard(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, batches: int = 1
) -> DataFrame:
    """Stream flows into port summaries and sliding peer counts, then poll all 33 items without reading raw flows."""
    streamed_checks = StreamedChecks(
        *(
            new_folder(spark, name)
            for name in ("service-history", "peer-polls", "profile-polls")
        )
    )
    start_peer_query = partial(
        stream_peer_polls,
        privacy=_privacy(spark, data_dir),
        hosts=get_hosts_to_check(spark, data_dir),
    )
    for start_query in (
        partial(
            stream_service_history,
            history=ServiceHistory.create(spark, streamed_checks.services_path),
        ),
        partial(start_peer_query, path=streamed_checks.connections_path),
        partial(
            start_peer_query,
            path=streamed_checks.profiles_path,
            polls=SlidingProfilePeerCounter(
                profiles=_load_profile_matcher(spark, data_dir)
            ),
        ),
    ):
        replay_table(
            spark, data_dir, "flows", F.unix_seconds("ts"), start_query, batches
        )
    return poll_from_streams(
        spark, data_dir, streamed_checks, new_folder(spark, "host-items"), now
    )


def host_service_changes(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF, batches: int = 3
) -> DataFrame:
    """Use streamed summaries to find ports added to or removed from each host's seven-day list, per poll to ``now``."""
    history = ServiceHistory.create(spark, new_folder(spark, "service-history"))
    replay_table(
        spark,
        data_dir,
        "flows",
        "flow_id",
        partial(stream_service_history, history=history),
        batches,
    )
    return history.changes(get_hosts_to_check(spark, data_dir), until=now)


def check_result_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one value per item from each saved check reply, using fallback values for failed checks."""
    return check_replies.extract_check_values(
        spread(read_table(spark, data_dir, "saved_payloads"))
    )


def check_result_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the problems raised by each host's latest saved alert check, using per-host thresholds."""
    latest_replies = check_replies.get_latest_replies(
        read_table(spark, data_dir, "saved_payloads"), check_replies.ALERT_CHECK
    )
    thresholds = stored_lookups.parse_host_thresholds(
        read_table(spark, data_dir, "lookup_rows")
    )
    rules = triggers.build_alert_triggers(total_item="value")
    problems = triggers.evaluate_triggers(
        check_replies.extract_check_values(latest_replies),
        "number_value",
        rules,
        thresholds,
    )
    return problems.select("host_ip", "item", "priority", "number_value", "received_at")
