"""Commands that check hosts and summarise servers."""

from __future__ import annotations

from argparse import Namespace
from datetime import UTC, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from netlens.commands.options import (
    ARRIVALS_OPTION,
    DATA_OPTION,
    FILES_PER_BATCH_OPTION,
    IPS_OPTION,
    LATENESS_OPTION,
    MAX_LEAD_OPTION,
    NOW_OPTION,
    OUT_OPTION,
    STREAM_OPTIONS,
    command,
    multi_value_option,
    minutes,
    moment,
    option,
    required_option,
    build_stream_settings,
    flag_option,
)
from netlens.functions.times import TimeRange
from netlens.jobs import host_poll
from netlens.jobs.server_summaries import estimate_peers, label_servers
from netlens.jobs.service_history import ServiceHistory
from netlens.operators.inventory import discover_host_ips
from netlens.operators.profiles import ProfileMatcher
from netlens.operators.scorecard import OVERRIDE_SCHEMA, CheckOptions, Lookbacks
from netlens.operators.sliding_peers import (
    SlidingPeerCounter,
    SlidingProfilePeerCounter,
)
from netlens.operators.subnets import PrivacyClassifier
from netlens.sources import stored_lookups
from netlens.sources.host_roster import HostRoster
from netlens.sources.snapshots import SnapshotTable
from netlens.sources.subnet_versions import SubnetVersions
from netlens.sources.tables import read_table
from netlens.streaming.hosts import stream_alert_levels, stream_connections
from netlens.streaming.peer_polls import ALLOWED_LATENESS, stream_peer_polls
from netlens.streaming.running import stream_table
from netlens.streaming.scorecard import StreamedChecks, poll_from_streams

_VERSIONS_OPTION = option(
    "--versions",
    "folder of the subnet lookup's versions, to follow its changes without a restart",
)
_POLL_INTERVAL_OPTION = option(
    "--poll-interval",
    "minutes between polls",
    type=minutes,
    default=SlidingPeerCounter.every,
)


def _privacy(
    spark: SparkSession, args: Namespace
) -> PrivacyClassifier | SubnetVersions:
    if args.versions:
        return SubnetVersions(spark, args.versions)
    return PrivacyClassifier(read_table(spark, args.data, "subnet_lookup"))


@command(
    "poll-hosts",
    DATA_OPTION,
    OUT_OPTION,
    NOW_OPTION,
    IPS_OPTION,
    *(
        option(f"--{family}-lookback", "in minutes", type=minutes, default=default)
        for family, default in vars(Lookbacks()).items()
    ),
    multi_value_option(
        "--alert-names",
        "the rules that get items of their own",
        default=CheckOptions.alert_names,
    ),
    flag_option(
        "--server-only", "count those rules' alerts only against the host as server"
    ),
    flag_option("--ephemeral-ports", "list the ports from 49152 up as services too"),
    option(
        "--overrides",
        f"Parquet table of single hosts' settings, with any of {', '.join(OVERRIDE_SCHEMA.names)}",
    ),
    option(
        "--service-history",
        "index of port summaries to read in place of a week of flows",
    ),
)
def _poll_hosts(spark: SparkSession, args: Namespace) -> None:
    """Compute and write all check items for each host."""
    lookbacks = Lookbacks(
        **{family: getattr(args, f"{family}_lookback") for family in vars(Lookbacks())}
    )
    options = CheckOptions(args.alert_names, args.server_only, args.ephemeral_ports)
    overrides = SnapshotTable(spark, args.overrides).read() if args.overrides else None
    history = (
        ServiceHistory.open(spark, args.service_history)
        if args.service_history
        else None
    )
    host_poll.poll_hosts(
        spark,
        args.data,
        args.out,
        args.now,
        args.ips,
        lookbacks,
        options,
        overrides,
        history,
    )


@command("refresh-problems", DATA_OPTION, OUT_OPTION, NOW_OPTION, IPS_OPTION)
def _refresh_problems(spark: SparkSession, args: Namespace) -> None:
    """Re-evaluate the triggers and overwrite the table of open problems."""
    host_poll.refresh_problems(spark, args.data, args.out, args.now, args.ips)


@command(
    "stream-alert-levels",
    DATA_OPTION,
    ARRIVALS_OPTION,
    OUT_OPTION,
    IPS_OPTION,
    *STREAM_OPTIONS,
    LATENESS_OPTION,
    FILES_PER_BATCH_OPTION,
)
def _stream_alert_levels(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Continuously update each host's alert counts and trigger level."""
    alerts = stream_table(spark, args.arrivals, "alerts", args.files_per_batch)
    hosts = host_poll.get_hosts_to_check(spark, args.data, args.ips)
    return stream_alert_levels(alerts, hosts, args.out, build_stream_settings(args))


@command(
    "stream-connections",
    DATA_OPTION,
    ARRIVALS_OPTION,
    OUT_OPTION,
    IPS_OPTION,
    *STREAM_OPTIONS,
    LATENESS_OPTION,
    FILES_PER_BATCH_OPTION,
    _VERSIONS_OPTION,
)
def _stream_connections(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Continuously update each host's distinct peer counts."""
    flows = stream_table(spark, args.arrivals, "flows", args.files_per_batch)
    hosts = host_poll.get_hosts_to_check(spark, args.data, args.ips)
    return stream_connections(
        flows, _privacy(spark, args), hosts, args.out, build_stream_settings(args)
    )


@command(
    "stream-peer-polls",
    DATA_OPTION,
    ARRIVALS_OPTION,
    OUT_OPTION,
    IPS_OPTION,
    *STREAM_OPTIONS,
    FILES_PER_BATCH_OPTION,
    _VERSIONS_OPTION,
    option(
        "--roster",
        "folder of the published host lists, to follow them in place of --ips or the monitored hosts",
    ),
    flag_option(
        "--by-profile",
        "count each server's peers inside and outside the traffic profiles, not by direction",
    ),
    option(
        "--lookback", "minutes that a poll sees: 30, or 60 by profile", type=minutes
    ),
    _POLL_INTERVAL_OPTION,
    option(
        "--lateness",
        "minutes by which a flow may lag and still count",
        type=minutes,
        default=ALLOWED_LATENESS,
    ),
    MAX_LEAD_OPTION,
)
def _stream_peer_polls(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update each host's sliding-window distinct peer counts at every poll."""
    flows = stream_table(spark, args.arrivals, "flows", args.files_per_batch)
    hosts = (
        HostRoster(spark, args.roster)
        if args.roster
        else host_poll.get_hosts_to_check(spark, args.data, args.ips)
    )
    window_kwargs = {"every": args.poll_interval} | (
        {} if args.lookback is None else {"lookback": args.lookback}
    )
    if args.by_profile:
        profiles = stored_lookups.parse_traffic_profiles(
            read_table(spark, args.data, "lookup_rows")
        )
        counter = SlidingProfilePeerCounter(
            **window_kwargs, profiles=ProfileMatcher(profiles)
        )
    else:
        counter = SlidingPeerCounter(**window_kwargs)
    return stream_peer_polls(
        flows,
        _privacy(spark, args),
        hosts,
        args.out,
        build_stream_settings(args),
        counter,
        args.lateness,
    )


@command(
    "publish-hosts",
    DATA_OPTION,
    required_option("--roster", "folder of the published host lists"),
    option(
        "--valid-from",
        "ISO time ahead of all flows so far; not needed for the first list",
        type=moment,
    ),
)
def _publish_hosts(spark: SparkSession, args: Namespace) -> None:
    """Publish the monitored addresses as a new host list for running peer polls to pick up."""
    monitored_ips = discover_host_ips(read_table(spark, args.data, "mon_hosts"))
    HostRoster(spark, args.roster).publish(monitored_ips, args.valid_from)


@command(
    "poll-streams",
    DATA_OPTION,
    OUT_OPTION,
    NOW_OPTION,
    IPS_OPTION,
    required_option(
        "--service-history", "index of port summaries that stream-services keeps"
    ),
    required_option("--connections", "output of stream-peer-polls"),
    required_option("--profiles", "output of stream-peer-polls --by-profile"),
    _POLL_INTERVAL_OPTION,
)
def _poll_streams(spark: SparkSession, args: Namespace) -> None:
    """Write all check items for each host from the flow streams' outputs, without reading raw flows."""
    streamed_checks = StreamedChecks(
        args.service_history, args.connections, args.profiles, args.poll_interval
    )
    poll_from_streams(spark, args.data, streamed_checks, args.out, args.now, args.ips)


@command(
    "label-servers",
    DATA_OPTION,
    OUT_OPTION,
    required_option("--model", "file with the roles; they are learned if it is absent"),
)
def _label_servers(spark: SparkSession, args: Namespace) -> None:
    """Assign each server a role based on the mix of ports that it serves."""
    SnapshotTable(spark, args.out).replace(
        label_servers(read_table(spark, args.data, "flows"), args.model)
    )


@command(
    "estimate-peers",
    DATA_OPTION,
    OUT_OPTION,
    NOW_OPTION,
    required_option("--sketches", "table of the daily sketches"),
    option(
        "--days",
        "whole days before today to sketch; the earlier ones gain their late flows",
        type=int,
        default=2,
    ),
)
def _estimate_peers(spark: SparkSession, args: Namespace) -> None:
    """Build sketches for the latest full days and estimate each server's distinct clients from all daily sketches."""
    midnight = args.now.astimezone(UTC).replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    flows = read_table(
        spark, args.data, "flows", TimeRange.before(midnight, timedelta(days=args.days))
    )
    SnapshotTable(spark, args.out).replace(estimate_peers(flows, args.sketches))
