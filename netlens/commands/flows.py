"""Commands that label, summarise and look up flows."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from netlens.commands.options import (
    ARRIVALS_OPTION,
    DATA_OPTION,
    FILES_PER_BATCH_OPTION,
    INDEX_OPTION,
    IPS_OPTION,
    NOW_OPTION,
    OUT_OPTION,
    RESULT_OPTION,
    STREAM_OPTIONS,
    command,
    minutes,
    moment,
    option,
    write_or_show_result,
    required_option,
    build_stream_settings,
)
from netlens.functions.times import TimeRange
from netlens.jobs.address_timeline import AddressTimeline
from netlens.jobs.host_poll import get_hosts_to_check
from netlens.jobs.service_history import ServiceHistory
from netlens.operators.checks import SERVICE_LOOKBACK
from netlens.sources.index import Index
from netlens.sources.subnet_versions import SubnetVersions
from netlens.sources.tables import read_table
from netlens.streaming.flows import stream_labelled_flows, stream_service_history
from netlens.streaming.running import stream_table

_VERSIONS_OPTION = required_option(
    "--versions", "folder of the subnet lookup's versions"
)
_SERVICE_HISTORY_OPTION = required_option(
    "--service-history", "index of the port summaries"
)


@command(
    "publish-lookup",
    DATA_OPTION,
    _VERSIONS_OPTION,
    option(
        "--valid-from",
        "ISO time ahead of all flows so far; not needed for the first version",
        type=moment,
    ),
)
def _publish_lookup(spark: SparkSession, args: Namespace) -> None:
    """Publish the current subnet lookup as a new version for running streams to pick up."""
    SubnetVersions(spark, args.versions).publish(
        read_table(spark, args.data, "subnet_lookup"), args.valid_from
    )


@command(
    "stream-flow-labels",
    ARRIVALS_OPTION,
    _VERSIONS_OPTION,
    OUT_OPTION,
    *STREAM_OPTIONS,
    FILES_PER_BATCH_OPTION,
)
def _stream_flow_labels(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Label and classify both endpoints of incoming flows using the lookup version valid at their event time."""
    flows = stream_table(spark, args.arrivals, "flows", args.files_per_batch)
    return stream_labelled_flows(
        flows,
        SubnetVersions(spark, args.versions),
        args.out,
        build_stream_settings(args),
    )


@command(
    "stream-services",
    ARRIVALS_OPTION,
    _SERVICE_HISTORY_OPTION,
    *STREAM_OPTIONS,
    FILES_PER_BATCH_OPTION,
)
def _stream_services(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Continuously update each server's port summaries."""
    flows = stream_table(spark, args.arrivals, "flows", args.files_per_batch)
    return stream_service_history(
        flows,
        ServiceHistory.create(spark, args.service_history),
        build_stream_settings(args),
    )


@command(
    "list-services",
    DATA_OPTION,
    _SERVICE_HISTORY_OPTION,
    NOW_OPTION,
    IPS_OPTION,
    RESULT_OPTION,
    option(
        "--lookback",
        "minutes for which a flow keeps its port listed",
        type=minutes,
        default=SERVICE_LOOKBACK,
    ),
    option(
        "--changes-since",
        "list the changes at the polls from this ISO time on instead",
        type=moment,
    ),
)
def _list_services(spark: SparkSession, args: Namespace) -> None:
    """List every host's service ports, or their changes, from the summaries."""
    history = ServiceHistory.open(spark, args.service_history)
    hosts = get_hosts_to_check(spark, args.data, args.ips)
    if args.changes_since is None:
        write_or_show_result(history.lists(hosts, args.now, args.lookback), args)
    else:
        write_or_show_result(
            history.changes(hosts, args.now, args.changes_since, args.lookback), args
        )


@command(
    "file-by-address",
    DATA_OPTION,
    INDEX_OPTION,
    NOW_OPTION,
    option("--events", "event index whose rows are filed too"),
    option("--lookback", "minutes of records to file, instead of all", type=minutes),
)
def _index_by_address(spark: SparkSession, args: Namespace) -> None:
    """Add flows, alerts and intrusion events to an index that is clustered by address."""
    time_range = (
        None if args.lookback is None else TimeRange.before(args.now, args.lookback)
    )
    flows, alerts = (
        read_table(spark, args.data, name, time_range) for name in ("flows", "alerts")
    )
    events = Index.open(spark, args.events).read(time_range) if args.events else None
    AddressTimeline.create(spark, args.index).add(flows, alerts, events)


@command(
    "look-up-address",
    INDEX_OPTION,
    NOW_OPTION,
    RESULT_OPTION,
    required_option("--ips", "the addresses to look up", nargs="+"),
    option("--lookback", "minutes of records to return", type=minutes, default="1440"),
)
def _look_up_address(spark: SparkSession, args: Namespace) -> None:
    """Look up the timeline of the given addresses in the address index."""
    timeline = AddressTimeline.open(spark, args.index).look_up(
        args.ips, TimeRange.before(args.now, args.lookback)
    )
    write_or_show_result(timeline.orderBy("host_ip", "ts"), args)
