"""Poll all hosts in one batch, store their check items, and maintain the table of open problems."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.times import TimeRange
from netlens.jobs.service_history import ServiceHistory
from netlens.operators import checks, triggers
from netlens.operators.inventory import discover_host_ips, resolve_hosts
from netlens.operators.lookup import Lookup
from netlens.operators.profiles import ProfileMatcher
from netlens.operators.scorecard import CheckOptions, Lookbacks, Poll
from netlens.operators.services import SUMMARY_PERIOD
from netlens.operators.subnets import PrivacyClassifier
from netlens.schemas import DATE, LONG, TEXT, TIME, make_struct
from netlens.sources import stored_lookups
from netlens.sources.ledger import Ledger
from netlens.sources.snapshots import SnapshotTable
from netlens.sources.tables import read_table

log = logging.getLogger(__name__)

POLLED_ITEM_SCHEMA = make_struct(
    poll_time=TIME, host_ip=TEXT, item=TEXT, value=LONG, message=TEXT, poll_day=DATE
)


def get_hosts_to_check(
    spark: SparkSession, data_dir: str, ips: Collection[str] | None = None
) -> Lookup:
    """Return a host lookup for ``ips``, defaulting to all monitored addresses."""
    if ips is None:
        return checks.build_host_lookup(
            discover_host_ips(read_table(spark, data_dir, "mon_hosts"))
        )
    ip_array = F.lit(sorted(set(ips))).cast("array<string>")
    return checks.build_host_lookup(
        spark.range(1).select(F.explode(ip_array).alias("ip"))
    )


def resolve_group_overrides(hosts: DataFrame, group_settings: DataFrame) -> DataFrame:
    """Expand ``group_settings`` into per-address overrides by joining to monitored hosts on ``host_group``."""
    memberships = hosts.select(
        "hostid", F.explode("hostgroups.name").alias("host_group")
    )
    host_settings = Lookup(group_settings, ["host_group"]).attach(
        memberships, how="inner"
    )
    addresses = resolve_hosts(hosts).select(F.col("ip").alias("host_ip"), "hostid")
    return addresses.join(host_settings, "hostid").drop("hostid", "host_group")


def poll_hosts(
    spark: SparkSession,
    data_dir: str,
    items_path: str,
    now: datetime,
    ips: Collection[str] | None = None,
    lookbacks: Lookbacks = Lookbacks(),
    options: CheckOptions = CheckOptions(),
    overrides: DataFrame | None = None,
    service_history: ServiceHistory | None = None,
) -> DataFrame:
    """Compute and store each host's check items (33 by default) as of ``now``, and return the poll's stored items.

    ``overrides`` sets per-host lookbacks and options; see ``Poll``. Rerunning a completed or interrupted poll
    appends only missing items. An up-to-date ``service_history`` produces the same items while scanning
    an hour of flows instead of a week.
    """
    poll = Poll(
        get_hosts_to_check(spark, data_dir, ips), now, lookbacks, options, overrides
    )
    flow_lookback = max(poll.reach.profiles, poll.reach.connections)
    lookup_rows = read_table(spark, data_dir, "lookup_rows")
    items = poll.all_items(
        read_table(spark, data_dir, "alerts", TimeRange.before(now, poll.reach.alerts)),
        read_table(spark, data_dir, "flows", TimeRange.before(now, flow_lookback)),
        stored_lookups.applications(lookup_rows),
        ProfileMatcher(stored_lookups.parse_traffic_profiles(lookup_rows)),
        PrivacyClassifier(read_table(spark, data_dir, "subnet_lookup")),
        _read_service_flows(spark, data_dir, poll, service_history),
    )
    return store_items(spark, items, items_path, now)


def store_items(
    spark: SparkSession, items: DataFrame, items_path: str, now: datetime
) -> DataFrame:
    """Append any ``items`` not yet stored for the poll at ``now``, and return all stored items for that poll."""
    table = Ledger(
        spark,
        items_path,
        POLLED_ITEM_SCHEMA,
        ["poll_time", "host_ip", "item"],
        folders_by=["poll_day"],
    )
    poll_day = now.astimezone(UTC).date()
    poll_filter = (F.col("poll_day") == poll_day) & (F.col("poll_time") == now)
    added_count = table.append_missing(
        items.withColumns({"poll_time": F.lit(now), "poll_day": F.lit(poll_day)}),
        poll_filter,
    )
    log.info("stored %d items of the poll at %s in %s", added_count, now, items_path)
    return table.read().filter(poll_filter).drop("poll_time", "poll_day")


def _read_service_flows(
    spark: SparkSession, data_dir: str, poll: Poll, history: ServiceHistory | None
) -> DataFrame:
    time_range = TimeRange.before(poll.now, poll.reach.services)
    if history is None:
        return read_table(spark, data_dir, "flows", time_range)
    summary_flows = history.flows(time_range)
    if not poll.may_look_back_less_than("services", SUMMARY_PERIOD):
        return summary_flows
    # A lookback this short can fall between the first and last flow of the poll day, so read that day in full.
    poll_day_range = TimeRange(poll.now, poll.now).widened(SUMMARY_PERIOD)
    return summary_flows.union(
        read_table(spark, data_dir, "flows", poll_day_range).select(
            *summary_flows.columns
        )
    )


def refresh_problems(
    spark: SparkSession,
    data_dir: str,
    problems_path: str,
    now: datetime,
    ips: Collection[str] | None = None,
    lookback: timedelta = checks.ALERT_LOOKBACK,
) -> DataFrame:
    """Evaluate alert triggers at ``now``, replace the open problems table with the result, and return it."""
    alerts = read_table(spark, data_dir, "alerts", TimeRange.before(now, lookback))
    thresholds = stored_lookups.parse_host_thresholds(
        read_table(spark, data_dir, "lookup_rows")
    )
    items = Poll(
        get_hosts_to_check(spark, data_dir, ips), now, Lookbacks(alerts=lookback)
    ).alert_items(alerts)
    problems = triggers.evaluate_triggers(
        items, "value", triggers.build_alert_triggers(), thresholds
    )
    table = SnapshotTable(spark, problems_path)
    table.replace(problems.select("host_ip", "item", "priority", "value"))
    return table.read()
