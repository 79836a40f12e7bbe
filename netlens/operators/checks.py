"""Alert, service and peer checks, computed for all monitored hosts at once.

Most checks group by ``host_ip`` and ``window_end``. Add ``window_end`` to the input with ``assign_tumbling_windows``
(full history), ``assign_sliding_windows`` (one window per poll) or ``filter_to_poll_window`` (a single poll); the
check logic is the same in each case. A host with no input rows in a window produces no output row.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.functions.text import (
    capitalize,
    concat_parts,
    empty_to_null,
    is_filled,
    is_true_string,
)
from netlens.functions.times import TimeRange, bucket_end, to_micros
from netlens.operators import traffic
from netlens.operators.lookup import Lookup
from netlens.operators.profiles import CONVERSATION_KEY, ProfileMatcher
from netlens.operators.ranking import top_rows_per_key
from netlens.operators.subnets import PrivacyClassifier
from netlens.workspace import estimate_task_count

HOST_WINDOW = ("host_ip", "window_end")
CLIENT = "client_ip"
SERVER = "server_ip"
EITHER = "either"

POLL_INTERVAL = timedelta(minutes=5)
ALERT_LOOKBACK = timedelta(minutes=15)
SERVICE_LOOKBACK = timedelta(days=7)
PROFILE_LOOKBACK = timedelta(minutes=60)
CONNECTION_LOOKBACK = timedelta(minutes=30)

# Alert rules counted by name, and severities that get a dedicated count column.
THREAT_ALERTS = (
    "Only SYN Client TCP Flag",
    "Initial connections from Public IPs",
    "Horizontal Scan",
    "Vertical Scan",
)
LATENCY_ALERTS = ("High Server Network Latency", "High Client Network Latency")
WATCHED_ALERTS = THREAT_ALERTS + LATENCY_ALERTS
SEVERITIES = ("Critical", "High", "Medium", "Low", "Info")

SEVERITY_COUNTS = tuple(f"severity_{severity.lower()}" for severity in SEVERITIES)
CONNECTION_COUNTS = ("private_from", "public_from", "private_to", "public_to")
NO_SERVICES = "No active services found"


def build_host_lookup(ips: DataFrame) -> Lookup:
    """Build a lookup of monitored hosts from a DataFrame of distinct ``ip`` values."""
    return Lookup(ips.select(F.col("ip").alias("host_ip")), ["host_ip"])


def aggregate_per_host(
    df: DataFrame,
    hosts: Lookup,
    agg_exprs: Sequence[Column],
    group_cols: Sequence[str] = (),
    side: str = EITHER,
) -> DataFrame:
    """Aggregate by monitored host on the given ``side``, window and ``group_cols``.

    With ``EITHER``, a row counts towards each monitored endpoint, but only once if client and server are the same host.
    """
    with_host = df.withColumn(
        "host_ip", traffic.explode_endpoints() if side == EITHER else F.col(side)
    )
    return hosts.aggregate_matching(
        with_host,
        lambda subset: subset.groupBy(*HOST_WINDOW, *group_cols).agg(*agg_exprs),
    )


def assign_tumbling_windows(df: DataFrame, duration: timedelta) -> DataFrame:
    """Assign each row to an epoch-aligned tumbling window of the given duration."""
    return df.withColumn("window_end", bucket_end("ts", duration))


def filter_to_poll_window(
    df: DataFrame, now: datetime, lookback: timedelta
) -> DataFrame:
    """Keep the rows in the lookback window ending at ``now`` and add ``window_end``."""
    return df.filter(TimeRange.before(now, lookback).contains("ts")).withColumn(
        "window_end", F.lit(now)
    )


def assign_sliding_windows(
    df: DataFrame,
    lookback: timedelta = ALERT_LOOKBACK,
    interval: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Explode each row into every poll window that contains it. The copies are aggregated before any shuffle."""
    first_poll, last_poll = _poll_bounds(F.col("ts"), lookback, interval)
    exploded = df.withColumn(
        "window_end",
        F.explode(F.sequence(first_poll, last_poll, F.lit(to_micros(interval)))),
    )
    return exploded.withColumn("window_end", F.timestamp_micros("window_end"))


def _poll_bounds(
    timestamp: Column, lookback: timedelta, interval: timedelta
) -> tuple[Column, Column]:
    """Return the first and last poll times whose windows contain ``timestamp``, in epoch microseconds."""
    if lookback < interval or lookback % interval:
        raise ValueError("the lookback must be a whole number of poll intervals")
    first_poll = F.unix_micros(bucket_end(timestamp, interval))
    return first_poll, first_poll + to_micros(lookback - interval)


def alert_count_message(
    total: Column, acknowledged: Column, false_positives: Column
) -> Column:
    return concat_parts(
        "Total: ",
        total,
        ", Acknowledged: ",
        acknowledged,
        ", False Positive: ",
        false_positives,
    )


def count_alerts_by_rule(
    alerts: DataFrame,
    hosts: Lookup,
    alert_names: Collection[str] = WATCHED_ALERTS,
    include_client: bool = True,
) -> DataFrame:
    """Count alerts per host, window and rule: total, with the host as server, acknowledged and false positives."""
    agg_exprs = [
        F.count("*").alias("total"),
        F.count_if(F.col(SERVER) == F.col("host_ip")).alias("as_server"),
        F.count_if(is_true_string("seen")).alias("acknowledged"),
        F.count_if(is_true_string("false_positive")).alias("false_positives"),
    ]
    watched_alerts = alerts.filter(F.col("alert_name").isin(*alert_names))
    counts = aggregate_per_host(
        watched_alerts,
        hosts,
        agg_exprs,
        ["alert_name"],
        EITHER if include_client else SERVER,
    )
    return counts.withColumn(
        "message",
        alert_count_message(*map(F.col, ("total", "acknowledged", "false_positives"))),
    )


def count_alerts(alerts: DataFrame, hosts: Lookup, *group_cols: str) -> DataFrame:
    """Compute ``alert_count`` per host, window and ``group_cols``."""
    return aggregate_per_host(
        alerts, hosts, [F.count("*").alias("alert_count")], group_cols
    )


def alert_breakdown(alerts: DataFrame, hosts: Lookup, limit: int = 100) -> DataFrame:
    """Return the most frequent raw ``(alert_name, severity)`` pairs per host and window, ranked in ``position``."""
    order = [
        F.desc("alert_count"),
        F.asc_nulls_last("alert_name"),
        F.asc_nulls_last("severity"),
    ]
    ranked = top_rows_per_key(
        count_alerts(alerts, hosts, "alert_name", "severity"), HOST_WINDOW, order, limit
    )
    return ranked.select(
        *HOST_WINDOW, "position", "alert_name", "severity", "alert_count"
    )


def severity_message(
    total: Column,
    per_severity: Column | str = "",
    per_group: Column | str = "No alerts",
) -> Column:
    """Format a severity summary message. The defaults describe a host with no alerts."""
    return concat_parts("Total: ", total, " | ", per_severity, " | ", per_group)


def severity_summary(breakdown: DataFrame) -> DataFrame:
    """Aggregate a breakdown (bounded in size per host and window) into a total, five severity counts and a message."""
    severity_label = capitalize(empty_to_null("severity"))
    count = F.col("alert_count")
    text = concat_parts(
        fill_null("alert_name", "Unknown"),
        " [",
        fill_null(severity_label, "?"),
        "]: ",
        count,
    )
    labelled = breakdown.withColumns(
        {"label": fill_null(severity_label, "Unknown"), "text": text}
    )
    summary = labelled.groupBy(*HOST_WINDOW).agg(
        F.sum(count).alias("total"),
        *(
            F.sum(F.when(F.col("label") == severity, count).otherwise(0)).alias(name)
            for severity, name in zip(SEVERITIES, SEVERITY_COUNTS)
        ),
        F.sort_array(
            F.collect_list(F.struct("position", "label", "alert_count", "text"))
        ).alias("groups"),
    )

    def format_severity_total(label: Column) -> Column:
        matches = F.filter("groups", lambda group: group["label"] == label)
        return concat_parts(
            label,
            ": ",
            F.aggregate(
                matches["alert_count"], F.lit(0).cast("long"), lambda acc, x: acc + x
            ),
        )

    per_severity = F.array_join(
        F.transform(
            F.sort_array(F.array_distinct("groups.label")), format_severity_total
        ),
        ", ",
    )
    message = severity_message(
        F.col("total"), per_severity, F.array_join("groups.text", " | ")
    )
    return summary.withColumn("message", message).drop("groups")


def active_services(
    flows: DataFrame,
    applications: DataFrame,
    hosts: Lookup,
    drop_ephemeral: bool = True,
    limit: int = 1000,
) -> DataFrame:
    """Count and list the ports served by every monitored host in ``flows``, keeping the lowest ``limit`` ports."""
    host_services = service_lists(
        flows.filter(traffic.is_service()) if drop_ephemeral else flows,
        applications,
        hosts,
        limit,
    )
    return hosts.entries.join(host_services, "host_ip", "left").fillna(
        {"services": 0, "message": NO_SERVICES}
    )


def service_lists(
    flows: DataFrame, applications: DataFrame, hosts: Lookup, limit: int = 1000
) -> DataFrame:
    """Like ``active_services``, but include ephemeral ports and omit hosts with no services."""
    services = hosts.distinct_matching(
        flows.filter(F.col("server_port").isNotNull()), [SERVER], traffic.SERVICE_KEYS
    )
    with_applications = services.join(applications, list(traffic.SERVICE_KEYS), "left")
    entry = F.struct(
        "server_port",
        concat_parts(
            F.col("server_port"), " (", traffic.application_label(), ")"
        ).alias("text"),
    )
    return (
        top_rows_per_key(with_applications, [SERVER], ["server_port"], limit)
        .groupBy(F.col(SERVER).alias("host_ip"))
        .agg(
            F.count("*").alias("services"),
            F.array_join(F.sort_array(F.collect_list(entry))["text"], ", ").alias(
                "message"
            ),
        )
    )


def profile_peer_counts(
    flows: DataFrame,
    profiles: ProfileMatcher,
    privacy: PrivacyClassifier,
    hosts: Lookup,
) -> DataFrame:
    """Compute eight counts for each host as server, split by profile match, client/server and public/private.

    Client counts are distinct IP counts. The server is the host itself, so server counts are 0 or 1.

    Each task holds its conversations in several hash tables at once, so the flows are counted first to bound the
    partition size. After repartitioning by endpoint pair and window, deduplication, profile matching and the
    per-client aggregation need no further shuffle.
    """
    inbound = hosts.matching(flows, [SERVER]).select("window_end", *CONVERSATION_KEY)
    inbound = inbound.repartition(
        estimate_task_count(flows.sparkSession, flows.count()),
        SERVER,
        "window_end",
        CLIENT,
    ).distinct()
    clients = (
        profiles.flag_allowed(inbound)
        .groupBy(F.col(SERVER).alias("host_ip"), "window_end", CLIENT)
        .agg(
            F.bool_or("allowed").alias("matched"),
            F.bool_or(~F.col("allowed")).alias("unmatched"),
        )
    )
    statuses = ("matched", "unmatched")
    scopes = {"public": ~F.col("private"), "private": F.col("private")}
    client_counts = (
        F.count_if(F.col(status) & in_scope & is_filled(CLIENT)).alias(
            f"{status}_client_{scope}"
        )
        for status, (scope, in_scope) in product(statuses, scopes.items())
    )
    server_counts = {
        f"{status}_server_{scope}": (F.col(status) & in_scope).cast("long")
        for status, (scope, in_scope) in product(statuses, scopes.items())
    }
    status_flags = (F.bool_or(status).alias(status) for status in statuses)
    window_counts = (
        privacy.flag(clients, CLIENT)
        .groupBy(*HOST_WINDOW)
        .agg(*client_counts, *status_flags)
    )
    count_cols = map("_".join, product(statuses, ("client", "server"), scopes))
    return (
        privacy.flag(window_counts, "host_ip")
        .withColumns(server_counts)
        .select(*HOST_WINDOW, *count_cols)
    )


def distinct_peers(flows: DataFrame, hosts: Lookup) -> DataFrame:
    """Return distinct peers (``''`` if missing) per host and window. ``outbound`` is true if the host was the client."""
    directed_flows = flows.withColumn("outbound", F.explode(F.lit([True, False])))
    is_outbound = F.col("outbound")
    client = F.col(CLIENT)
    server = F.col(SERVER)
    host = F.when(is_outbound, client).otherwise(server)
    peer = F.when(is_outbound, server).otherwise(client)
    host_peers = directed_flows.withColumns(
        {"host_ip": host, "peer": fill_null(peer, "")}
    )
    return hosts.distinct_matching(
        host_peers, columns=[*HOST_WINDOW, "outbound", "peer"]
    )


def connection_counts(
    flows: DataFrame, privacy: PrivacyClassifier, hosts: Lookup
) -> DataFrame:
    """Count each host's distinct private and public peers, both outbound (``_from``) and inbound (``_to``)."""
    return count_peers(distinct_peers(flows, hosts), privacy)


def count_peers(peers: DataFrame, privacy: PrivacyClassifier) -> DataFrame:
    """Aggregate the output of ``distinct_peers`` into the ``CONNECTION_COUNTS`` columns."""
    peers = privacy.flag(peers, "peer")
    is_outbound = F.col("outbound")
    is_private = F.col("private")
    return peers.groupBy(*HOST_WINDOW).agg(
        *(
            F.count_if(is_filled("peer") & in_direction & in_scope).alias(
                f"{scope}_{direction}"
            )
            for direction, in_direction in (("from", is_outbound), ("to", ~is_outbound))
            for scope, in_scope in (("private", is_private), ("public", ~is_private))
        )
    )


def inbound_by_first_client(
    flows: DataFrame, privacy: PrivacyClassifier, hosts: Lookup
) -> DataFrame:
    """Count all clients in a window as ``private_to`` or ``public_to``, depending on the window's first client.

    Some pollers report inbound peers this way. Use this for compatibility with their time series; otherwise prefer
    ``connection_counts``.
    """
    agg_exprs = [
        F.count_distinct(CLIENT).alias("clients"),
        F.min(F.struct("ts", "flow_id", CLIENT))[CLIENT].alias("first_client"),
    ]
    window_counts = aggregate_per_host(
        flows.filter(is_filled(CLIENT)), hosts, agg_exprs, side=SERVER
    )
    is_private = F.col("private")
    client_count = F.col("clients")
    return privacy.flag(window_counts, "first_client").select(
        *HOST_WINDOW,
        "first_client",
        F.when(is_private, client_count).otherwise(0).alias("private_to"),
        F.when(~is_private, client_count).otherwise(0).alias("public_to"),
    )


def unique_external_peers(
    flows: DataFrame,
    privacy: PrivacyClassifier,
    hosts: Lookup,
    lookback: timedelta = PROFILE_LOOKBACK,
    interval: timedelta = POLL_INTERVAL,
) -> DataFrame:
    """Count distinct public clients per host and poll window as ``external_ips``.

    A sliding distinct count would shuffle every visit once per poll. Instead, each visit is assigned only to polls
    not covered by the same client's previous visit, so a plain count is sufficient.
    """
    first_poll, last_poll = _poll_bounds(F.col("ts"), lookback, interval)
    visits = flows.filter(is_filled(CLIENT)).select(
        F.col(SERVER).alias("host_ip"),
        CLIENT,
        first_poll.alias("first_poll"),
        last_poll.alias("last_poll"),
    )
    external_visits = privacy.flag(hosts.distinct_matching(visits), CLIENT).filter(
        ~F.col("private")
    )
    prev_last_poll = F.lag("last_poll").over(
        Window.partitionBy("host_ip", CLIENT).orderBy("first_poll")
    )
    poll_ranges = external_visits.withColumn(
        "first_poll", F.greatest("first_poll", prev_last_poll + to_micros(interval))
    )
    polls = poll_ranges.select(
        "host_ip",
        F.explode(
            F.sequence("first_poll", "last_poll", F.lit(to_micros(interval)))
        ).alias("at"),
    )
    return polls.groupBy("host_ip", F.timestamp_micros("at").alias("poll_time")).agg(
        F.count("*").alias("external_ips")
    )
