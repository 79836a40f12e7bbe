"""Daily summaries of each server's active ports, and the service lists derived from them.

A summary stores only the first and last flow timestamps of a port per UTC day. This is lossless for lookbacks of at
least a day: such a window cannot fall strictly between the two timestamps, so it contains a flow from that day if and
only if it contains one of them. Summaries merge by min and max, so merging is order-independent and idempotent.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.functions.text import is_filled
from netlens.functions.times import bucket_end, shift_timestamp, utc_date
from netlens.operators import checks, traffic
from netlens.operators.lookup import Lookup
from netlens.schemas import INT, TEXT, TIME, make_struct

SUMMARY_PERIOD = timedelta(days=1)
SUMMARY_SCHEMA = make_struct(
    server_ip=TEXT, server_port=INT, first_seen=TIME, last_seen=TIME
)


def summarise_flows(flows: DataFrame) -> DataFrame:
    """Aggregate flows that have a server, port and timestamp into daily summaries (``SUMMARY_SCHEMA``)."""
    valid_flows = flows.filter(is_filled("server_ip")).dropna(
        subset=["server_port", "ts"]
    )
    return merge_summaries(
        valid_flows.withColumns({"first_seen": F.col("ts"), "last_seen": F.col("ts")})
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one row per server, port and UTC day."""
    time_bounds = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    return (
        summaries.groupBy(*traffic.SERVICE_KEYS, utc_date("first_seen"))
        .agg(*time_bounds)
        .select(*SUMMARY_SCHEMA.names)
    )


def summaries_to_flows(summaries: DataFrame) -> DataFrame:
    """Explode each summary into two ``(server_ip, server_port, ts)`` rows that replace raw flows in a service check."""
    return summaries.select(
        *traffic.SERVICE_KEYS, F.explode(F.array("first_seen", "last_seen")).alias("ts")
    )


def port_lists(flows: DataFrame, hosts: Lookup) -> DataFrame:
    """Return every host with its full list of service ``ports``, sorted ascending, and their count as ``services``."""
    host_services = hosts.distinct_matching(
        flows.filter(traffic.is_service()), ["server_ip"], traffic.SERVICE_KEYS
    )
    host_ports = host_services.groupBy(F.col("server_ip").alias("host_ip")).agg(
        _collect_ports(F.lit(True)).alias("ports")
    )
    ports = F.coalesce("ports", F.array())
    all_hosts = hosts.entries.join(host_ports, "host_ip", "left")
    return all_hosts.select(
        "host_ip", F.size(ports).cast("long").alias("services"), ports.alias("ports")
    )


def service_changes(
    summaries: DataFrame,
    hosts: Lookup,
    until: datetime,
    lookback: timedelta = checks.SERVICE_LOOKBACK,
    poll_interval: timedelta = checks.POLL_INTERVAL,
) -> DataFrame:
    """Return each host's service list changes through ``until``: ports ``opened`` and ``closed``, and the list size.

    The full lists are never materialised. Each summary keeps its port listed for a range of polls, so changes occur
    only at range boundaries that neither overlap nor adjoin a neighbouring range (gaps and islands).
    """
    validate_lookback(lookback)
    host_summaries = hosts.aggregate_matching(
        summaries.filter(traffic.is_service()), merge_summaries, ["server_ip"]
    )
    range_start = bucket_end("first_seen", poll_interval)
    range_end = bucket_end(shift_timestamp("last_seen", lookback), poll_interval)
    service_window = Window.partitionBy(*traffic.SERVICE_KEYS).orderBy("first_seen")
    poll_ranges = host_summaries.filter(range_start < range_end).select(
        F.col("server_ip").alias("host_ip"),
        "server_port",
        F.when(
            fill_null(F.lag(range_end).over(service_window) < range_start, True),
            range_start,
        ).alias("opened"),
        F.when(
            fill_null(F.lead(range_start).over(service_window) > range_end, True),
            range_end,
        ).alias("closed"),
    )
    events = poll_ranges.unpivot(
        ["host_ip", "server_port"], ["opened", "closed"], "move", "poll_time"
    )
    port_aggs = (
        _collect_ports(F.col("move") == event_type).alias(event_type)
        for event_type in ("opened", "closed")
    )
    changes = (
        events.filter(F.col("poll_time") <= until)
        .groupBy("host_ip", "poll_time")
        .agg(*port_aggs)
    )
    service_count = F.sum(F.size("opened") - F.size("closed")).over(
        Window.partitionBy("host_ip").orderBy("poll_time")
    )
    return changes.select(
        "host_ip", "poll_time", service_count.alias("services"), "opened", "closed"
    )


def validate_lookback(lookback: timedelta) -> None:
    if lookback < SUMMARY_PERIOD:
        raise ValueError("daily summaries answer only for a lookback of a day or more")


def _collect_ports(condition: Column) -> Column:
    """Collect matching ports into a sorted array. Assumes distinct rows, so the port range bounds the array size."""
    return F.sort_array(F.collect_list(F.when(condition, F.col("server_port"))))
