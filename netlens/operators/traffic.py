"""Reports over network flows.

Distinct counts are plain two-stage aggregations: the first stage also groups by the counted value, so a
high-traffic server's rows are distributed across all tasks and the second stage only merges partial counts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.functions.ip import is_ipv4
from netlens.functions.text import empty_to_null, is_filled
from netlens.functions.times import TimeRange, bucket_start, utc_date
from netlens.operators.inventory import inventory_by_ip
from netlens.operators.lookup import Lookup
from netlens.operators.parsing import add_columns_with_pushdown_barrier
from netlens.operators.profiles import CONVERSATION_KEY, ProfileMatcher
from netlens.operators.sets import union_relaxed
from netlens.operators.subnets import PrivacyClassifier

SERVICE_KEYS = ("server_ip", "server_port")
FIRST_EPHEMERAL_PORT = 49152
UNKNOWN_APPLICATION = "not defined"


def count_distinct_addresses(name: str) -> Column:
    """Count the distinct non-empty values of an address column."""
    return F.count_distinct(empty_to_null(name))


def application_label() -> Column:
    return fill_null(empty_to_null("app_name"), UNKNOWN_APPLICATION)


def is_service() -> Column:
    """Check whether a flow has a non-empty server address and a non-ephemeral server port."""
    return is_filled("server_ip") & (F.col("server_port") < FIRST_EPHEMERAL_PORT)


def explode_endpoints() -> Column:
    """Explode a row into its client and server addresses; the server address is null if the two are equal."""
    return F.explode(F.array("client_ip", F.nullif("server_ip", "client_ip")))


def get_distinct_addresses(flows: DataFrame) -> DataFrame:
    """Return the distinct non-empty client and server addresses as ``ip``."""
    return (
        flows.select(explode_endpoints().alias("ip")).filter(is_filled("ip")).distinct()
    )


def compute_flow_totals(flows: DataFrame) -> DataFrame:
    """Return one row with the number of flows, distinct clients and distinct servers."""
    return flows.agg(
        F.count("*").alias("flow_rows"),
        count_distinct_addresses("client_ip").alias("client_count"),
        count_distinct_addresses("server_ip").alias("server_count"),
    )


def lookup_application(flows: DataFrame, applications: DataFrame) -> DataFrame:
    """Add the ``app_name`` registered for the server address and port."""
    return Lookup(applications, SERVICE_KEYS).attach(flows)


def build_group_matrix(flows: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count flows, clients, servers and ports per day and pair of inventory groups.

    The group is null for addresses that are not in the inventory.
    """
    group_lookup = inventory_by_ip(
        inventory.withColumnRenamed("host_group", "group"), ["group"]
    )
    # Pre-aggregate first, because the three distinct counts expand each row three times.
    daily_counts = flows.groupBy(
        utc_date("ts").alias("flow_day"), "client_ip", *SERVICE_KEYS
    ).count()
    enriched = group_lookup.attach(
        group_lookup.attach(daily_counts, ["client_ip"], prefix="client_"),
        ["server_ip"],
        prefix="server_",
    )
    return enriched.groupBy("flow_day", "client_group", "server_group").agg(
        F.sum("count").alias("flow_rows"),
        count_distinct_addresses("client_ip").alias("client_count"),
        count_distinct_addresses("server_ip").alias("server_count"),
        F.count_distinct("server_port").alias("port_count"),
    )


def find_unmatched_services(
    flows: DataFrame,
    profiles: ProfileMatcher,
    privacy: PrivacyClassifier,
    applications: DataFrame,
) -> DataFrame:
    """Aggregate the traffic that no profile allows by service and protocol, including a count of public clients."""
    conversations = (
        flows.filter(is_filled("server_ip"))
        .groupBy(*CONVERSATION_KEY)
        .agg(F.count("*").alias("flow_rows"), F.max("ts").alias("last_ts"))
    )
    unmatched = privacy.flag(
        profiles.flag_allowed(conversations).filter(~F.col("allowed")), "client_ip"
    )
    services = unmatched.groupBy(*SERVICE_KEYS, "protocol").agg(
        F.sum("flow_rows").alias("flow_rows"),
        F.count_if(is_filled("client_ip")).alias("client_count"),
        F.count_if(is_filled("client_ip") & ~F.col("private")).alias("public_clients"),
        F.max("last_ts").alias("last_ts"),
    )
    return services.join(applications, list(SERVICE_KEYS), "left").select(
        *SERVICE_KEYS,
        "protocol",
        "app_name",
        "flow_rows",
        "client_count",
        "public_clients",
        "last_ts",
    )


def find_new_services(
    flows: DataFrame,
    applications: DataFrame,
    now: datetime,
    lookback: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return the services first seen in the ``lookback`` window before ``now``."""
    recent_range = TimeRange.before(now, lookback)
    services = (
        flows.filter(is_service() & (F.col("ts") < now))
        # Older flows only serve to exclude a service. Null their clients so they aggregate before the shuffle.
        .withColumn(
            "client_ip", F.when(recent_range.contains("ts"), F.col("client_ip"))
        )
        .groupBy(*SERVICE_KEYS)
        .agg(
            F.min("ts").alias("first_ts"),
            F.count("*").alias("flow_rows"),
            count_distinct_addresses("client_ip").alias("client_count"),
        )
        .filter(recent_range.contains("first_ts"))
    )
    return services.join(applications, list(SERVICE_KEYS), "left").withColumn(
        "app_name", application_label()
    )


def compute_client_fanout(
    flows: DataFrame, interval: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return each client's peak servers per port and ports per server in a time bucket, and when each first occurred."""
    connections = (
        flows.filter(
            is_filled("client_ip")
            & is_filled("server_ip")
            & F.col("server_port").isNotNull()
        )
        .select(
            "client_ip",
            F.unix_micros(bucket_start("ts", interval)).alias("bucket"),
            *SERVICE_KEYS,
        )
        .distinct()
    )
    per_port, per_server = (
        ["client_ip", "bucket", key] for key in ("server_port", "server_ip")
    )
    fanout_counts = connections.groupingSets(
        [per_port, per_server], *connections.columns
    ).count()
    # Take the earliest bucket per fan-out count first, so both steps remain hash aggregations on numeric types.
    earliest_buckets = fanout_counts.groupBy(
        "client_ip", F.col("server_ip").isNull().alias("over_servers"), "count"
    ).agg(F.min("bucket").alias("bucket"))

    def build_peak_aggregates(name: str, condition: Column) -> list[Column]:
        fanout = F.when(condition, F.col("count"))
        return [
            F.max(fanout).alias(name),
            F.timestamp_micros(F.max_by("bucket", fanout)).alias(f"{name}_at"),
        ]

    is_server_fanout = F.col("over_servers")
    return earliest_buckets.groupBy("client_ip").agg(
        *build_peak_aggregates("peak_servers", is_server_fanout),
        *build_peak_aggregates("peak_ports", ~is_server_fanout),
    )


def reconcile_addresses(
    flows: DataFrame, ipam_addresses: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Return the number of IPAM sources, monitored hosts and flows per IPv4 address, and its last flow time."""
    registered = ipam_addresses.select("ip", "source_rank").distinct()
    monitored = hosts.select(
        "hostid", F.explode(F.array_distinct("interfaces.ip")).alias("ip")
    )
    observed = flows.select(explode_endpoints().alias("ip"), "ts")
    counts = (
        union_relaxed([registered, monitored, observed])
        .groupBy("ip")
        .agg(
            F.count("source_rank").alias("ipam_sources"),
            F.count("hostid").alias("monitor_hosts"),
            F.count("ts").alias("flow_rows"),
            F.max("ts").alias("last_flow"),
        )
    )
    return (
        add_columns_with_pushdown_barrier(counts, valid=is_ipv4("ip"))
        .filter("valid")
        .drop("valid")
    )
