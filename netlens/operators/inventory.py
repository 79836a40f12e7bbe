"""Resolve monitored hosts' IP addresses, build a flat host inventory, and enrich other tables from it."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null, recode
from netlens.functions.ip import ip_to_long
from netlens.functions.text import concat_parts, empty_to_null, is_filled
from netlens.operators.lookup import Lookup
from netlens.operators.ranking import first_per_key, top_rows

# Codes used by the monitoring system.
ICMP_INTERFACE, SNMP_INTERFACE = "1", "2"
MAIN_INTERFACE = "1"
HOST_STATUSES = {"0": "Enabled", "1": "Disabled"}

ATTRIBUTES = (
    "hostname",
    "host_type",
    "host_group",
    "icmp_url",
    "graph_url",
    "os",
    "serial_no",
    "notes",
    "status",
)


@dataclass(frozen=True)
class MonitorLinks:
    """URL prefixes for links to the monitoring system; item ids or a host id are appended."""

    history: str = "https://mon.example/history?itemids="
    charts: str = "https://mon.example/charts?hostid="


def discover_host_ips(hosts: DataFrame) -> DataFrame:
    """Return the monitored addresses: the distinct non-empty ``ip`` values of main interfaces."""
    interfaces = hosts.select(F.inline("interfaces"))
    return (
        interfaces.filter((F.col("main") == MAIN_INTERFACE) & is_filled("ip"))
        .select("ip")
        .distinct()
    )


def resolve_hosts(hosts: DataFrame, ips: Collection[str] | None = None) -> DataFrame:
    """Return ``(ip, hostid, hostname)`` for the monitored addresses, or for those in ``ips`` that belong to a host.

    An address resolves to the lowest ``hostid`` that has it on any interface, main or not.
    """
    interfaces = hosts.select(
        "hostid",
        fill_null("inventory.name", "").alias("hostname"),
        F.inline("interfaces"),
    )
    is_requested = (
        F.col("main") == MAIN_INTERFACE if ips is None else F.col("ip").isin(*ips)
    )
    return (
        interfaces.filter(is_filled("ip"))
        .groupBy("ip")
        .agg(
            F.min(F.struct("hostid", "hostname")).alias("owner"),
            F.bool_or(is_requested).alias("wanted"),
        )
        .filter("wanted")
        .select("ip", "owner.*")
    )


def filter_monitored_hosts(hosts: DataFrame) -> DataFrame:
    """Return the hosts that are polled by ICMP or SNMP."""
    return hosts.filter(
        F.arrays_overlap("interfaces.type", F.lit([ICMP_INTERFACE, SNMP_INTERFACE]))
    )


def derive_host_attributes(hosts: DataFrame) -> DataFrame:
    """Return one flat row per polled host, with all attributes except the URLs. SNMP takes precedence over ICMP."""
    has_snmp = F.array_contains("interfaces.type", SNMP_INTERFACE)
    interface_type = F.when(has_snmp, SNMP_INTERFACE).otherwise(ICMP_INTERFACE)
    interface = F.try_element_at(
        "interfaces", F.array_position("interfaces.type", interface_type).cast("int")
    )
    group_names = F.when(
        F.size("hostgroups") > 0, F.array_join("hostgroups.name", ", ", "Unknown")
    ).otherwise("N/A")
    return filter_monitored_hosts(hosts).select(
        "hostid",
        interface["ip"].alias("ip"),
        F.coalesce(empty_to_null("inventory.name"), "inventory.hostname", "name").alias(
            "hostname"
        ),
        F.when(has_snmp, "SNMP").otherwise("ICMP").alias("host_type"),
        group_names.alias("host_group"),
        fill_null("inventory.os", "").alias("os"),
        fill_null("inventory.serialno_a", "").alias("serial_no"),
        fill_null("inventory.notes", "").alias("notes"),
        recode("status", HOST_STATUSES, default="Unknown").alias("status"),
    )


def summarize_host_items(
    items: DataFrame, links: MonitorLinks = MonitorLinks()
) -> DataFrame:
    """Build each host's ping history and chart URLs. A URL is null if the host has no matching items."""
    item_name = F.col("name")
    summary = items.groupBy("hostid").agg(
        F.collect_list(
            F.when(item_name.contains("ICMP response time"), F.col("itemid"))
        ).alias("pings"),
        F.bool_or(~item_name.contains("ICMP")).alias("has_charts"),
    )
    ping_ids = F.array_join(F.sort_array("pings").cast("array<string>"), ",")
    return summary.select(
        "hostid",
        F.when(F.size("pings") > 0, concat_parts(links.history, ping_ids)).alias(
            "icmp_url"
        ),
        F.when(F.col("has_charts"), concat_parts(links.charts, F.col("hostid"))).alias(
            "graph_url"
        ),
    )


def build_inventory(
    hosts: DataFrame, items: DataFrame, links: MonitorLinks = MonitorLinks()
) -> DataFrame:
    """Build the inventory lookup table: ``hostid``, ``ip`` and nine attributes per polled host."""
    inventory = derive_host_attributes(hosts).join(
        summarize_host_items(items, links), "hostid", "left"
    )
    url_placeholders = {"icmp_url": "No ICMP Items", "graph_url": "No Other Items"}
    return inventory.fillna(url_placeholders).select("hostid", "ip", *ATTRIBUTES)


def inventory_by_ip(
    inventory: DataFrame, columns: Sequence[str] = ATTRIBUTES
) -> Lookup:
    """Build an exact-match lookup on ``ip``, keeping the lowest ``hostid`` per address to avoid join fan-out."""
    entries = inventory.filter(is_filled("ip")).select("ip", "hostid", *columns)
    return Lookup(first_per_key(entries, ["ip"], ["hostid"]).drop("hostid"), ["ip"])


def enrich_flow_endpoints(flows: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``client_hostname``, ``client_group``, ``server_hostname`` and ``server_group``."""
    host_lookup = inventory_by_ip(
        inventory.withColumnRenamed("host_group", "group"), ["hostname", "group"]
    )
    return host_lookup.attach(
        host_lookup.attach(flows, ["client_ip"], prefix="client_"),
        ["server_ip"],
        prefix="server_",
    )


def device_fields() -> dict[str, Column]:
    """Return the default saved fields for a device record. The IP aliases let flow filters apply to devices."""
    return {
        "client_ip": F.col("ip"),
        "server_ip": F.col("ip"),
        "device_hostname": F.try_element_at("additional", F.lit("Hostname")),
        "device_status": F.try_element_at("additional", F.lit("Status")),
    }


def with_saved_fields(
    devices: DataFrame, inventory: DataFrame, fields: Mapping[str, Column] | None = None
) -> DataFrame:
    """Enrich device records with the derived ``fields`` and, in a single join, all inventory attributes."""
    with_derived_fields = devices.withColumns(
        dict(device_fields() if fields is None else fields)
    ).drop("additional")
    return inventory_by_ip(inventory).attach(with_derived_fields)


def inventory_view(
    devices: DataFrame,
    inventory: DataFrame,
    ips: Collection[str] | None = None,
    limit: int = 1000,
) -> DataFrame:
    """Return device records that match the inventory, sorted by IP address. ``ips`` filters them for a drilldown."""
    device_records = devices.select("payload_id", "ip")
    if ips is not None:
        device_records, inventory = (
            df.filter(F.col("ip").isin(*ips)) for df in (device_records, inventory)
        )
    matched_devices = (
        inventory_by_ip(inventory)
        .attach(device_records, how="inner")
        .withColumn("_number", ip_to_long("ip"))
    )
    return top_rows(
        matched_devices, [F.asc_nulls_last("_number"), "ip", "payload_id"], limit
    ).drop("_number")


def list_host_records(records: DataFrame) -> DataFrame:
    """Flatten the nested fields of exported host records into scalar and array columns."""
    empty_array = F.array().cast("array<string>")
    return records.select(
        "payload_id",
        "host_pos",
        "hostid",
        "host",
        "name",
        "status",
        F.col("inventory").isNotNull().alias("has_inventory"),
        F.col("inventory.name").alias("inventory_name"),
        F.coalesce("interfaces.ip", empty_array).alias("interface_ips"),
        F.coalesce("hostgroups.name", empty_array).alias("group_names"),
    )
