"""Queries over the IPAM sources and the stored host and subnet lookup table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.jobs.ipam_sync import IpamSource, sync_ipam
from netlens.operators import ipam, ipam_capacity, ipam_merge, traffic
from netlens.operators.ipam import AddressFilter
from netlens.operators.sets import union_relaxed
from netlens.operators.subnets import network_hierarchy
from netlens.plans import AS_OF
from netlens.sources import lookup_files, payloads
from netlens.sources.snapshots import SnapshotTable
from netlens.sources.tables import read_table
from netlens.workspace import new_folder

EXCLUDED_PREFIXES = ("temp", "retired")
STATIC_ADDRESSES = AddressFilter(
    ("1", "2", "3"), exclude_sections=("3",), offline=True, reserved=False, dhcp=False
)


def _read_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ipam_addresses")


def _read_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ipam_subnets")


def _read_subnet_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subnet_lookup")


def _read_export_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return payloads.read_ipam_export(read_table(spark, data_dir, "saved_payloads"))


def ipam_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all IPAM sources into a working copy of the lookup table and return each row with its merge outcome."""
    working_copy = SnapshotTable(spark, new_folder(spark, "subnet-lookup"))
    working_copy.replace(_read_subnet_lookup(spark, data_dir))
    report = sync_ipam(
        spark,
        [IpamSource(data_dir)],
        working_copy.path,
        excluded_prefixes=EXCLUDED_PREFIXES,
    )
    return report.merged.drop("row_no")


def ipam_cidr_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-precedence entry for each address and subnet, flagging those excluded by description."""
    subnets = _read_subnets(spark, data_dir)
    addresses = ipam.filter_ipam_addresses(_read_addresses(spark, data_dir), subnets)
    return ipam_merge.select_sync_entries(addresses, subnets, EXCLUDED_PREFIXES)


def ipam_sync_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sync and return a summary of the changes per source and entry type."""
    return ipam_merge.merge_summary(
        _read_subnet_lookup(spark, data_dir), ipam_cidr_entries(spark, data_dir)
    )


def ipam_export_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entries in the saved IPAM responses, logging the number of failed and malformed responses."""
    payloads.log_outcomes(
        read_table(spark, data_dir, "saved_payloads"), payloads.IPAM_KINDS
    )
    return _read_export_entries(spark, data_dir)


def ipam_address_records(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return each address that is not offline, with its subnet, section, VLAN, device, tag, state and last-seen time."""
    addresses = ipam.filter_ipam_addresses(
        _read_addresses(spark, data_dir), _read_subnets(spark, data_dir)
    )
    return ipam.enrich_addresses(addresses, _read_export_entries(spark, data_dir), now)


def ipam_address_filter(
    spark: SparkSession, data_dir: str, rules: AddressFilter = STATIC_ADDRESSES
) -> DataFrame:
    """Return the reason each address is included or excluded by the given section and state filters."""
    classified = ipam.classify_addresses(
        _read_addresses(spark, data_dir), _read_subnets(spark, data_dir), rules
    )
    return classified.select("pos", "source_rank", "ip", "section_id", "decision")


def ipam_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses that conflict across IPAM sources, and which source's name takes precedence."""
    return ipam.source_conflicts(_read_addresses(spark, data_dir))


def ipam_bulk_search(
    spark: SparkSession, data_dir: str, tag_id: str = "3"
) -> DataFrame:
    """Run six IPAM searches and union the results.

    Addresses are searched by the IPs in alerts, by the MACs of those matches, by monitored hostname and by tag.
    Subnets are searched by the lookup table's CIDRs and by the subnet IDs of the hostname matches.
    """
    addresses = _read_addresses(spark, data_dir).select(
        "pos", "source_rank", "subnet_id", "ip", "hostname", "mac", "tag_id"
    )
    subnets = _read_subnets(spark, data_dir).select(
        "pos", "source_rank", "id", ipam.subnet_cidr().alias("cidr")
    )
    alert_ips = read_table(spark, data_dir, "alerts").select(
        F.explode(F.array("client_ip", "server_ip")).alias("ip")
    )
    host_names = read_table(spark, data_dir, "mon_hosts").select(
        F.col("host").alias("hostname")
    )

    ip_matches = ipam.search_ipam(addresses, alert_ips)
    hostname_matches = ipam.search_ipam(addresses, host_names)
    matches_by_key = {
        "ip": ip_matches,
        "hostname": hostname_matches,
        "mac": ipam.search_ipam(addresses, ip_matches.select("mac")),
        "tag": addresses.withColumnRenamed("tag_id", "tag").filter(
            F.col("tag") == tag_id
        ),
        "cidr": ipam.search_ipam(
            subnets, _read_subnet_lookup(spark, data_dir).select("cidr")
        ),
        "id": ipam.search_ipam(
            subnets,
            hostname_matches.select("source_rank", F.col("subnet_id").alias("id")),
        ),
    }
    return union_relaxed(
        matches.select(
            F.lit(key).alias("search_by"),
            "pos",
            "source_rank",
            F.col(key).alias("search_key"),
        )
        for key, matches in matches_by_key.items()
    )


def ipam_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the children of each section, VLAN, VRF, device, subnet and layer-2 domain."""
    return ipam.list_children(
        _read_addresses(spark, data_dir),
        _read_subnets(spark, data_dir),
        _read_export_entries(spark, data_dir),
    )


def ipam_subnet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capacity and the used and free address counts of each registered subnet."""
    return ipam_capacity.subnet_usage(
        _read_subnets(spark, data_dir), _read_addresses(spark, data_dir)
    )


def ipam_first_free_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest unused address in each registered subnet."""
    return ipam_capacity.first_free_address(
        _read_subnets(spark, data_dir), _read_addresses(spark, data_dir)
    )


def address_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile IPv4 addresses across IPAM, monitoring and flows to find unregistered, unmonitored and inactive ones."""
    hosts, flows = (
        read_table(spark, data_dir, name) for name in ("mon_hosts", "flows")
    )
    return traffic.reconcile_addresses(flows, _read_addresses(spark, data_dir), hosts)


def subnet_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hierarchy of nested networks in the lookup table."""
    return network_hierarchy(_read_subnet_lookup(spark, data_dir))


def lookup_file_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the lookup table through CSV and lookup documents, and return the rows read back from both."""
    lookup = _read_subnet_lookup(spark, data_dir)
    output_dir = new_folder(spark, "lookup-files")
    columns = lookup.drop("row_no").columns
    export = lookup_files.LookupExport(lookup, "subnet_lookup", columns)
    loaded_dfs = []
    for file_format in lookup_files.FORMATS:
        export.write(f"{output_dir}/{file_format}", file_format)
        df = lookup_files.read_lookup(
            spark, f"{output_dir}/{file_format}", file_format, columns
        )
        loaded_dfs.append(df.select(F.lit(file_format).alias("file_format"), "*"))
    return union_relaxed(loaded_dfs)
