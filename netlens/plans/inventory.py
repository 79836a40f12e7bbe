"""Queries that build the host inventory and use it to enrich other tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from netlens.functions.times import TimeRange
from netlens.jobs.inventory_sync import sync_inventory
from netlens.operators import inventory, traffic
from netlens.operators.sets import snapshot_diff
from netlens.plans import AS_OF
from netlens.sources import payloads
from netlens.sources.snapshots import SnapshotTable
from netlens.sources.tables import read_table, spread
from netlens.workspace import new_folder


def _read_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mon_hosts")


def _read_saved_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "saved_payloads"))


def _load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.build_inventory(
        _read_hosts(spark, data_dir), read_table(spark, data_dir, "mon_items")
    )


def inventory_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the host records into a new stored inventory lookup, and return it."""
    path = new_folder(spark, "inventory")
    sync_inventory(
        _read_hosts(spark, data_dir), read_table(spark, data_dir, "mon_items"), path
    )
    return SnapshotTable(spark, path).read()


def host_export_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hosts from saved responses, and log the number of failed and malformed responses."""
    saved_payloads = _read_saved_payloads(spark, data_dir)
    payloads.log_outcomes(saved_payloads, [payloads.HOST_RESPONSE])
    return inventory.list_host_records(payloads.read_host_export(saved_payloads))


def export_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and malformed responses per kind, to distinguish an outage from an empty source."""
    return payloads.count_payload_outcomes(_read_saved_payloads(spark, data_dir))


def inventory_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory rows whose occurrence counts differ between the current hosts and the saved export."""
    current_hosts = _read_hosts(spark, data_dir)
    exported_hosts = payloads.read_host_export(_read_saved_payloads(spark, data_dir))
    return snapshot_diff(
        *(
            inventory.derive_host_attributes(hosts).drop("hostid")
            for hosts in (current_hosts, exported_hosts)
        )
    )


def device_saved_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device observation with its address aliases, reported name and status, and inventory attributes."""
    devices = payloads.read_devices(_read_saved_payloads(spark, data_dir)).drop(
        "received_at"
    )
    return inventory.with_saved_fields(devices, _load_inventory(spark, data_dir))


def inventory_device_view(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    ips: Collection[str] | None = None,
) -> DataFrame:
    """Return the first 1,000 known-device observations in the last 15 minutes, sorted by IP; filter with ``ips``."""
    recent_payloads = _read_saved_payloads(spark, data_dir).filter(
        TimeRange.before(now).contains("received_at")
    )
    return inventory.inventory_view(
        payloads.read_devices(recent_payloads), _load_inventory(spark, data_dir), ips
    )


def flow_endpoint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich both endpoints of each flow with their inventory host name and groups."""
    flows = read_table(spark, data_dir, "flows").select(
        "flow_id", "client_ip", "server_ip"
    )
    return inventory.enrich_flow_endpoints(
        flows, inventory.derive_host_attributes(_read_hosts(spark, data_dir))
    )


def group_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily traffic matrix between inventory groups."""
    attributes = inventory.derive_host_attributes(_read_hosts(spark, data_dir))
    return traffic.build_group_matrix(read_table(spark, data_dir, "flows"), attributes)
