"""Sync the stored inventory lookup with the monitoring system."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from netlens.operators.inventory import MonitorLinks, build_inventory
from netlens.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)


def sync_inventory(
    hosts: DataFrame,
    items: DataFrame,
    lookup_path: str,
    links: MonitorLinks = MonitorLinks(),
    allow_empty: bool = False,
) -> str:
    """Create the lookup, or replace it if it has changed. Return ``created``, ``replaced`` or ``unchanged``.

    An empty inventory usually indicates a failed fetch, so it replaces an existing one only if ``allow_empty`` is set.
    An interrupted write leaves the previous snapshot active.
    """
    lookup_table = SnapshotTable(hosts.sparkSession, lookup_path)
    outcome = lookup_table.replace_if_changed(
        build_inventory(hosts, items, links), allow_empty
    )
    log.info("inventory lookup %s: %s", lookup_path, outcome)
    return outcome
