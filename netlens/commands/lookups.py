"""Commands that import, sync and export the inventories and lookups."""

from __future__ import annotations

import argparse
from argparse import Namespace
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from netlens.commands.options import (
    DATA_OPTION,
    command,
    multi_value_option,
    option,
    read_tables,
    required_option,
    flag_option,
)
from netlens.jobs import ipam_sync
from netlens.jobs.inventory_sync import sync_inventory
from netlens.jobs.response_import import import_responses
from netlens.operators.inventory import MonitorLinks
from netlens.operators.ipam import AddressFilter
from netlens.schemas import SUBNET_LOOKUP
from netlens.sources import lookup_files
from netlens.sources.snapshots import SnapshotTable

_LOOKUP_FILE_OPTIONS = (
    required_option("--lookup", "path of the stored lookup"),
    required_option("--files", "the lookup's file, or folder of files"),
    option(
        "--form",
        "the form of the files",
        choices=lookup_files.FORMATS,
        default=lookup_files.CSV,
    ),
)


@command(
    "import-responses",
    required_option(
        "--responses", "folder of files laid out as <kind>/<origin>/<name>"
    ),
    DATA_OPTION,
)
def _import_responses(spark: SparkSession, args: Namespace) -> None:
    """Build the host, item, history, subnet and address tables from saved API responses."""
    import_responses(spark, args.responses, args.data)


@command(
    "import-lookup",
    *_LOOKUP_FILE_OPTIONS,
    multi_value_option(
        "--columns", "the lookup's columns", default=SUBNET_LOOKUP.names[1:]
    ),
)
def _import_lookup(spark: SparkSession, args: Namespace) -> None:
    """Replace a stored lookup with the content of CSV files or lookup documents."""
    lookup_df = lookup_files.read_lookup(spark, args.files, args.form, args.columns)
    SnapshotTable(spark, args.lookup).replace_if_changed(
        lookup_df.withColumnRenamed("row_pos", "row_no")
    )


@command(
    "export-lookup",
    *_LOOKUP_FILE_OPTIONS,
    option("--order", "the column that orders the rows", default="row_no"),
)
def _export_lookup(spark: SparkSession, args: Namespace) -> None:
    """Write a stored lookup as CSV files or lookup documents."""
    lookup_df = SnapshotTable(spark, args.lookup).read()
    export = lookup_files.LookupExport(
        lookup_df,
        PurePosixPath(args.lookup).stem,
        lookup_df.drop(args.order).columns,
        args.order,
    )
    export.write(args.files, args.form)


@command(
    "sync-inventory",
    DATA_OPTION,
    required_option("--lookup", "path of the stored inventory lookup"),
    option(
        "--history-link",
        "start of the links to ping history",
        default=MonitorLinks.history,
    ),
    option(
        "--charts-link", "start of the links to charts", default=MonitorLinks.charts
    ),
    flag_option("--allow-empty", "let an empty inventory replace the stored one"),
)
def _sync_inventory(spark: SparkSession, args: Namespace) -> None:
    """Replace the inventory lookup if the hosts have changed."""
    links = MonitorLinks(args.history_link, args.charts_link)
    sync_inventory(
        *read_tables(spark, args, "mon_hosts", "mon_items"),
        args.lookup,
        links,
        args.allow_empty,
    )


@command(
    "sync-ipam",
    required_option("--sources", "export folders, highest priority first", nargs="+"),
    required_option("--lookup", "path of the stored host and subnet lookup"),
    flag_option(
        "--own-ranks",
        "the one source holds several databases, told apart by source_rank",
    ),
    flag_option("--skip-unreadable", "go on without sources that cannot be read"),
    multi_value_option(
        "--include-sections", "take addresses only from these section ids"
    ),
    multi_value_option(
        "--exclude-sections", "take no addresses from these section ids"
    ),
    multi_value_option(
        "--exclude-prefixes",
        "leave out entries whose description starts with one of these",
    ),
    option("--excluded", "table for the entries that those prefixes left out"),
    *(
        option(
            f"--{state}",
            f"take {state} addresses",
            action=argparse.BooleanOptionalAction,
            default=default,
        )
        for state, default in (("offline", False), ("reserved", True), ("dhcp", True))
    ),
)
def _sync_ipam(spark: SparkSession, args: Namespace) -> None:
    """Merge IPAM databases into the host and subnet lookup."""
    sources = [
        ipam_sync.IpamSource(path, None if args.own_ranks else rank)
        for rank, path in enumerate(args.sources)
    ]
    address_filter = AddressFilter(
        args.include_sections,
        args.exclude_sections,
        args.offline,
        args.reserved,
        args.dhcp,
    )
    report = ipam_sync.sync_ipam(
        spark,
        sources,
        args.lookup,
        address_filter,
        args.exclude_prefixes,
        args.skip_unreadable,
    )
    if args.excluded:
        SnapshotTable(spark, args.excluded).replace(report.excluded_rows)
