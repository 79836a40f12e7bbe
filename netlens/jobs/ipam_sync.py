"""Upsert entries from multiple IPAM sources into the host and subnet lookup, resolving conflicts by source priority."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.operators.ipam import AddressFilter, filter_ipam_addresses
from netlens.operators.ipam_merge import (
    ADDED,
    MODIFIED,
    UNCHANGED,
    upsert_lookup,
    select_sync_entries,
)
from netlens.operators.ranking import number_rows
from netlens.operators.sets import union_relaxed
from netlens.schemas import SUBNET_LOOKUP
from netlens.sources.snapshots import SnapshotTable
from netlens.sources.tables import read_table
from netlens.workspace import checkpoint, observe_metrics

log = logging.getLogger(__name__)


class UnreadableSourceError(RuntimeError):
    """Raised when an IPAM export is missing or corrupt."""


@dataclass(frozen=True)
class IpamSource:
    """A folder containing the ``ipam_addresses`` and ``ipam_subnets`` tables. The lowest rank takes precedence.

    Leave ``rank`` unset for a multi-database export that already has a ``source_rank`` column.
    """

    folder: str
    rank: int | None = None


@dataclass(frozen=True)
class IpamReport:
    """Result of a sync: row counts, the merged and excluded rows, and the folders of any skipped sources."""

    added: int
    modified: int
    unchanged: int
    excluded: int
    merged: DataFrame
    excluded_rows: DataFrame
    skipped_sources: list[str]

    @property
    def written(self) -> bool:
        return self.added + self.modified > 0


def union_sources(
    spark: SparkSession, sources: Sequence[IpamSource], skip_unreadable: bool = False
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Union all readable sources and return the addresses, the subnets and the folders of skipped sources.

    ``skip_unreadable`` is off by default because it lets a lower-priority source overwrite a missing source's names.
    """
    if len({source.rank for source in sources}) < len(sources):
        raise ValueError("sources need distinct ranks, since their ids are local")
    source_tables, skipped_folders = [], []
    for source in sources:
        try:
            source_tables.append(
                [
                    _read(spark, source, table)
                    for table in ("ipam_addresses", "ipam_subnets")
                ]
            )
        except (PySparkException, Py4JJavaError) as error:
            if not skip_unreadable:
                raise UnreadableSourceError(
                    f"cannot read the export in {source.folder}"
                ) from error
            log.warning("going on without the export in %s: %s", source.folder, error)
            skipped_folders.append(source.folder)
    if not source_tables:
        raise UnreadableSourceError("there is no readable source")
    addresses, subnets = map(union_relaxed, zip(*source_tables))
    return addresses, subnets, skipped_folders


def _read(spark: SparkSession, source: IpamSource, table: str) -> DataFrame:
    df = read_table(spark, source.folder, table)
    # count() reads every file footer, so corrupt files fail here, where the error can be attributed to its source.
    log.info("%s has %d rows in %s", source.folder, df.count(), table)
    return (
        df if source.rank is None else df.withColumn("source_rank", F.lit(source.rank))
    )


def sync_ipam(
    spark: SparkSession,
    sources: Sequence[IpamSource],
    lookup_path: str,
    rules: AddressFilter = AddressFilter(),
    excluded_prefixes: Collection[str] = (),
    skip_unreadable: bool = False,
) -> IpamReport:
    """Upsert the highest-priority entries into the lookup table, creating it if needed, and report the changes.

    Nothing is written unless a row is added or modified. An interrupted write leaves the previous snapshot intact.
    """
    addresses, subnets, skipped_folders = union_sources(spark, sources, skip_unreadable)
    entries, exclusion_metrics = observe_metrics(
        select_sync_entries(
            filter_ipam_addresses(addresses, subnets, rules), subnets, excluded_prefixes
        ),
        excluded=F.count_if("excluded"),
    )
    entries = checkpoint(entries)

    lookup = SnapshotTable(spark, lookup_path)
    merged, upsert_metrics = observe_metrics(
        upsert_lookup(lookup.read(SUBNET_LOOKUP), entries),
        **{
            outcome: F.count_if(F.col("outcome") == outcome)
            for outcome in (ADDED, MODIFIED, UNCHANGED)
        },
        last_row_no=fill_null(F.max("row_no"), 0),
    )
    merged = checkpoint(merged)

    counts = {**upsert_metrics.get, **exclusion_metrics.get}
    last_row_no = counts.pop("last_row_no")
    report = IpamReport(
        **counts,
        merged=merged,
        excluded_rows=entries.filter("excluded"),
        skipped_sources=skipped_folders,
    )
    if report.written:
        lookup.replace(_number_new_rows(merged.drop("outcome"), last_row_no))
    log.info(
        "synced %d sources into %s: %s",
        len(sources) - len(skipped_folders),
        lookup_path,
        counts,
    )
    return report


def _number_new_rows(merged: DataFrame, last_row_no: int) -> DataFrame:
    is_new = F.col("row_no").isNull()
    new_rows = number_rows(merged.filter(is_new), ["cidr"]).withColumn(
        "row_no", F.col("row_pos") + last_row_no + 1
    )
    return merged.filter(~is_new).unionByName(new_rows.drop("row_pos"))
