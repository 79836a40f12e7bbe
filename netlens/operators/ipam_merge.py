"""Merge multiple IPAM sources into the host and subnet lookup table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import any_of, fill_null
from netlens.functions.text import concat_parts, is_filled
from netlens.operators.ipam import subnet_cidr
from netlens.operators.ranking import first_per_key, last_per_key

ADDRESS, SUBNET = "address", "subnet"
# Description that marks a DHCP lease pool, which does not identify a host or site.
DHCP_POOL = "DHCP range"

ADDED = "added"
MODIFIED = "modified"
UNCHANGED = "unchanged"
KEPT = "kept"
EXCLUDED, SHADOWED = "excluded", "shadowed"


def to_cidr_entries(addresses: DataFrame, subnets: DataFrame) -> DataFrame:
    """Convert addresses to /32 entries named by hostname and subnets to entries named by description. Skip IPv6."""
    description = fill_null("description", "")

    def build_entries(
        df: DataFrame, kind: str, cidr: Column, name: Column
    ) -> DataFrame:
        columns = (
            F.lit(kind).alias("kind"),
            cidr.alias("cidr"),
            name.alias("name"),
            description.alias("description"),
        )
        return df.select(*columns, "source_rank", "pos")

    hosts = addresses.filter(
        is_filled("ip") & ~F.col("ip").contains(":") & (description != DHCP_POOL)
    )
    networks = subnets.filter(
        is_filled("subnet") & is_filled("mask") & ~F.col("subnet").contains(":")
    )
    return build_entries(
        hosts, ADDRESS, concat_parts(F.col("ip"), "/32"), fill_null("hostname", "")
    ).unionByName(build_entries(networks, SUBNET, subnet_cidr(), description))


def deduplicate_by_source_priority(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by kind and CIDR, keeping the first row from the highest-priority source.

    If that row is a DHCP pool, the subnet is dropped without falling back to a lower-priority source.
    """
    deduplicated = first_per_key(entries, ["kind", "cidr"], ["source_rank", "pos"])
    return deduplicated.filter(F.col("description") != DHCP_POOL)


def exclude_by_prefix(entries: DataFrame, prefixes: Collection[str]) -> DataFrame:
    """Flag entries as ``excluded`` if their description starts with any of the non-empty ``prefixes``."""
    return entries.withColumn(
        "excluded",
        any_of(
            F.col("description").startswith(prefix) for prefix in prefixes if prefix
        ),
    )


def select_sync_entries(
    addresses: DataFrame, subnets: DataFrame, excluded_prefixes: Collection[str] = ()
) -> DataFrame:
    """Return the candidate entries for a sync. Excluded entries do not fall back to a lower-priority duplicate."""
    return exclude_by_prefix(
        deduplicate_by_source_priority(to_cidr_entries(addresses, subnets)),
        excluded_prefixes,
    )


def _join_stored_and_incoming(
    stored: DataFrame, entries: DataFrame, how: str
) -> DataFrame:
    """Return one row per CIDR with its ``address`` and ``subnet`` entries, the ``old`` row, and the ``outcome``.

    ``new`` is the entry to write: the first non-excluded entry, with the address taking precedence over the subnet.
    """
    entry = F.struct("kind", "name", "description", "source_rank", "excluded")
    incoming = entries.groupBy("cidr").agg(
        *(
            F.max(F.when(F.col("kind") == kind, entry)).alias(kind)
            for kind in (ADDRESS, SUBNET)
        )
    )
    latest = last_per_key(stored, ["cidr"], ["row_no"])
    existing = latest.select(
        "cidr", F.struct(*latest.drop("cidr").columns).alias("old")
    )

    new, old = F.col("new"), F.col("old")
    selected_entry = F.coalesce(
        *(F.when(~F.col(kind)["excluded"], F.col(kind)) for kind in (ADDRESS, SUBNET))
    )
    same_description = (new["kind"] == SUBNET) | (
        new["description"] == old["description"]
    )
    outcome = (
        F.when(new.isNull(), F.when(old.isNotNull(), KEPT))
        .when(old.isNull(), ADDED)
        .when((new["name"] == old["name"]) & same_description, UNCHANGED)
        .otherwise(MODIFIED)
    )
    return (
        incoming.withColumn("new", selected_entry)
        .join(existing, "cidr", how)
        .withColumn("outcome", outcome)
    )


def upsert_lookup(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert ``entries`` into the stored lookup, returning one row per CIDR with its ``outcome``.

    Addresses update the name and description; subnets update only the name. All other columns and rows are kept
    to preserve manual edits. Inserted rows have ``''`` in unset columns and a null ``row_no``.
    """
    new, old = F.col("new"), F.col("old")
    updates = {
        "name": new["name"],
        "description": F.when(new["kind"] == ADDRESS, new["description"]),
    }

    def merge_column(name: str) -> Column:
        if name == "cidr":
            return F.col(name)
        default = None if name == "row_no" else ""
        return F.coalesce(
            updates.get(name, F.lit(None)),
            F.when(old.isNull(), default).otherwise(old[name]),
        ).alias(name)

    joined = _join_stored_and_incoming(stored, entries, "full_outer").filter(
        F.col("outcome").isNotNull()
    )
    return joined.select(*map(merge_column, stored.columns), "outcome")


def merge_summary(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Count expected sync outcomes by source and kind. A subnet is ``shadowed`` if an address overrides it."""
    joined = _join_stored_and_incoming(stored, entries, "left")
    exploded = joined.select(
        F.col("new.kind").alias("written_kind"),
        "outcome",
        F.inline(F.array(ADDRESS, SUBNET)),
    )
    outcome = (
        F.when(F.col("excluded"), EXCLUDED)
        .when(F.col("kind") != F.col("written_kind"), SHADOWED)
        .otherwise(F.col("outcome"))
    )
    counts = (
        F.count_if(outcome == name).alias(name)
        for name in (ADDED, MODIFIED, UNCHANGED, EXCLUDED, SHADOWED)
    )
    return (
        exploded.filter(F.col("kind").isNotNull())
        .groupBy("source_rank", "kind")
        .agg(*counts)
    )
