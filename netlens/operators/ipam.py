"""Filter, enrich and search addresses and subnets from IP address management (IPAM) databases.

Rows from multiple sources share a table. ``source_rank`` identifies the source (0 is the highest priority), and
IDs are scoped to their source. ``pos`` is the order in which rows were fetched.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import all_of, fill_null, recode
from netlens.functions.text import concat_parts, is_filled
from netlens.functions.times import to_epoch_ms, parse_plain_time
from netlens.operators.lookup import Lookup
from netlens.operators.ranking import first_per_key, last_per_key
from netlens.operators.sets import union_relaxed

# Address state codes. An address without a state is active.
OFFLINE = "0"
ACTIVE = "1"
RESERVED = "2"
DHCP = "3"
STATE_NAMES = {OFFLINE: "Offline", ACTIVE: "Active", RESERVED: "Reserved", DHCP: "DHCP"}

KEPT = "kept"


@dataclass(frozen=True)
class AddressFilter:
    """Rules for filtering addresses by section ID and state. An empty include list allows all sections."""

    include_sections: Collection[str] = ()
    exclude_sections: Collection[str] = ()
    offline: bool = False
    reserved: bool = True
    dhcp: bool = True


def subnet_cidr() -> Column:
    """Build a subnet's CIDR string without validating it. Return null if ``subnet`` or ``mask`` is null."""
    return concat_parts(F.col("subnet"), "/", F.col("mask"))


def attach_subnets(addresses: DataFrame, subnets: DataFrame) -> DataFrame:
    """Left join each address to its assigned subnet's details and add a ``has_subnet`` flag.

    Subnets are deduplicated by source and ID, keeping the first row fetched.
    """
    subnet_details = subnets.filter(is_filled("id")).select(
        "source_rank",
        "id",
        "pos",
        F.lit(True).alias("has_subnet"),
        concat_parts(fill_null("subnet", ""), "/", fill_null("mask", "")).alias(
            "subnet"
        ),
        F.col("description").alias("subnet_description"),
        "section_id",
        "vlan_id",
        "vrf_id",
    )
    lookup = Lookup(
        first_per_key(subnet_details, ["source_rank", "id"], ["pos"]).drop("pos"),
        ["source_rank", "id"],
    )
    return lookup.attach(addresses, ["source_rank", "subnet_id"]).fillna(
        {"has_subnet": False}
    )


def classify_addresses(
    addresses: DataFrame, subnets: DataFrame, rules: AddressFilter = AddressFilter()
) -> DataFrame:
    """Add subnet details and a ``decision`` to each address: ``kept``, or the first matching exclusion reason."""
    section = F.col("section_id")
    state = F.col("state")
    is_included = section.isin(*rules.include_sections).eqNullSafe(True) | F.lit(
        not rules.include_sections
    )
    decision = (
        F.when(~F.col("has_subnet"), "no_subnet")
        .when(~is_included, "not_included")
        .when(section.isin(*rules.exclude_sections), "excluded_section")
    )
    for code, is_allowed in (
        (OFFLINE, rules.offline),
        (RESERVED, rules.reserved),
        (DHCP, rules.dhcp),
    ):
        if not is_allowed:
            decision = decision.when(state == code, STATE_NAMES[code].lower())
    return attach_subnets(addresses, subnets).withColumn(
        "decision", decision.otherwise(KEPT)
    )


def filter_ipam_addresses(
    addresses: DataFrame, subnets: DataFrame, rules: AddressFilter = AddressFilter()
) -> DataFrame:
    """Return the addresses that pass ``rules``, with their subnet details."""
    return (
        classify_addresses(addresses, subnets, rules)
        .filter(F.col("decision") == KEPT)
        .drop("decision", "has_subnet")
    )


def enrich_addresses(
    addresses: DataFrame, entries: DataFrame, now: datetime
) -> DataFrame:
    """Build full address records, resolving IDs to labels. ``addresses`` must already include subnet details.

    ``entries`` come from the saved responses; the latest entry for each ID provides the label.
    """
    join_keys = ["source_rank", "kind", "entry_id"]
    valid_entries = entries.filter(is_filled("entry_id")).select(
        *join_keys, "label", "payload_id", "entry_pos"
    )
    labels = Lookup(
        last_per_key(valid_entries, join_keys, ["payload_id", "entry_pos"]).select(
            *join_keys, "label"
        ),
        join_keys,
    )
    for entity in ("section", "vlan", "device", "tag"):
        addresses = labels.attach(
            addresses,
            ["source_rank", F.lit(f"{entity}s"), f"{entity}_id"],
            prefix=f"{entity}_",
        )
    return addresses.select(
        "pos",
        F.lit(to_epoch_ms(now)).cast("long").alias("timestamp_ms"),
        "ip",
        "hostname",
        "description",
        "mac",
        "owner",
        "subnet",
        "subnet_description",
        fill_null("section_label", "").alias("section"),
        F.col("vlan_label").alias("vlan"),
        fill_null("device_label", "").alias("device"),
        recode(fill_null("state", ACTIVE), STATE_NAMES, default="Unknown").alias(
            "state"
        ),
        fill_null("tag_label", "").alias("tag"),
        "note",
        F.unix_millis(parse_plain_time("last_seen")).alias("last_seen_ms"),
    )


def source_conflicts(addresses: DataFrame) -> DataFrame:
    """Find IPs whose hostname or description differs across sources, using each source's first row per IP."""
    records = (
        addresses.filter(is_filled("ip"))
        .select("ip", "source_rank", "pos", "hostname", "description")
        .fillna("")
    )
    compared_fields = F.struct("hostname", "description")
    return (
        first_per_key(records, ["ip", "source_rank"], ["pos"])
        .groupBy("ip")
        .agg(
            F.count("*").alias("sources"),
            F.min("source_rank").alias("first_rank"),
            F.min_by("hostname", "source_rank").alias("first_hostname"),
            F.sort_array(F.collect_set("hostname")).alias("hostnames"),
            (F.min(compared_fields) != F.max(compared_fields)).alias("disputed"),
        )
        .filter("disputed")
        .drop("disputed")
    )


def search_ipam(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys`` on all columns of ``keys``. Null or empty keys never match."""
    valid_keys = keys.filter(
        all_of(is_filled(F.col(name).cast("string")) for name in keys.columns)
    )
    return Lookup(valid_keys.distinct(), keys.columns).matching(df)


def list_children(
    addresses: DataFrame, subnets: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the distinct links from subnets, addresses and VLANs to parents that exist in the same source."""

    def build_links(
        children: DataFrame, kind: str, id_column: str, **parent_columns: str
    ) -> DataFrame:
        parent_ids = F.create_map(
            *(
                part
                for item in parent_columns.items()
                for part in (F.lit(item[0]), item[1])
            )
        )
        return children.select(
            "source_rank",
            F.explode(parent_ids).alias("parent_kind", "parent_id"),
            F.lit(kind).alias("child_kind"),
            F.col(id_column).alias("child_id"),
        )

    candidate_links = union_relaxed(
        [
            build_links(
                subnets,
                "subnets",
                "id",
                sections="section_id",
                vlans="vlan_id",
                vrfs="vrf_id",
                devices="device_id",
            ),
            build_links(
                addresses, "addresses", "id", subnets="subnet_id", devices="device_id"
            ),
            build_links(
                entries.filter(F.col("kind") == "vlans"),
                "vlans",
                "entry_id",
                l2domains="domain_id",
            ),
        ]
    )
    parents = entries.select("source_rank", "kind", "entry_id").union(
        subnets.select("source_rank", F.lit("subnets"), "id")
    )
    parent_keys = parents.toDF("source_rank", "parent_kind", "parent_id")
    return search_ipam(
        candidate_links.filter(is_filled("child_id")), parent_keys
    ).distinct()
