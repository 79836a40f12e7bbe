"""Host and subnet lookup: longest-prefix matching, private/public classification and network hierarchy."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions import ip
from netlens.functions.columns import fill_null
from netlens.functions.text import is_filled
from netlens.operators.lookup import Lookup
from netlens.operators.ranking import last_per_key
from netlens.workspace import checkpoint

PRIVATE, PUBLIC = "Private", "Public"

_NETWORK = ["network", "prefix_len"]
_SLOT_BITS = 8
_SLOTS = 2**_SLOT_BITS
_WIDE_BLOCK, _NARROW_BLOCK = 8, 24
_WORD_BITS = 64


def parse_networks(entries: DataFrame, cidr_col: str = "cidr") -> DataFrame:
    """Filter to entries with a valid IPv4 CIDR and add the numeric ``network`` address and ``prefix_len``."""
    network_cols = {
        "network": ip.cidr_network(cidr_col),
        "prefix_len": ip.cidr_prefix_length(cidr_col),
    }
    return entries.filter(ip.is_cidr(cidr_col)).withColumns(network_cols)


class SubnetMatcher:
    """Finds the longest-prefix match for an address. Duplicate networks resolve to the highest ``row_no``.

    A range join would compare every address with every entry. This uses a two-level direct index instead, based on
    Gupta, Lin and McKeown (1998). Prefixes up to /16 are indexed in /8 blocks and longer ones in /24 blocks. Each
    block is one row that stores the best match for all 256 values of the next octet. A lookup is then two equi-joins
    and two array reads, with no row fan-out or aggregation, so it also works on streaming DataFrames.

    ``within`` lists additional join keys, such as a version, that must be equal between a row and an entry.
    """

    def __init__(
        self, entries: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
    ) -> None:
        self.columns, self._within = list(columns), within
        networks = parse_networks(entries).select(
            *within, *_NETWORK, "row_no", F.struct(*columns).alias("entry")
        )
        latest_networks = last_per_key(networks, [*within, *_NETWORK], ["row_no"])
        blocks = Lookup(
            self._packed(_blocks(latest_networks, within)), [*within, "block"]
        )
        # There are at most 256 /8 blocks, so they can still be broadcast when the /24 level is too large.
        self._levels = {
            size: blocks.narrowed(F.col("block_len") == size)
            for size in (_NARROW_BLOCK, _WIDE_BLOCK)
        }

    def attach(self, df: DataFrame, address_col: str, prefix: str = "") -> DataFrame:
        """Add the best match's columns, prefixed with ``prefix``. They are null if no entry contains the address."""
        return self.attach_by_number(df, ip.ip_to_long(address_col), prefix)

    def attach_by_number(
        self, df: DataFrame, ip_long: Column, prefix: str = ""
    ) -> DataFrame:
        """Like ``attach``, for an address already parsed to a long."""
        matched = df.withColumns({"_address": ip_long, "_entry": F.lit(None)})
        for block_len, blocks in self._levels.items():
            host_bits = ip.ADDRESS_BITS - block_len
            best_match = self._winner(
                F.shiftright("_address", host_bits - _SLOT_BITS)
                .bitwiseAND(_SLOTS - 1)
                .cast("int")
            )
            matched = blocks.attach(
                matched,
                [*self._within, F.shiftright("_address", host_bits)],
                prefix="_block_",
            )
            matched = matched.select(
                *df.columns,
                "_address",
                F.coalesce("_entry", best_match).alias("_entry"),
            )
        return matched.select(
            *df.columns,
            *(self._field(name).alias(prefix + name) for name in self.columns),
        )

    def _packed(self, blocks: DataFrame) -> DataFrame:
        return blocks

    def _winner(self, slot: Column) -> Column:
        return F.get("_block_entries", F.get("_block_winners", slot))

    def _field(self, name: str) -> Column:
        return F.col("_entry")[name]


class _BitmapMatcher(SubnetMatcher):
    """A matcher specialised for a single non-null boolean column.

    Each block is two bitmaps: ``held`` marks slots with a match and ``raised`` those whose value is true. A block takes
    64 bytes regardless of its entry count, so the index can be broadcast long after a full one would force a shuffle.
    """

    def _packed(self, blocks: DataFrame) -> DataFrame:
        def pack_bitmap(bits_col: str) -> Column:
            def pack_word(offset: Column) -> Column:
                msb_first = F.reverse(F.slice(bits_col, offset + 1, _WORD_BITS))
                zero = F.lit(0).cast("long")
                return F.aggregate(
                    msb_first,
                    zero,
                    lambda acc, bit: F.shiftleft(acc, 1) + bit.cast("long"),
                )

            return F.transform(F.lit(list(range(0, _SLOTS, _WORD_BITS))), pack_word)

        bits = {
            "held": F.transform("winners", lambda index: index >= 0),
            "raised": F.transform(
                "winners",
                lambda index: fill_null(
                    F.get("entries", index)[self.columns[0]], False
                ),
            ),
        }
        return (
            blocks.withColumns(bits)
            .withColumns({name: pack_bitmap(name) for name in bits})
            .drop("entries", "winners")
        )

    def _winner(self, slot: Column) -> Column:
        word_index = F.shiftright(slot, 6)
        bit_index = slot.bitwiseAND(_WORD_BITS - 1)
        has_match, is_set = (
            F.getbit(F.get(f"_block_{name}", word_index), bit_index) == 1
            for name in ("held", "raised")
        )
        return F.when(has_match, is_set)

    def _field(self, name: str) -> Column:
        return F.col("_entry")


def _blocks(networks: DataFrame, within: Sequence[str]) -> DataFrame:
    """Index distinct networks as one row per block. At most 519 can overlap a block: 511 inside and 8 enclosing it."""
    is_wide = F.col("prefix_len") <= _WIDE_BLOCK + _SLOT_BITS
    slot_size = ip.network_size(F.col("block_len") + _SLOT_BITS)
    network_ranges = networks.withColumn(
        "block_len", F.when(is_wide, _WIDE_BLOCK).otherwise(_NARROW_BLOCK)
    ).select(
        *within,
        "block_len",
        "prefix_len",
        "entry",
        (F.col("network") / slot_size).cast("long").alias("first_slot"),
        (ip.network_size("prefix_len") / slot_size).cast("int").alias("slots"),
    )
    last_slot = F.col("first_slot") + F.col("slots") - 1
    block_ids = F.sequence(
        F.shiftright("first_slot", _SLOT_BITS), F.shiftright(last_slot, _SLOT_BITS)
    )
    slot_range = F.struct(
        "prefix_len",
        (F.col("first_slot") % _SLOTS).cast("int").alias("start"),
        F.least("slots", F.lit(_SLOTS)).alias("width"),
        "entry",
    )
    blocks = (
        network_ranges.withColumn("block", F.explode(block_ids))
        .groupBy(*within, "block_len", "block")
        .agg(F.sort_array(F.collect_list(slot_range)).alias("stripes"))
    )

    def overwrite_slots(acc: Column, index: Column) -> Column:
        start = F.get("stripes", index)["start"]
        width = F.get("stripes", index)["width"]
        before = F.slice(acc, 1, start)
        after = F.slice(acc, start + width + 1, _SLOTS)
        return F.concat(before, F.array_repeat(index, width), after)

    indices_by_prefix_len = F.sequence(F.lit(0), F.size("stripes") - 1)
    match_indices = F.aggregate(
        indices_by_prefix_len, F.array_repeat(F.lit(-1), _SLOTS), overwrite_slots
    )
    return blocks.withColumns(
        {"entries": F.col("stripes.entry"), "winners": match_indices}
    ).drop("stripes")


def lookup_cidr(
    df: DataFrame, address_col: str, entries: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from the longest-prefix match. For repeated lookups, reuse a ``SubnetMatcher`` instead."""
    return SubnetMatcher(entries, columns).attach(df, address_col)


class PrivacyClassifier:
    """Classifies addresses as private or public using the lookup entries that have a ``privacy`` value.

    An address is private only if its longest-prefix match among those entries is exactly ``Private``. No range is
    private by default, and entries that a sync added without a privacy value do not shadow broader ones.
    """

    # Start times of later lookup versions; empty for a static lookup.
    starts_us: Sequence[int] = ()

    def __init__(self, subnet_lookup: DataFrame, within: Sequence[str] = ()) -> None:
        labelled = subnet_lookup.filter(is_filled("privacy")).withColumn(
            "private", F.col("privacy") == PRIVATE
        )
        self._stated = checkpoint(labelled.select(*within, "cidr", "row_no", "private"))
        self._within = within
        self._flags = _BitmapMatcher(self._stated, ["private"], within)

    @cached_property
    def _matcher(self) -> SubnetMatcher:
        return SubnetMatcher(self._stated, ["private", "cidr"], self._within)

    def flag(self, df: DataFrame, address_col: str) -> DataFrame:
        """Add a non-null boolean ``private`` column."""
        return self.flag_by_number(df, ip.ip_to_long(address_col))

    def flag_by_number(self, df: DataFrame, ip_long: Column) -> DataFrame:
        """Like ``flag``, for an address already parsed to a long."""
        matched = self._flags.attach_by_number(df, ip_long, prefix="_privacy_")
        return matched.select(
            *df.columns, fill_null("_privacy_private", False).alias("private")
        )

    def classify(self, df: DataFrame, address_col: str) -> DataFrame:
        """Add the ``privacy`` label and the ``cidr`` of the matching entry, if any."""
        matched = self._matcher.attach(df, address_col, prefix="_privacy_")
        privacy = F.when(F.col("_privacy_private"), PRIVATE).otherwise(PUBLIC)
        return matched.select(
            *df.columns, privacy.alias("privacy"), F.col("_privacy_cidr").alias("cidr")
        )


def _distinct_networks(entries: DataFrame) -> Lookup:
    return Lookup(parse_networks(entries).select(*_NETWORK).distinct(), _NETWORK)


def _join_enclosing_networks(
    df: DataFrame, ip_long_col: str, networks: Lookup
) -> DataFrame:
    """Join each row to every network containing its address, with one probe per prefix length in use (at most 33)."""
    prefix_lengths = networks.entries.agg(F.collect_set("prefix_len")).first()[0]
    probes = df.withColumn(
        "prefix_len", F.explode(F.lit(sorted(prefix_lengths)).cast("array<int>"))
    )
    return networks.matching(
        probes.withColumn("network", ip.network_address(ip_long_col, "prefix_len"))
    )


def outermost_networks(entries: DataFrame) -> DataFrame:
    """Return ``(cidr, row_no)`` for each distinct network that is not contained in another."""
    networks = _distinct_networks(entries)
    enclosing = _join_enclosing_networks(
        networks.entries.select(F.col("network").alias("start")), "start", networks
    )
    shortest_prefixes = enclosing.groupBy("start").agg(
        F.min("prefix_len").alias("prefix_len")
    )
    roots = shortest_prefixes.filter(
        ip.network_address("start", "prefix_len") == F.col("start")
    )
    return roots.select(
        ip.format_cidr("start", "prefix_len").alias("cidr"),
        F.col("start").alias("row_no"),
    )


def network_hierarchy(entries: DataFrame) -> DataFrame:
    """Return the parent, depth, child count and descendant count of each distinct network."""
    networks = _distinct_networks(entries)
    subnets = networks.entries.toDF("inner_network", "inner_len")
    # Every network encloses itself, so the join drops none of them.
    ancestor_lengths = F.collect_list(
        F.when(F.col("prefix_len") < F.col("inner_len"), F.col("prefix_len"))
    )
    ancestors = (
        _join_enclosing_networks(subnets, "inner_network", networks)
        .groupBy("inner_network", "inner_len")
        .agg(F.sort_array(ancestor_lengths, asc=False).alias("above"))
    )
    # Emit one row for the network itself (step 0), its parent (step 1) and every further ancestor.
    ancestor_steps = F.posexplode(F.concat(F.array("inner_len"), "above")).alias(
        "step", "prefix_len"
    )
    step = F.col("step")
    summary = (
        ancestors.select("inner_network", "above", ancestor_steps)
        .groupBy(
            ip.network_address("inner_network", "prefix_len").alias("network"),
            "prefix_len",
        )
        .agg(
            F.max(F.when(step == 0, F.get("above", 0))).alias("parent_len"),
            F.max(F.when(step == 0, F.size("above"))).alias("depth"),
            F.count_if(step == 1).alias("children"),
            F.count_if(step > 0).alias("descendants"),
        )
    )
    return summary.select(
        ip.format_cidr("network", "prefix_len").alias("network"),
        ip.format_cidr(ip.network_address("network", "parent_len"), "parent_len").alias(
            "parent"
        ),
        "depth",
        "children",
        "descendants",
    )


def traffic_rollup(flows: DataFrame, entries: DataFrame) -> DataFrame:
    """Count internal, inbound and outbound flows and active addresses for every network larger than a single host.

    A flow is internal to a network containing one endpoint if and only if the network's prefix is no longer than the
    common prefix of both endpoints. Flows are therefore pre-aggregated by address and common prefix length, and only
    those aggregates are joined to the enclosing networks.
    """
    networks = _distinct_networks(
        entries.filter(ip.cidr_prefix_length("cidr") < ip.ADDRESS_BITS)
    )
    pair_counts = (
        flows.groupBy("client_ip", "server_ip")
        .count()
        .select(
            ip.ip_to_long("client_ip").alias("client"),
            ip.ip_to_long("server_ip").alias("server"),
            "count",
        )
    )
    endpoints = pair_counts.select(
        F.posexplode(F.array("client", "server")).alias("side", "address"),
        fill_null(ip.common_prefix_length("client", "server"), -1).alias("shared_len"),
        "count",
    )
    # The grouping set without ``shared_len`` adds one row per address, used to count active addresses.
    address_counts = (
        endpoints.filter(F.col("address").isNotNull())
        .groupingSets([["address", "shared_len"], ["address"]], "address", "shared_len")
        .agg(
            F.sum(F.when(F.col("side") == 0, F.col("count"))).alias("as_client"),
            F.sum(F.when(F.col("side") == 1, F.col("count"))).alias("as_server"),
        )
    )
    is_internal = F.col("prefix_len") <= F.col("shared_len")
    metrics = {
        "internal": F.sum(F.when(is_internal, F.col("as_client"))),
        "inbound": F.sum(F.when(~is_internal, F.col("as_server"))),
        "outbound": F.sum(F.when(~is_internal, F.col("as_client"))),
        "active_ips": F.count_if(F.col("shared_len").isNull()),
    }
    totals = (
        _join_enclosing_networks(address_counts, "address", networks)
        .groupBy(*_NETWORK)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    return networks.entries.join(totals, _NETWORK, "left").select(
        ip.format_cidr(*_NETWORK).alias("network"),
        *(fill_null(name, 0).alias(name) for name in metrics),
    )
