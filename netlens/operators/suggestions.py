"""Suggest traffic profiles for recurring traffic that no existing profile allows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions import ip
from netlens.functions.text import is_filled
from netlens.functions.times import utc_date
from netlens.operators.lookup import HotKeyLookup
from netlens.operators.profiles import CONVERSATION_KEY, ProfileMatcher
from netlens.operators.ranking import top_rows
from netlens.operators.subnets import (
    PrivacyClassifier,
    SubnetMatcher,
    outermost_networks,
)
from netlens.workspace import checkpoint, observe_metrics

PAIRS_PER_FLOW = 256

_SIDES = ("client", "server")
_DEFAULT_ZONE_PREFIX_LENGTH = 16
_MAX_PORT = 65535
# (client, server) prefix lengths that split traffic into progressively smaller cells. Servers are narrowed first.
_PREFIX_LEVELS = (
    (0, 0),
    (16, 16),
    (16, 24),
    (16, 32),
    (20, 32),
    (24, 32),
    (28, 32),
    (32, 32),
)
_ZONE_KEYS = ("client_zone", "server_zone", "protocol")
_CELL_KEYS = (*_ZONE_KEYS, "port_run", "level", "client_cell", "server_cell")


def find_recurring_unmatched(
    flows: DataFrame, profiles: ProfileMatcher, min_days: int
) -> DataFrame:
    """Return conversations that match no profile and occur on at least ``min_days`` days.

    Only conversations that a strict profile could allow are included. Requiring several days keeps scans and other
    one-off traffic out of the suggestions.
    """
    conversations = (
        flows.filter(is_filled("protocol") & F.col("server_port").between(0, _MAX_PORT))
        .groupBy(*CONVERSATION_KEY)
        .agg(
            F.count("*").alias("flow_rows"),
            F.count_distinct(utc_date("ts")).alias("days"),
        )
        .filter(F.col("days") >= min_days)
    )
    unmatched = profiles.flag_allowed(conversations).filter(~F.col("allowed"))
    return unmatched.withColumns(
        {side: ip.ip_to_long(f"{side}_ip") for side in _SIDES}
    ).dropna(subset=list(_SIDES))


def suggest_profiles(
    flows: DataFrame,
    profiles: ProfileMatcher,
    subnet_lookup: DataFrame,
    limit: int = 25,
    min_days: int = 3,
    min_zone_prefix_length: int = 12,
    pairs_per_flow: float = PAIRS_PER_FLOW,
) -> DataFrame:
    """Return the top ``limit`` wildcard-free rules, ranked by the recurring unmatched flows they would allow.

    A rule never spans zones. Zones are the lookup's outermost subnets with a prefix length of at least
    ``min_zone_prefix_length``, or /16s for addresses outside them. Within a zone pair, consecutive ports of a protocol
    share a rule, and each side is the smallest network containing the observed addresses. A rule's ``address_pairs``
    is capped at ``pairs_per_flow`` for each flow it covers. Sparser traffic is split by address until each part is
    within the cap, so the rules never overlap.

    ``flow_share`` is the fraction of all recurring unmatched flows that the rule covers. Recurring traffic is not
    necessarily legitimate: ``from_public`` flags rules with public clients, which need the closest review.
    """
    subnets = subnet_lookup.filter(
        ip.cidr_prefix_length("cidr").between(
            min_zone_prefix_length, ip.ADDRESS_BITS - 1
        )
    )
    zone_matcher = SubnetMatcher(outermost_networks(subnets), ["cidr"])
    conversations = PrivacyClassifier(subnet_lookup).flag(
        find_recurring_unmatched(flows, profiles, min_days), "client_ip"
    )
    for side in _SIDES:
        prefix_length = F.lit(_DEFAULT_ZONE_PREFIX_LENGTH)
        zone = F.coalesce(
            f"{side}_cidr",
            ip.format_cidr(ip.network_address(side, prefix_length), prefix_length),
        )
        conversations = zone_matcher.attach(
            conversations, f"{side}_ip", f"{side}_"
        ).withColumn(f"{side}_zone", zone)

    conversations, observation = observe_metrics(
        conversations, flow_rows=F.sum("flow_rows")
    )
    candidates = _build_candidate_rules(_with_port_runs(checkpoint(conversations)))
    rules = _drop_nested_rules(
        checkpoint(
            candidates.filter(
                F.col("address_pairs") <= pairs_per_flow * F.col("flow_rows")
            )
        )
    )

    condition_cols = ["client_cidr", "server_cidr", "port_from", "port_to", "protocol"]
    name = F.format_string(
        "%s %d from %s to %s", "protocol", "port_from", "client_cidr", "server_cidr"
    )
    named_rules = rules.select(
        name.alias("name"),
        *condition_cols,
        "from_public",
        "address_pairs",
        "conversations",
        "flow_rows",
    )
    top_rules = top_rows(
        named_rules, [F.desc("flow_rows"), "address_pairs", *condition_cols], limit
    )
    return top_rules.withColumn(
        "flow_share", F.col("flow_rows") / (observation.get["flow_rows"] or 1)
    )


def _with_port_runs(conversations: DataFrame) -> DataFrame:
    """Add ``port_run``, a group ID shared by consecutive ports of the same zone pair and protocol."""
    ports = conversations.select(*_ZONE_KEYS, "server_port").distinct()
    run_id = F.col("server_port") - F.row_number().over(
        Window.partitionBy(*_ZONE_KEYS).orderBy("server_port")
    )
    return HotKeyLookup(ports.withColumn("port_run", run_id), ports.columns).attach(
        conversations, how="inner"
    )


def _explode_cells(client_col: str, server_col: str) -> Column:
    """Explode an address pair into one row per prefix level, with the cell that contains the pair."""
    cells = (
        F.struct(
            F.lit(level),
            ip.network_address(client_col, F.lit(client_length)),
            ip.network_address(server_col, F.lit(server_length)),
        )
        for level, (client_length, server_length) in enumerate(_PREFIX_LEVELS)
    )
    return F.inline(F.array(*cells))


def _build_candidate_rules(conversations: DataFrame) -> DataFrame:
    """Build the most specific rule that covers the traffic in each cell."""
    prefix_lengths = {
        side: ip.common_prefix_length(F.min(side), F.max(side)) for side in _SIDES
    }
    networks = {
        side: ip.format_cidr(ip.network_address(F.min(side), length), length)
        for side, length in prefix_lengths.items()
    }
    return (
        conversations.select("*", _explode_cells(*_SIDES).alias(*_CELL_KEYS[-3:]))
        .groupBy(*_CELL_KEYS)
        .agg(
            *(network.alias(f"{side}_cidr") for side, network in networks.items()),
            F.try_multiply(*map(ip.network_size, prefix_lengths.values())).alias(
                "address_pairs"
            ),
            F.min("server_port").alias("port_from"),
            F.max("server_port").alias("port_to"),
            F.sum("flow_rows").alias("flow_rows"),
            F.count("*").alias("conversations"),
            F.bool_or(~F.col("private")).alias("from_public"),
        )
    )


def _drop_nested_rules(rules: DataFrame) -> DataFrame:
    """Drop rules whose cell is contained in another rule's cell."""
    cells_by_level = rules.select(
        F.struct(*_CELL_KEYS).alias("own"),
        *_CELL_KEYS[:-3],
        _explode_cells(*_CELL_KEYS[-2:]).alias(*_CELL_KEYS[-3:]),
    )
    nested = HotKeyLookup(rules.select(*_CELL_KEYS), _CELL_KEYS).matching(
        cells_by_level.filter(F.col("level") < F.col("own.level"))
    )
    return rules.join(nested.select("own.*"), list(_CELL_KEYS), "left_anti")
