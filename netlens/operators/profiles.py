"""Traffic profiles: rules that allow flows by client network, server network, port range and protocol."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from netlens.functions import ip
from netlens.functions.columns import all_of, fill_null
from netlens.functions.numbers import parse_digits
from netlens.functions.text import empty_to_null, is_filled
from netlens.operators.lookup import HotKeyLookup, Lookup
from netlens.operators.parsing import add_columns_with_pushdown_barrier
from netlens.schemas import BOOLEAN, INT, make_struct

CONVERSATION_KEY = ("client_ip", "server_ip", "server_port", "protocol")

_CONDITIONS = ("client_cidr", "server_cidr", "port_from", "port_to", "protocol")
_RULE_SHAPE_SCHEMA = make_struct(client_len=INT, server_len=INT, single_port=BOOLEAN)
_JOIN_KEYS = ("client_key", "server_key", "port_key")
_WILDCARD = -1
_FEW_CONVERSATIONS, _MOST_JOINS = 300_000, 32
# Whole-stage codegen fuses consecutive joins into one method, which the JVM won't JIT-compile if it is too large.
_JOINS_PER_STEP = 4


class ProfileMatcher:
    """Matches flows against any number of profiles without a cross join.

    An empty condition matches anything, including null; an invalid one matches nothing. Profiles are grouped into
    shapes by their two prefix lengths and whether they specify a single port. Within a shape, matching is an
    equi-join on the masked addresses (tuple space search; Srinivasan, Suri and Varghese, 1999). A conversation is
    probed once per shape in use, and there are at most 34 x 34 x 2 shapes.
    """

    def __init__(self, profiles: DataFrame) -> None:
        self._rules = Lookup(
            _parse_valid_rules(profiles).withColumn("hash", F.xxhash64(*_JOIN_KEYS)),
            ["hash"],
        )
        self._shapes_json = self._rules.entries.agg(
            F.to_json(F.collect_set("shape"))
        ).first()[0]

    def with_profile_names(self, flows: DataFrame) -> DataFrame:
        """Add sorted ``profile_names`` for all matching profiles and ``strict_names`` for those without a wildcard.

        With few distinct conversations, each is matched once and the result is broadcast. With many, that join would
        shuffle the flows, so flows are matched map-side instead, provided the rules are small enough to broadcast.
        """
        shapes = json.loads(self._shapes_json)
        if self._rules.fits_broadcast and 0 < len(shapes) <= _MOST_JOINS:
            conversation_count = flows.agg(
                F.approx_count_distinct(F.xxhash64(*CONVERSATION_KEY), 0.1)
            ).first()[0]
            if conversation_count > _FEW_CONVERSATIONS:
                return self._named_in_place(flows, shapes)
        return self._named_by_conversation(flows)

    def _named_in_place(self, flows: DataFrame, shapes: list[dict]) -> DataFrame:
        """Look up each shape's rules in one shared broadcast to avoid duplicating or shuffling flows."""
        rule = F.struct("name", "strict", "port_from", "port_to", "protocol")
        lookup = Lookup(
            self._rules.entries.groupBy(*_JOIN_KEYS).agg(
                F.collect_list(rule).alias("rules")
            ),
            _JOIN_KEYS,
        )
        rows = add_columns_with_pushdown_barrier(
            flows,
            _client=ip.ip_to_long("client_ip"),
            _server=ip.ip_to_long("server_ip"),
        )
        rows = rows.withColumn("_matches", F.array())
        for start in range(0, len(shapes), _JOINS_PER_STEP):
            rows = _add_matches(rows, lookup, shapes[start : start + _JOINS_PER_STEP])
        strict_matches = F.filter("_matches", lambda match: match["strict"])
        return rows.select(
            *flows.columns,
            F.sort_array(F.array_distinct("_matches.name")).alias("profile_names"),
            F.sort_array(F.array_distinct(strict_matches["name"])).alias(
                "strict_names"
            ),
        )

    def _named_by_conversation(self, flows: DataFrame) -> DataFrame:
        rule_name = F.col("_rule_name")
        matched_names = (
            self._probe(flows.select(*CONVERSATION_KEY).distinct(), "inner")
            .groupBy(*CONVERSATION_KEY)
            .agg(
                F.sort_array(F.collect_set(rule_name)).alias("profile_names"),
                F.sort_array(
                    F.collect_set(F.when(F.col("_rule_strict"), rule_name))
                ).alias("strict_names"),
            )
            .select(
                F.struct(*CONVERSATION_KEY).alias("conversation"),
                "profile_names",
                "strict_names",
            )
        )
        joined = HotKeyLookup(matched_names, ["conversation"]).attach(
            flows, [F.struct(*CONVERSATION_KEY)]
        )
        empty = F.array().cast("array<string>")
        return joined.withColumns(
            {
                column: F.coalesce(column, empty)
                for column in ("profile_names", "strict_names")
            }
        )

    def flag_allowed(self, conversations: DataFrame) -> DataFrame:
        """Add an ``allowed`` column that is true if any profile matches. The input must already be deduplicated."""
        is_match = F.col("_rule_name").isNotNull()
        # Keep the first probe to preserve unmatched rows; drop the other misses before aggregating.
        probes = self._probe(conversations, "left").filter(
            is_match | (fill_null("_shape_no", 0) == 0)
        )
        return probes.groupBy(*conversations.columns).agg(
            F.bool_or(is_match).alias("allowed")
        )

    def matches(self, conversations: DataFrame) -> DataFrame:
        """Return one row per input row and matching rule, with the rule's name as ``profile``."""
        return self._probe(conversations, "inner").select(
            *conversations.columns, F.col("_rule_name").alias("profile")
        )

    def _probe(self, conversations: DataFrame, how: str) -> DataFrame:
        numeric_ips = {
            "_client": ip.ip_to_long("client_ip"),
            "_server": ip.ip_to_long("server_ip"),
        }
        shapes = F.from_json(F.lit(self._shapes_json), ArrayType(_RULE_SHAPE_SCHEMA))
        probes = conversations.withColumns(numeric_ips).select(
            "*", F.posexplode_outer(shapes).alias("_shape_no", "_shape")
        )
        residual = _matches_port_and_protocol(
            {
                name: F.col(f"_rule_{name}")
                for name in ("port_from", "port_to", "protocol")
            }
        )
        keys = _build_join_keys(
            F.col("_shape"), F.col("_client"), F.col("_server"), F.col("server_port")
        )
        # Join on the hash because Spark probes one numeric key faster than three. The original keys rule out hash
        # collisions; they are compared by subtraction, since a plain equality would become part of the join key.
        keys_match = all_of(
            key - F.col(f"_rule_{name}").cast("long") == 0 for name, key in keys.items()
        )
        return self._rules.attach(
            probes,
            [F.xxhash64(*keys.values())],
            how,
            prefix="_rule_",
            provided=keys_match & residual,
        )


def audit_profiles(flows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Report the traffic each stored rule (``row_no``) allows, the traffic only it allows, and its ``status``.

    A rule is ``unreadable`` if invalid, ``unused`` if it matches no traffic, ``redundant`` if other rules allow all
    its traffic, and ``needed`` otherwise. Redundant rules may overlap only with each other, so remove them one at a
    time. Flows are aggregated by conversation before matching.
    """
    rules = profiles.filter(is_filled("name")).withColumn(
        "profile", F.col("row_no").cast("string")
    )
    conversations = flows.groupBy(*CONVERSATION_KEY).agg(
        F.count("*").alias("rows"), F.max("ts").alias("last_ts")
    )
    matches = ProfileMatcher(rules.withColumn("name", F.col("profile"))).matches(
        conversations
    )
    usage = (
        matches.withColumn(
            "is_sole", F.count("*").over(Window.partitionBy(*CONVERSATION_KEY)) == 1
        )
        .groupBy("profile")
        .agg(
            F.sum("rows").alias("flow_rows"),
            F.sum(F.when(F.col("is_sole"), F.col("rows"))).alias("sole_rows"),
            F.count_distinct(empty_to_null("client_ip")).alias("client_count"),
            F.count_distinct(empty_to_null("server_ip")).alias("server_count"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    status = (
        F.when(~_is_valid_rule(), "unreadable")
        .when(F.col("flow_rows") == 0, "unused")
        .when(F.col("sole_rows") == 0, "redundant")
        .otherwise("needed")
    )
    audited = rules.join(usage, "profile", "left").fillna(0)
    return audited.select("row_no", "name", *usage.columns[1:], status.alias("status"))


def _add_matches(rows: DataFrame, lookup: Lookup, shapes: list[dict]) -> DataFrame:
    """Append each row's matching rules for the given shapes to ``_matches``."""
    joined = rows
    for i, shape in enumerate(shapes):
        shape_literals = {
            name: F.lit(shape.get(name)).cast(_RULE_SHAPE_SCHEMA[name].dataType)
            for name in _RULE_SHAPE_SCHEMA.names
        }
        keys = _build_join_keys(
            shape_literals, F.col("_client"), F.col("_server"), F.col("server_port")
        )
        joined = lookup.attach(joined, list(keys.values()), prefix=f"_{i}_")
    candidates = F.concat(
        *(F.coalesce(f"_{i}_rules", F.array()) for i in range(len(shapes)))
    )
    return joined.withColumn(
        "_matches",
        F.concat("_matches", F.filter(candidates, _matches_port_and_protocol)),
    ).select(*rows.columns)


def _matches_port_and_protocol(rule: Column | dict[str, Column]) -> Column:
    """Return whether the row matches the rule's port range and protocol."""
    port = F.col("server_port")
    predicates = {
        "port_from": port >= rule["port_from"],
        "port_to": port <= rule["port_to"],
        "protocol": F.col("protocol") == rule["protocol"],
    }
    return all_of(
        rule[field].isNull() | predicate for field, predicate in predicates.items()
    )


def _build_join_keys(
    shape: Column | dict[str, Column], client: Column, server: Column, port: Column
) -> dict[str, Column]:
    """Build the join keys of a rule or conversation for a shape. Wildcard fields get a constant key."""

    def encode_prefix(address: Column, length: Column) -> Column:
        return F.when(length.isNull(), _WILDCARD).otherwise(
            ip.network_address(address, length) * 64 + length
        )

    return {
        "client_key": encode_prefix(client, shape["client_len"]),
        "server_key": encode_prefix(server, shape["server_len"]),
        "port_key": F.when(shape["single_port"], port).otherwise(_WILDCARD),
    }


def _is_valid_rule() -> Column:
    checks = [
        ~is_filled(name) | ip.is_cidr(name) for name in ("client_cidr", "server_cidr")
    ]
    checks += [
        ~is_filled(name) | parse_digits(name).isNotNull()
        for name in ("port_from", "port_to")
    ]
    return all_of(checks)


def _parse_valid_rules(profiles: DataFrame) -> DataFrame:
    port_from, port_to = (
        parse_digits(name).cast("int") for name in ("port_from", "port_to")
    )
    shape = F.struct(
        ip.cidr_prefix_length("client_cidr").alias("client_len"),
        ip.cidr_prefix_length("server_cidr").alias("server_len"),
        fill_null(port_from == port_to, False).alias("single_port"),
    )
    rules = profiles.filter(is_filled("name") & _is_valid_rule()).select(
        "name",
        all_of(map(is_filled, _CONDITIONS)).alias("strict"),
        shape.alias("shape"),
        ip.cidr_network("client_cidr").alias("client"),
        ip.cidr_network("server_cidr").alias("server"),
        port_from.alias("port_from"),
        port_to.alias("port_to"),
        empty_to_null("protocol").alias("protocol"),
    )
    keys = _build_join_keys(
        F.col("shape"), F.col("client"), F.col("server"), F.col("port_from")
    )
    return rules.withColumns(keys).drop("client", "server").distinct()
