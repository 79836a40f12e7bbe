"""Queries that enrich and summarise network flows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from netlens.jobs.server_summaries import estimate_peers, label_servers
from netlens.operators import sketches, traffic
from netlens.operators.profiles import CONVERSATION_KEY, ProfileMatcher, audit_profiles
from netlens.operators.subnets import PrivacyClassifier, SubnetMatcher, traffic_rollup
from netlens.operators.suggestions import PAIRS_PER_FLOW, suggest_profiles
from netlens.plans import AS_OF
from netlens.sources import stored_lookups
from netlens.sources.tables import read_table
from netlens.workspace import new_folder


def _read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flows")


def _read_subnet_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subnet_lookup")


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_lookups.applications(read_table(spark, data_dir, "lookup_rows"))


def _load_profile_matcher(spark: SparkSession, data_dir: str) -> ProfileMatcher:
    return ProfileMatcher(
        stored_lookups.parse_traffic_profiles(
            read_table(spark, data_dir, "lookup_rows")
        )
    )


def flow_subnet_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich both endpoints of each flow with a subnet CIDR and name, using longest-prefix matching."""
    matcher = SubnetMatcher(_read_subnet_lookup(spark, data_dir), ["cidr", "name"])
    flows = _read_flows(spark, data_dir).select("flow_id", "client_ip", "server_ip")
    return matcher.attach(
        matcher.attach(flows, "client_ip", "client_"), "server_ip", "server_"
    )


def ip_privacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each IP address in the flows as private or public, and include the matching lookup entry."""
    return PrivacyClassifier(_read_subnet_lookup(spark, data_dir)).classify(
        traffic.get_distinct_addresses(_read_flows(spark, data_dir)), "ip"
    )


def flow_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each flow's application by server address and port."""
    flows = _read_flows(spark, data_dir).select("flow_id", *traffic.SERVICE_KEYS)
    return traffic.lookup_application(flows, _read_applications(spark, data_dir))


def flow_profile_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic profiles that match each flow, both including and excluding wildcard profiles."""
    flows = _read_flows(spark, data_dir).select("flow_id", *CONVERSATION_KEY)
    return (
        _load_profile_matcher(spark, data_dir)
        .with_profile_names(flows)
        .drop(*CONVERSATION_KEY)
    )


def flow_unmatched_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services receiving traffic that matches no profile, and count that traffic's public clients."""
    profiles = _load_profile_matcher(spark, data_dir)
    privacy = PrivacyClassifier(_read_subnet_lookup(spark, data_dir))
    return traffic.find_unmatched_services(
        _read_flows(spark, data_dir),
        profiles,
        privacy,
        _read_applications(spark, data_dir),
    )


def flow_new_services(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find services first seen in the last day."""
    return traffic.find_new_services(
        _read_flows(spark, data_dir), _read_applications(spark, data_dir), now
    )


def flow_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's peak five-minute host and port fan-out, to help investigate scan alerts."""
    return traffic.compute_client_fanout(_read_flows(spark, data_dir))


def subnet_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate internal, inbound and outbound flows per subnet, at every level of the subnet hierarchy."""
    return traffic_rollup(
        _read_flows(spark, data_dir), _read_subnet_lookup(spark, data_dir)
    )


def approx_server_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per server and day, then estimate daily and overall distinct clients from the sketches alone."""
    return estimate_peers(
        _read_flows(spark, data_dir), new_folder(spark, "peer-sketches")
    )


def approx_heavy_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter services (at least 0.2% of flows) in a single pass with bounded memory."""
    return sketches.find_heavy_hitter_services(_read_flows(spark, data_dir))


def server_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster servers into eight roles by port distribution, save the model, and use it to label each server."""
    return label_servers(
        _read_flows(spark, data_dir), f"{new_folder(spark, 'roles')}/model.json"
    )


def traffic_profile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored profile's matching traffic and status: unreadable, unused, redundant or needed."""
    profiles = stored_lookups.parse_traffic_profiles(
        read_table(spark, data_dir, "lookup_rows")
    )
    return audit_profiles(_read_flows(spark, data_dir), profiles)


def traffic_profile_suggestions(
    spark: SparkSession, data_dir: str, pairs_per_flow: float = PAIRS_PER_FLOW
) -> DataFrame:
    """Suggest the 25 narrowly scoped profiles that would cover the most recurring unmatched flows."""
    flows = _read_flows(spark, data_dir)
    profiles = _load_profile_matcher(spark, data_dir)
    return suggest_profiles(
        flows,
        profiles,
        _read_subnet_lookup(spark, data_dir),
        pairs_per_flow=pairs_per_flow,
    )
