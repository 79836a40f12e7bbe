"""Context for investigating alerts: related alerts, supporting flows, endpoint clusters and reachable addresses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import all_of, any_of
from netlens.functions.text import is_filled, is_true_string
from netlens.operators import graph
from netlens.operators.endpoints import (
    ENDPOINTS,
    to_endpoint_pattern,
    explode_endpoint_patterns,
)
from netlens.operators.lookup import HotKeyLookup
from netlens.operators.trailing import add_trailing_counts
from netlens.workspace import checkpoint


def related_alerts(
    alerts: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count earlier alerts matching each alert's name and specified addresses, with their first and last timestamps."""
    alert_patterns = checkpoint(
        to_endpoint_pattern(
            alerts.select("alert_id", "ts", "alert_name", *ENDPOINTS)
        ).distinct()
    )
    named_alerts = alert_patterns.filter(F.col("alert_name").isNotNull())
    related_counts = add_trailing_counts(
        named_alerts,
        explode_endpoint_patterns(named_alerts),
        ["alert_name", *ENDPOINTS],
        lookback,
    ).select(
        "alert_id",
        F.col("events").alias("related"),
        F.col("first_event").alias("first_related"),
        F.col("last_event").alias("last_related"),
    )
    unnamed_alerts = alert_patterns.filter(F.col("alert_name").isNull()).select(
        "alert_id", F.lit(0).cast("long").alias("related")
    )
    return related_counts.unionByName(unnamed_alerts, allowMissingColumns=True)


def flow_evidence(
    alerts: DataFrame, flows: DataFrame, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """For each alert with an address, return the count and latest timestamp of matching flows within ``lookback``."""
    has_address = any_of(map(is_filled, ENDPOINTS))
    alert_patterns = checkpoint(
        to_endpoint_pattern(
            alerts.filter(has_address).select("alert_id", "ts", *ENDPOINTS)
        ).distinct()
    )
    flow_patterns = explode_endpoint_patterns(
        flows.select("flow_id", "ts", *ENDPOINTS)
    ).filter(has_address)
    flow_counts = add_trailing_counts(
        alert_patterns, flow_patterns, ENDPOINTS, lookback
    )
    return flow_counts.select(
        "alert_id",
        F.col("events").alias("flow_count"),
        F.col("last_event").alias("last_flow"),
    )


def _edges(df: DataFrame) -> DataFrame:
    return df.filter(all_of(map(is_filled, ENDPOINTS))).withColumnsRenamed(
        dict(zip(ENDPOINTS, ("source", "target")))
    )


def endpoint_clusters(alerts: DataFrame) -> DataFrame:
    """Group alert addresses into connected components identified by their minimum address, ignoring false positives."""
    edges = _edges(alerts.filter(~is_true_string("false_positive"))).groupBy(
        "source", "target"
    )
    edges = checkpoint(edges.agg(F.count_distinct("alert_id").alias("alerts")))
    # Attribute each edge's alerts to its client only, to avoid double counting them in the cluster.
    edge_endpoints = edges.select(
        "alerts", F.posexplode(F.array("source", "target")).alias("side", "vertex")
    )
    vertices = edge_endpoints.groupBy("vertex").agg(
        F.sum(F.when(F.col("side") == 0, F.col("alerts"))).alias("alerts")
    )

    members = checkpoint(graph.connected_components(edges, vertices))
    clusters = members.groupBy("component").agg(
        F.min("vertex").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.sum("alerts").alias("cluster_alerts"),
    )
    enriched_members = HotKeyLookup(clusters, ["component"]).attach(
        members, how="inner"
    )
    return enriched_members.select(
        F.col("vertex").alias("ip"), "cluster_id", "cluster_size", "cluster_alerts"
    )


def find_reachable_addresses(alerts: DataFrame, flows: DataFrame) -> DataFrame:
    """Return each address reachable from the alerts' clients via observed flows, with hop count and nearest client."""
    origins = alerts.filter(is_filled("client_ip")).select(
        F.col("client_ip").alias("vertex")
    )
    return graph.shortest_hops(_edges(flows), origins).toDF(
        "ip", "hops", "nearest_source"
    )
