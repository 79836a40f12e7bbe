"""Passive asset discovery: clustering servers into roles by their distribution of flows across service ports."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.operators.parsing import add_columns_with_pushdown_barrier
from netlens.operators.traffic import SERVICE_KEYS, is_service
from netlens.sources.tables import spread
from netlens.workspace import checkpoint

Centroids = list[list[float]]

_MAX_SQUARED_DISTANCE = 2.0


@dataclass(frozen=True)
class RoleModel:
    """The most common ports and each role's centroid: one share per common port, then one for all other ports."""

    ports: list[int]
    means: Centroids

    def label(self, port_counts: DataFrame) -> DataFrame:
        """Return ``(server_ip, flow_rows, top_port, role)``, assigning each server to its nearest centroid."""
        servers = _assign_nearest_centroid(
            _compute_port_distributions(port_counts, self.ports), [self.means]
        )
        return servers.select("server_ip", "flow_rows", "top_port", "role")


def count_ports(flows: DataFrame) -> DataFrame:
    """Count flows per server and service port. These counts are the only input needed for fitting and labelling."""
    return checkpoint(flows.filter(is_service()).groupBy(*SERVICE_KEYS).count())


def fit_roles(
    port_counts: DataFrame,
    num_roles: int = 8,
    num_ports: int = 20,
    seed: int = 1,
    num_runs: int = 24,
    tolerance: float = 0.005,
) -> RoleModel:
    """Fit k-means to the servers' port distributions.

    Many servers share a distribution, so distinct distributions are clustered, weighted by server count. They are
    concentrated in a few corners of the feature space, where a single run often converges to a poor local optimum,
    so ``num_runs`` k-means++ initializations run in parallel, sharing one aggregation per iteration. A run stops when
    its relative cost improvement is at most ``tolerance``, and the lowest-cost run is selected.
    """
    totals = port_counts.groupBy("server_port").agg(F.sum("count").alias("count"))
    ports = [
        row.server_port
        for row in totals.orderBy(F.desc("count"), "server_port")
        .limit(num_ports)
        .collect()
    ]
    if not ports:
        return RoleModel([], [])

    features = checkpoint(
        _compute_port_distributions(port_counts, ports)
        .groupBy("mix")
        .agg(F.count("*").alias("servers"))
    )
    features = checkpoint(spread(features))
    active = [
        (math.inf, centroids)
        for centroids in _init_kmeans_plus_plus(features, num_roles, num_runs, seed)
    ]
    converged = []
    while active:
        previous, active = active, []
        for (prev_cost, _), (cost, centroids) in zip(
            previous,
            _run_lloyd_iteration(features, [centroids for _, centroids in previous]),
        ):
            (active if prev_cost - cost > tolerance * cost else converged).append(
                (cost, centroids)
            )
    return RoleModel(ports, min(converged, key=lambda run: round(run[0], 6))[1])


def _compute_port_distributions(port_counts: DataFrame, ports: list[int]) -> DataFrame:
    port, count = F.col("server_port"), F.col("count")
    predicates = [*(port == common_port for common_port in ports), ~port.isin(*ports)]
    shares = (
        fill_null(F.sum(F.when(predicate, count)), 0) / F.sum(count)
        for predicate in predicates
    )
    return port_counts.groupBy("server_ip").agg(
        F.sum(count).alias("flow_rows"),
        F.min(F.struct(-count, port))["server_port"].alias("top_port"),
        F.array(*shares).alias("mix"),
    )


def _assign_nearest_centroid(features: DataFrame, runs: list[Centroids]) -> DataFrame:
    """Return one row per distribution and ``run``, with the nearest centroid's ``role`` and squared ``distance``."""

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with("mix", centroid, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    exploded_runs = F.posexplode(
        F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")
    ).alias("run", "means")
    scored = add_columns_with_pushdown_barrier(
        features.select("*", exploded_runs),
        distances=F.transform("means", squared_distance),
    )
    min_dist = F.array_min("distances")
    return scored.withColumns(
        {
            "distance": min_dist,
            "role": (F.array_position("distances", min_dist) - 1).cast("int"),
        }
    )


def _init_kmeans_plus_plus(
    features: DataFrame, num_clusters: int, num_runs: int, seed: int
) -> list[Centroids]:
    """Sample each run's initial centroids one at a time, weighted by squared distance from those already chosen.

    Sampling uses an exponential race: each point draws a variate with its weight as the rate, and the smallest is
    selected.
    """
    runs: list[Centroids] = [[] for _ in range(num_runs)]
    for step in range(num_clusters):
        uniform = (
            F.pmod(F.xxhash64("mix", "run", F.lit(seed), F.lit(step)), F.lit(2**53)) + 1
        ) / 2**53
        weight = F.col("servers") * fill_null("distance", _MAX_SQUARED_DISTANCE)
        candidates = _assign_nearest_centroid(features, runs).filter(weight > 0)
        for run, centroid in (
            candidates.groupBy("run")
            .agg(F.min_by("mix", -F.log(uniform) / weight))
            .collect()
        ):
            runs[run].append(centroid)
    return runs


def _run_lloyd_iteration(
    features: DataFrame, runs: list[Centroids]
) -> list[tuple[float, Centroids]]:
    """Assign servers to their nearest centroids and return each run's assignment cost and updated centroids."""
    shares = (f"sum(mix[{i}] * servers) / sum(servers)" for i in range(len(runs[0][0])))
    clusters = _assign_nearest_centroid(features, runs).groupBy("run", "role")
    rows = clusters.agg(
        F.expr(f"array({', '.join(shares)})"),
        F.sum(F.col("distance") * F.col("servers")),
    ).collect()
    costs = defaultdict(float)
    centroids = defaultdict(list)
    for run, _, centroid, cost in sorted(rows):
        costs[run] += cost
        centroids[run].append(centroid)
    return list(zip(costs.values(), centroids.values()))
