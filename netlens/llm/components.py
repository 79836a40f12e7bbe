"""Compute connected components by contracting edges within partitions of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.batches import mix64
from netlens.llm.groups import salted_join
from netlens.workspace import observe_metrics, write_through

EDGES_PER_TASK = 500_000


def label_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Return ``(vertex, component)`` for the endpoints of ``(left, right)`` edges. A component's id is a member vertex.

    Each task takes about ``edges_per_task`` edges and contracts each local component to a root chosen by hash. Roots
    that share a vertex form a smaller graph, which is labelled recursively. A vertex has at most one root per task,
    so high-degree vertices do not cause skew. Every level is materialised in the shared folder.
    """
    edges, metrics = observe_metrics(
        edges.filter(F.col("left") != F.col("right")).distinct(), edges=F.count("*")
    )
    edges = write_through(edges)
    num_partitions = math.ceil(metrics.get["edges"] / edges_per_task) or 1
    contract = partial(_contract_edges, level=level)
    contracted = edges.repartition(num_partitions).mapInArrow(
        contract, "vertex long, root long, rank long"
    )
    roots = write_through(contracted)
    if num_partitions == 1:
        return roots.select("vertex", F.col("root").alias("component"))

    leaders = write_through(
        roots.groupBy("vertex").agg(F.min_by("root", "rank").alias("leader"))
    )
    root_edges = roots.join(leaders, "vertex").select(
        F.col("root").alias("left"), F.col("leader").alias("right")
    )
    root_components = label_components(root_edges, edges_per_task, level + 1).toDF(
        "leader", "component"
    )
    labelled = salted_join(
        leaders, root_components, ["leader"], spread_by=["vertex"], how="left"
    )
    return write_through(
        labelled.select("vertex", F.coalesce("component", "leader").alias("component"))
    )


def _contract_edges(
    batches: Iterable[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(level)).view(np.int64)
    ranks, first_idx, local_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    vertices = endpoints[first_idx]
    roots = _find_component_roots(len(ranks), *local_ids.reshape(2, -1))
    yield pa.record_batch(
        {"vertex": vertices, "root": vertices[roots], "rank": ranks[roots]}
    )


def _find_component_roots(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest vertex index in each vertex's component, using union-find with path compression."""
    parent = np.arange(num_vertices)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent
