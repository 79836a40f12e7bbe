"""Graph reachability over ``(source, target)`` edge tables. Each iteration is materialised in the shared folder."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.operators.lookup import HotKeyLookup, Lookup, find_hot_key_hashes
from netlens.sources.buckets import Bucketing
from netlens.workspace import (
    new_folder,
    observe_metrics,
    get_shuffle_partitions,
    write_through,
)

_HOPS_BETWEEN_COMPACTIONS = 10


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a ``component`` label to ``vertices``. Two ``vertex`` values share a label exactly when they are connected.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every vertex merges into the neighbour, or
    itself, with the lowest hash. The graph shrinks by a constant factor per iteration, so even a long chain needs
    only O(log n) iterations, and the neighbours of a high-degree vertex are never collected in one partition.
    """
    labelled = vertices.withColumn("component", F.col("vertex"))
    for iteration in count():
        edges, metrics = observe_metrics(_undirected(edges), edges=F.count("*"))
        edges = write_through(edges)
        if metrics.get["edges"] == 0:
            return labelled
        leaders = _choose_leaders(edges, iteration)
        edges = _relabel_with_leaders(
            _relabel_with_leaders(edges, leaders, "source"), leaders, "target"
        )
        labelled = _relabel_with_leaders(labelled, leaders, "component")
        if not leaders.fits_broadcast:
            labelled = write_through(labelled)


def _choose_leaders(edges: DataFrame, iteration: int) -> Lookup:
    endpoints = F.explode(F.array("source", "target"))
    neighbourhoods = edges.withColumn("vertex", endpoints).withColumn(
        "neighbour", endpoints
    )
    min_hash_neighbour = F.min_by(
        "neighbour", F.xxhash64("neighbour", F.lit(iteration))
    )
    parents = HotKeyLookup(
        neighbourhoods.groupBy("vertex").agg(min_hash_neighbour.alias("leader")),
        ["vertex"],
    )
    # Following parent pointers twice more takes most vertices to a local minimum, saving over half of the iterations.
    ancestors = _relabel_with_leaders(
        _relabel_with_leaders(
            parents.entries.toDF("vertex", "reached"), parents, "reached"
        ),
        parents,
        "reached",
    )
    return HotKeyLookup(ancestors.toDF("vertex", "leader"), ["vertex"])


def _undirected(edges: DataFrame) -> DataFrame:
    pairs = edges.select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    return pairs.filter(F.col("source") != F.col("target")).distinct()


def _relabel_with_leaders(df: DataFrame, leaders: Lookup, name: str) -> DataFrame:
    return (
        leaders.attach(df, [name])
        .withColumn(name, F.coalesce("leader", name))
        .drop("leader")
    )


def shortest_hops(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``(vertex, hops, origin)`` for every vertex reachable from a ``vertex`` in ``origins``.

    Runs a multi-source breadth-first search with one pass over the edges per hop. Ties between equally near origins
    go to the smallest. Edges are bucketed by source, with high-degree sources salted across all buckets, so they are
    not shuffled even when the frontier is too large to broadcast.
    """
    edges, salt_count = _salt_edges_by_source(
        write_through(edges.select("source", "target").distinct())
    )
    frontier = HotKeyLookup(
        origins.select("vertex", F.col("vertex").alias("origin")).distinct(), ["vertex"]
    )
    visited = frontier.entries.withColumn("hops", F.lit(0))
    for hops in count(1):
        if frontier.is_empty:
            return visited.select("vertex", "hops", "origin")
        if hops % _HOPS_BETWEEN_COMPACTIONS == 0:
            visited = write_through(visited)
        salt_values = F.explode(F.sequence(F.lit(0), salt_count - 1))
        salted_frontier = frontier.entries.toDF("source", "origin").withColumn(
            "salt", salt_values
        )
        outgoing_edges = edges.join(
            salted_frontier.hint("broadcast" if frontier.fits_broadcast else "merge"),
            ["source", "salt"],
        )
        neighbours = outgoing_edges.groupBy(F.col("target").alias("vertex")).agg(
            F.min("origin").alias("origin")
        )
        frontier = HotKeyLookup(
            neighbours.join(visited, "vertex", "left_anti"), ["vertex"]
        )
        visited = visited.unionByName(frontier.entries.withColumn("hops", F.lit(hops)))


def _salt_edges_by_source(edges: DataFrame) -> tuple[DataFrame, Column]:
    """Return the bucketed edges with a ``salt`` column, and an expression for the salt count of each ``source``."""
    spark = edges.sparkSession
    bucketing = Bucketing(["source", "salt"], get_shuffle_partitions(spark))
    path = new_folder(spark, "edges")
    salt_count = F.when(
        F.xxhash64("source").isin(find_hot_key_hashes(edges, F.xxhash64("source"))),
        bucketing.buckets,
    ).otherwise(1)
    salted_edges = edges.withColumn("salt", F.pmod(F.hash("target"), salt_count))
    bucketing.write(bucketing.deal(salted_edges), path)
    return bucketing.read(spark, path, salted_edges.schema.toDDL()), salt_count
