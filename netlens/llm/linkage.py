"""Single-linkage clustering within groups of any size, without materializing all pairs.

Groups are split into *tiles* of bounded weight. A task compares two members of a tile only if they are not yet
connected, and emits only the edges that merge components. The result is the same as comparing every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.llm.batches import lengths_to_offsets, iter_slice_ranges
from netlens.llm.components import label_components
from netlens.llm.groups import salted_join, with_group_totals
from netlens.workspace import observe_metrics, write_through

# Takes a record batch and returns a vectorized predicate that tests which pairs of row indices match.
Matcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]
# Takes oversized groups as ``(group, vertex, weight, component)`` and returns cheaper-to-compare rows of that schema.
RegroupFunction = Callable[[DataFrame], DataFrame]

_TILE_COLUMNS = ("group", "low_block", "high_block")
_MEMBER_COLUMNS = ("group", "vertex", "weight", "component")
_NUM_ANCHORS = 8
# With at most this many non-core blocks, replicating a group to each of them is cheaper than regrouping it.
_SMALL_GROUP_BLOCKS = 4


def link_within_groups(
    members: DataFrame,
    details: DataFrame,
    matcher: Matcher,
    block_weight: int,
    regroup: RegroupFunction | None = None,
) -> DataFrame:
    """Return ``(vertex, component)`` for each vertex that ``matcher`` links to another in one of its groups.

    ``members`` is ``(group, vertex, weight)``, and ``details`` has the columns that the matcher reads for each
    ``vertex``. A group heavier than ``block_weight`` is split into blocks that share a few anchor members, which
    connects most of a large group of similar members in linear time. Members outside the heaviest component, the
    *core*, are then compared with the whole group, block by block. This is quadratic in the number of non-core
    members, so groups with many of them are passed to ``regroup`` first.
    """
    aggregations = {"group_size": (F.sum, F.lit(1)), "group_weight": (F.sum, "weight")}
    members = with_group_totals(members, ["group"], ["vertex"], **aggregations).filter(
        F.col("group_size") > 1
    )
    is_oversized = F.col("group_weight") > block_weight
    members, observation = observe_metrics(members, split=F.count_if(is_oversized))
    members = write_through(members)
    scan = partial(_scan, details=details, matcher=matcher, block_weight=block_weight)

    labels = label_components(scan(_build_anchored_tiles(members, block_weight)))
    if not observation.get["split"]:
        return labels
    oversized = members.filter(is_oversized).join(labels, "vertex", "left")
    oversized = write_through(
        oversized.withColumn("component", F.coalesce("component", "vertex")).select(
            *_MEMBER_COLUMNS
        )
    )

    needs_regroup = F.col("stray_blocks") > _SMALL_GROUP_BLOCKS
    layouts, observation = observe_metrics(
        _plan_block_layouts(oversized, block_weight),
        scattered=F.count_if(needs_regroup),
    )
    layouts = write_through(layouts)
    if regroup is None or not observation.get["scattered"]:
        return label_components(
            scan(_build_non_core_tiles(oversized, layouts)).union(labels)
        )
    regrouped = write_through(
        regroup(_filter_to_groups(oversized, layouts.filter(needs_regroup))).select(
            *_MEMBER_COLUMNS
        )
    )
    tiles = _build_non_core_tiles(oversized, layouts.filter(~needs_regroup))
    tiles = tiles.unionByName(
        _build_non_core_tiles(regrouped, _plan_block_layouts(regrouped, block_weight))
    )
    presumed_edges = regrouped.filter("vertex != component").select(
        "vertex", "component"
    )
    return label_components(scan(tiles).union(labels).union(presumed_edges))


def presume_linked(crowds: DataFrame) -> DataFrame:
    """Treat each oversized group as a single component. Use as ``regroup`` when links are only candidates."""
    return with_group_totals(
        crowds.drop("component"), ["group"], ["vertex"], component=(F.min, "vertex")
    )


def split_into_parts(
    crowds: DataFrame, parts_of: Callable[[DataFrame], DataFrame], block_weight: int
) -> DataFrame:
    """Split each oversized group into subgroups, unless their overlap would make them more expensive to compare.

    ``parts_of`` returns ``(group, vertex, part)``. Every linked pair must share at least one ``part``.
    """
    parts = parts_of(crowds).join(crowds, ["group", "vertex"])
    parts = write_through(
        parts.select(
            F.col("group").alias("crowd"),
            F.col("part").alias("group"),
            *_MEMBER_COLUMNS[1:],
        )
    )
    split_costs = (
        _plan_block_layouts(parts, block_weight, "crowd")
        .groupBy("crowd")
        .agg(F.sum("cost"))
        .toDF("group", "in_parts")
    )
    unsplit_groups = write_through(
        _plan_block_layouts(crowds, block_weight)
        .join(split_costs, "group")
        .filter("cost < in_parts")
    )
    split_members = salted_join(
        parts,
        unsplit_groups.select(F.col("group").alias("crowd")),
        ["crowd"],
        ["vertex"],
        "left_anti",
    )
    return split_members.select(*_MEMBER_COLUMNS).unionByName(
        _filter_to_groups(crowds, unsplit_groups)
    )


def _filter_to_groups(crowds: DataFrame, groups: DataFrame) -> DataFrame:
    return salted_join(
        crowds, groups.select("group"), ["group"], ["vertex"], "left_semi"
    )


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("vertex"), blocks)


def _build_anchored_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    n_blocks = F.ceil(F.col("group_weight") / block_weight)
    is_anchor = (
        F.pmod(F.xxhash64("vertex", "group"), F.col("group_size")) < _NUM_ANCHORS
    )
    block_ids = F.when(is_anchor, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(_block(n_blocks))
    )
    assignments = members.withColumn("block", F.explode(block_ids))
    return assignments.withColumns(
        {
            "low_block": F.col("block"),
            "high_block": F.col("block"),
            "component": F.col("vertex"),
        }
    )


def _plan_block_layouts(
    crowds: DataFrame, block_weight: int, *extra_keys: str
) -> DataFrame:
    """Compute each group's ``core``, ``core_blocks``, ``stray_blocks`` (non-core) and ``cost`` (total tile weight)."""
    weights = crowds.groupBy(*extra_keys, "group", "component").agg(
        F.sum("weight").alias("weight")
    )
    core_weight = F.max("weight")
    non_core_weight = F.sum("weight") - F.max("weight")
    core_blocks = F.ceil(core_weight / block_weight)
    non_core_blocks = F.ceil(non_core_weight / block_weight)
    return weights.groupBy(*extra_keys, "group").agg(
        F.max(F.struct("weight", "component"))["component"].alias("core"),
        core_blocks.alias("core_blocks"),
        non_core_blocks.alias("stray_blocks"),
        (
            core_weight.cast("double") * non_core_blocks
            + non_core_weight.cast("double") * (non_core_blocks + core_blocks)
        ).alias("cost"),
    )


def _build_non_core_tiles(crowds: DataFrame, layouts: DataFrame) -> DataFrame:
    """Pair each non-core block with every block of its group. Core blocks are numbered last."""
    in_core = F.col("component") == F.col("core")
    non_core_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    n_partners = F.when(in_core, non_core_blocks).otherwise(
        non_core_blocks + core_blocks
    )
    return (
        salted_join(
            crowds, layouts.filter(non_core_blocks > 0), ["group"], spread_by=["vertex"]
        )
        .withColumn(
            "block",
            F.when(in_core, non_core_blocks + _block(core_blocks)).otherwise(
                _block(non_core_blocks)
            ),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
    )


def _scan(
    tiles: DataFrame, details: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(rows, matcher)
            for rows in _rebatch_by_tile(batches, block_weight)
        )

    return (
        tiles.select(*_TILE_COLUMNS, "block", "vertex", "weight", "component")
        .join(details, "vertex")
        .repartition(*_TILE_COLUMNS)
        .sortWithinPartitions(*_TILE_COLUMNS, "block", "vertex")
        .mapInArrow(find_edges, "left long, right long")
    )


def _find_run_starts(rows: pa.RecordBatch, key_columns: Iterable[str]) -> np.ndarray:
    """Return the indices of the first row and of each row whose key differs from the previous row's."""
    columns = [rows[name].to_numpy() for name in key_columns]
    return np.flatnonzero(
        np.concatenate(
            [[True], np.any([values[1:] != values[:-1] for values in columns], axis=0)]
        )
    )


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], weight: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that each batch holds complete tiles with a total weight of about ``weight``."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        tile_starts = _find_run_starts(rows, _TILE_COLUMNS)
        for start, end in iter_slice_ranges(
            lengths_to_offsets(rows["weight"].to_numpy())[tile_starts], weight
        ):
            yield rows[tile_starts[start] : tile_starts[end]]
        pending = [rows[tile_starts[-1] :]]
    yield from pending


def _find_spanning_edges(rows: pa.RecordBatch, matcher: Matcher) -> pa.RecordBatch:
    """Find the edges that merge components. Each iteration compares one pivot per tile with the tile's later rows.

    In a two-block tile, pivots come only from the first block and are compared only with the second block.
    """
    is_match = matcher(rows)
    vertex, block, low_block, high_block = (
        rows[name].to_numpy() for name in ("vertex", "block", "low_block", "high_block")
    )
    tile_starts = _find_run_starts(rows, _TILE_COLUMNS)
    pivot = np.repeat(tile_starts, np.diff(tile_starts, append=len(rows)))
    component_index = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
    label = np.unique(pivot * len(rows) + component_index, return_inverse=True)[1]
    merged_into = np.arange(len(rows))

    edges = [np.empty((2, 0), np.int64)]
    active = np.arange(len(rows))
    while (is_active := (pivot < active) & (block[pivot] == low_block[pivot])).any():
        active = active[is_active]
        pivot = pivot[is_active]
        is_candidate = (label[active] != label[pivot]) & (
            block[active] == high_block[active]
        )
        if is_candidate.any():
            pairs = np.stack([pivot[is_candidate], active[is_candidate]])
            pairs = pairs[:, is_match(*pairs)]
            matched_labels, first_match = np.unique(label[pairs[1]], return_index=True)
            edges.append(pairs[:, first_match])
            merged_into[matched_labels] = label[pairs[0, first_match]]
            label[active] = merged_into[label[active]]
        pivot = pivot + 1
    left, right = vertex[np.concatenate(edges, axis=1)]
    return pa.record_batch({"left": left, "right": right})
