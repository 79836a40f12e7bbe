"""Skew-resistant group aggregations and joins.

Each function splits a group into buckets, pre-aggregates each bucket before the shuffle, and combines only the partial
results. All read their input twice, so materialise inputs that are expensive or non-deterministic. Keys must not be
null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName, column
from netlens.workspace import get_shuffle_partitions

AggregateFunction = Callable[[ColumnOrName], Column]


def _with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "_salt",
        F.pmod(F.xxhash64(*spread_by), get_shuffle_partitions(rows.sparkSession)).cast(
            "int"
        ),
    )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **totals: tuple[AggregateFunction, ColumnOrName],
) -> DataFrame:
    """Add group-level aggregates to each row.

    Each of ``totals`` is a pair such as ``(F.sum, "size")``, using ``sum``, ``min`` or ``max``. ``spread_by`` names
    the columns hashed into the salt, which should vary within a group.
    """
    salted = _with_salt(rows, spread_by)
    partials = salted.groupBy(*keys, "_salt").agg(
        *(agg(value).alias(name) for name, (agg, value) in totals.items())
    )
    combined = partials.withColumns(
        {
            name: agg(name).over(Window.partitionBy(*keys))
            for name, (agg, _) in totals.items()
        }
    )
    return salted.join(combined, [*keys, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table of any size that is unique on ``keys``, replicating its rows only to the salts in use.

    In a left join, rows with a null key are preserved and salted like any others.
    """
    salted = _with_salt(rows, spread_by)
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def with_running_total(
    rows: DataFrame,
    name: str,
    value: ColumnOrName,
    keys: Sequence[str],
    chunk: Column,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Add column ``name``: the exclusive running sum of ``value`` per group, ordered by ``chunk``, then ``order_by``.

    No task sorts more than one chunk's rows or one group's chunks, so use about sqrt(n) chunks for a group of n rows.
    """
    chunked = rows.withColumns({"_chunk": chunk, "_value": column(value)})
    chunk_sums = chunked.groupBy(*keys, "_chunk").agg(F.sum("_value").alias("_sum"))
    chunk_offset = F.sum("_sum").over(
        Window.partitionBy(*keys).orderBy("_chunk")
    ) - F.col("_sum")
    window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = chunked.join(
        chunk_sums.select(*keys, "_chunk", chunk_offset.alias("_before")),
        [*keys, "_chunk"],
    )
    return joined.select(
        *rows.columns,
        (F.col("_before") + F.sum("_value").over(window) - F.col("_value")).alias(name),
    )


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, truncating towards zero. Exact for all longs."""
    return F.call_function("div", column(dividend), F.lit(divisor))
