"""Helpers to build, union and diff DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a small DataFrame of config or report rows. Unlike ``createDataFrame``, it needs no Python on executors."""
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(records_json), ArrayType(schema)))
    )


def union_relaxed(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and widening numeric types."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def snapshot_diff(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two snapshots, with ``old_count`` and ``new_count``.

    The comparison is null-safe and ignores row order. Additions and removals are computed in a single shuffle.
    """
    is_new = F.col("_is_new")
    combined = new_df.withColumn("_is_new", F.lit(True)).unionByName(
        old_df.withColumn("_is_new", F.lit(False))
    )
    counts = combined.groupBy(*new_df.columns).agg(
        F.count_if(~is_new).alias("old_count"), F.count_if(is_new).alias("new_count")
    )
    return counts.filter(F.col("old_count") != F.col("new_count"))
