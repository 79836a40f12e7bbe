"""Backfill a streaming job from an archived table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netlens.functions.columns import ColumnOrName, column
from netlens.sources.tables import read_table, spread
from netlens.streaming.running import StreamSettings, stream_table
from netlens.workspace import new_folder


def split_into_batches(
    df: DataFrame, order: ColumnOrName, count: int
) -> Iterator[DataFrame]:
    """Split ``df`` into up to ``count`` consecutive ranges of the non-null integer column ``order``."""
    min_value, max_value = df.agg(F.min(order), F.max(order)).first()
    if min_value is None:
        yield df
        return
    boundaries = sorted(
        {min_value + (max_value + 1 - min_value) * i // count for i in range(count + 1)}
    )
    for start, stop in pairwise(boundaries):
        yield df.filter(column(order).between(start, stop - 1))


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    order: ColumnOrName,
    start: Callable[..., StreamingQuery],
    count: int = 2,
) -> None:
    """Replay a whole table through a streaming job, in up to ``count`` batches split by ``order``."""
    replay(
        spark,
        table,
        split_into_batches(read_table(spark, data_dir, table), order, count),
        start,
    )


def replay(
    spark: SparkSession,
    table: str,
    parts: Iterable[DataFrame],
    start: Callable[..., StreamingQuery],
) -> None:
    """Replay the ``parts`` of a table, one batch each, through the job started by ``start(df, settings=...)``.

    The job stops after processing each batch and resumes from its checkpoint for the next one.
    """
    replay_dir = new_folder(spark, f"{table}-replay")
    settings = StreamSettings(f"{replay_dir}/checkpoint", until_done=True)
    for batch in parts:
        spread(batch).write.mode("append").parquet(f"{replay_dir}/arrivals")
        start(
            stream_table(spark, f"{replay_dir}/arrivals", table), settings=settings
        ).awaitTermination()
