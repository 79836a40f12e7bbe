"""Ranking, deduplication and pagination without moving a whole table or group into a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName
from netlens.operators.lookup import Lookup
from netlens.sources.snapshots import SnapshotTable
from netlens.workspace import checkpoint, observe_metrics, write_through

PAGE_SIZE = 50_000
# Maximum rows each task may emit when a top-N query is used instead of a full sort.
_MAX_HEAD_ROWS = 500_000
# Sorted, numbered rows compress much better with this codec than with the default.
_COMPRESSION = "zstd"


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row by ``order`` for each key. Partial aggregation reduces hot keys before the shuffle."""
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row by ``order`` for each key."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_cols = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(non_key_cols, F.struct(*order)).alias("_winner")
    )
    return deduplicated.select(
        *(name if name in keys else f"_winner.{name}" for name in rows.columns)
    )


def top_rows(rows: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first ``limit`` rows, prepending a 1-based ``position``. Each task emits only its local top N."""
    position = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def top_rows_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key with their ``position``. Spark limits each group before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def number_rows(
    rows: DataFrame, order: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_pos``, a 0-based row number by ``order`` that restarts for each ``within`` group.

    A window would sort each group in a single task, whereas range partitioning distributes large groups across
    tasks. It scans ``rows`` twice, so checkpoint them first if they are expensive to compute.
    """
    partitioned = rows.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    return number_chunks(partitioned, F.spark_partition_id(), within)


def number_distinct_rows(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Deduplicate and number rows like ``number_rows``. Duplicates share a partition, avoiding an extra shuffle."""
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    deduplicated = (
        partitioned.distinct()
        .sortWithinPartitions(*order)
        .withColumn("_task", F.spark_partition_id())
    )
    deduplicated, observation = observe_metrics(
        deduplicated, moved=F.count_if(F.col("_range") != F.col("_task"))
    )
    store = partial(write_through, compression=_COMPRESSION)
    numbered = number_chunks(
        deduplicated.drop("_range", "_task"), F.spark_partition_id(), store=store
    )
    # When ordering by computed values, Spark reshuffles to deduplicate, which breaks the range partitioning.
    return (
        number_rows(numbered.drop("row_pos"), order)
        if observation.get["moved"]
        else numbered
    )


def number_chunks(
    rows: DataFrame,
    chunk: Column,
    within: Sequence[str] = (),
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add ``row_pos`` to rows that are already sorted within each ``chunk``, such as a file or a range partition.

    Each chunk must be read contiguously by a single task, and chunks are ordered by value. Only their row counts are
    shuffled. ``store`` materializes the rows so that their generated IDs stay stable.
    """
    group = F.struct(*within) if within else F.lit(0)
    with_ids = store(
        rows.withColumns(
            {"_group": group, "_chunk": chunk, "_id": F.monotonically_increasing_id()}
        )
    )
    sizes = with_ids.groupBy("_group", "_chunk").agg(
        F.count("*").alias("size"), F.min("_id").alias("first_id")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy("_group").orderBy("_chunk")
    ) - F.col("size")
    offsets = sizes.select(
        "_group", "_chunk", (rows_before - F.col("first_id")).alias("_offset")
    )
    numbered = Lookup(offsets, ["_group", "_chunk"]).attach(with_ids, how="inner")
    return numbered.select(
        *rows.columns, (F.col("_id") + F.col("_offset")).alias("row_pos")
    )


def paginate(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    page_size: int = PAGE_SIZE,
    within: Sequence[str] = (),
) -> DataFrame:
    """Split ordered rows into pages, adding 0-based ``page_no`` and ``page_pos``. Only the last may be partial."""
    if page_size < 1:
        raise ValueError("a page holds at least one row")
    return number_rows(rows, order, within).select(
        *rows.columns,
        F.expr(f"row_pos DIV {page_size:d}").cast("int").alias("page_no"),
        (F.col("row_pos") % page_size).cast("int").alias("page_pos"),
    )


class OrderedResult:
    """An ordered result set with offset-based pagination, deduplicated if ``distinct`` is set.

    With a ``path``, the first fetch sorts the result and writes a snapshot there. All pages are read from it, even in
    later runs, so they never overlap when the source changes, and Parquet statistics prune the other rows. Without
    one, each page is computed from the current ``rows``. Skipped rows are never sent through a single task.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[ColumnOrName],
        path: str | None = None,
        distinct: bool = False,
    ) -> None:
        self._rows = rows
        self._order = order
        self._distinct = distinct
        self._table = None if path is None else SnapshotTable(rows.sparkSession, path)

    def total(self) -> int:
        """Return the total row count across all pages."""
        return (
            self._merged(self._rows) if self._table is None else self._stored()
        ).count()

    def page(
        self, limit: int = PAGE_SIZE, offset: int = 0, in_order: bool = True
    ) -> DataFrame:
        """Return one page of rows with their global ``row_pos``, sorted by it if ``in_order`` is set."""
        if limit < 1 or offset < 0:
            raise ValueError(
                "a page holds at least one row, and its offset cannot be negative"
            )
        numbered = self._live(offset + limit) if self._table is None else self._stored()
        rows = numbered.filter(F.col("row_pos").between(offset, offset + limit - 1))
        return rows.orderBy("row_pos") if in_order else rows

    def _live(self, count: int) -> DataFrame:
        head = self._head(count)
        return self._numbered() if head is None else head

    def _head(self, count: int) -> DataFrame | None:
        """Return the first ``count`` rows, or None if the fetch is too large. Only fetched rows are deduplicated."""
        fetch_size = 2 * count if self._distinct else count
        while 0 < fetch_size <= _MAX_HEAD_ROWS:
            head, observation = observe_metrics(
                self._rows.orderBy(*self._order).limit(fetch_size), rows=F.count("*")
            )
            head = self._merged(write_through(head))
            if observation.get["rows"] < fetch_size or head.count() >= count:
                numbered = top_rows(head, self._order, count)
                return numbered.select(
                    *head.columns, (F.col("position") - 1).cast("long").alias("row_pos")
                )
            fetch_size *= 4
        return None

    def _stored(self) -> DataFrame:
        if not self._table.current_folder():
            self._table.replace(self._numbered(), _COMPRESSION)
        return self._table.read()

    def _numbered(self) -> DataFrame:
        return (number_distinct_rows if self._distinct else number_rows)(
            self._rows, self._order
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.distinct() if self._distinct else rows
