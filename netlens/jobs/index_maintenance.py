"""Drop expired periods from an index and compact small files in closed periods."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.sources.index import PERIOD_COLUMN, ROTATIONS, Index, new_segment_prefix

log = logging.getLogger(__name__)

EXPIRED = "expired"
OPEN = "open"
COMPACTED = "compacted"
ROWS_PER_FILE = 5_000_000


@dataclass(frozen=True)
class PeriodReport:
    """Maintenance results for one period.

    ``retired`` folders are no longer referenced by the index and can be deleted once they have no active readers.
    """

    start: date | None
    state: str
    rows_before: int
    files_before: int
    rows_after: int
    files_after: int
    retired: list[str]


def maintain_index(
    index: Index,
    now: datetime,
    retention: timedelta | None = None,
    rows_per_file: int = ROWS_PER_FILE,
    condense: Callable[[DataFrame], DataFrame] | None = None,
) -> list[PeriodReport]:
    """Expire periods that ended at least ``retention`` before ``now``, and compact the remaining closed periods.

    Compaction rewrites a period as sorted files of at most ``rows_per_file`` rows. Open periods are skipped, as are
    compacted periods with no late-arriving data. Rows are unchanged unless ``condense`` reduces them.

    New files are written alongside the old ones and swapped in by a single manifest commit, so an interruption never
    loses or duplicates rows. No files are deleted: the report lists the folders retired by this run, and
    ``Index.dispensable_folders`` lists those from all runs. Like any write, this must not overlap with an append.
    """
    if index.is_streamed():
        raise ValueError(
            f"a stream's commit log decides which files of {index.path} count"
        )
    periods = _group_folders_by_period(index)
    states = {start: _state(index, start, now, retention) for start in periods}
    to_compact = [
        start
        for start in periods
        if states[start] == COMPACTED and not _is_compacted(periods[start])
    ]
    to_retire = {
        start: periods[start]
        for start in periods
        if start in to_compact or states[start] == EXPIRED
    }
    sizes_before = _get_period_sizes(index, periods)

    if to_retire:
        active_folders = [
            name
            for start in periods
            if start not in to_retire
            for name in periods[start]
        ]
        if to_compact:
            rows = index.read_folders(
                name for start in to_compact for name in periods[start]
            )
            num_partitions = sum(
                math.ceil(sizes_before[start][0] / rows_per_file)
                for start in to_compact
            )
            active_folders += _write_compacted(
                index,
                condense(rows) if condense else rows,
                max(num_partitions, 1),
                rows_per_file,
            )
        index.commit_folders(active_folders)
    rewritten_sizes = _get_period_sizes(
        index,
        {
            start: names
            for start, names in _group_folders_by_period(index).items()
            if start in to_retire
        },
    )
    sizes_after = sizes_before | {start: rewritten_sizes[start] for start in to_retire}

    reports = [
        PeriodReport(
            start,
            states[start],
            *sizes_before[start],
            *sizes_after[start],
            to_retire.get(start, []),
        )
        for start in periods
    ]
    for report in reports:
        log.info("maintained %s: %s", index.path, report)
    return reports


def _group_folders_by_period(index: Index) -> dict[date | None, list[str]]:
    periods = defaultdict(list)
    for name, start in index.folders().items():
        periods[start].append(name)
    return {
        start: periods[start]
        for start in sorted(periods, key=lambda start: start or date.max)
    }


def _state(
    index: Index, start: date | None, now: datetime, retention: timedelta | None
) -> str:
    if start is None:
        return OPEN
    time_since_end = (
        now - datetime.combine(start, time(), UTC) - ROTATIONS[index.rotation]
    )
    if time_since_end < timedelta(0):
        return OPEN
    return (
        EXPIRED if retention is not None and time_since_end >= retention else COMPACTED
    )


def _is_compacted(folders: list[str]) -> bool:
    return len(folders) == 1 and folders[0].startswith(COMPACTED)


def _get_period_sizes(
    index: Index, periods: dict[date | None, Collection[str]]
) -> dict[date | None, tuple[int, int]]:
    """Return the row count and file count of each period without reading any data columns."""
    rows = index.read_folders(name for names in periods.values() for name in names)
    file_row_counts = rows.groupBy("_metadata.file_path").count()
    period_start = F.regexp_extract(
        "file_path", rf"{PERIOD_COLUMN}=([0-9]{{4}}-[^/]+)/[^/]+$", 1
    ).try_cast("date")
    sizes = (
        file_row_counts.groupBy(period_start)
        .agg(F.sum("count"), F.count("*"))
        .collect()
        if periods
        else []
    )
    return defaultdict(
        lambda: (0, 0),
        {start: (row_count, file_count) for start, row_count, file_count in sizes},
    )


def _write_compacted(
    index: Index, rows: DataFrame, num_partitions: int, rows_per_file: int
) -> list[str]:
    """Write a compacted segment and return its period folders.

    Range partitioning by period and the index's sort order makes each period's file count scale with its size.
    """
    segment = new_segment_prefix(COMPACTED)
    partitioned_rows = index.with_period(rows).repartitionByRange(
        num_partitions, PERIOD_COLUMN, *index.sort_order
    )
    writer = partitioned_rows.sortWithinPartitions(
        PERIOD_COLUMN, *index.sort_order
    ).write.partitionBy(PERIOD_COLUMN)
    writer.options(maxRecordsPerFile=rows_per_file, **index.file_layout).parquet(
        f"{index.path}/{segment}"
    )
    return index.period_folders(segment)
