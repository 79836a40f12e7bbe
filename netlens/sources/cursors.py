"""Keyset pagination over an index, newest rows first."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.times import EPOCH, TimeRange, to_micros
from netlens.operators.ranking import PAGE_SIZE, number_distinct_rows
from netlens.sources.index import Index

_INITIAL_SCAN_SPAN = timedelta(minutes=1)
# The number of pages a scan range is sized for, so it rarely needs a retry, and its maximum growth factor per retry.
_PAGES_PER_SCAN, _FASTEST_GROWTH = 2, 64
# The number of time slices used to count rows in a range, and the fraction to over-fetch to allow for duplicates.
_SLICES, _SPARE = 4096, 0.05


class Cursor(NamedTuple):
    """The timestamp and id of the last row returned, and the estimated time span to scan for the next page."""

    time_us: int
    row_id: int
    reach_us: int

    def __str__(self) -> str:
        return ":".join(map(str, self))

    @classmethod
    def parse(cls, token: str) -> Cursor:
        return cls(*map(int, token.split(":")))


@dataclass(frozen=True)
class Page:
    """A page of ``size`` materialized rows, each with a zero-based ``page_pos``, and the ``cursor`` to resume from."""

    rows: DataFrame
    size: int
    cursor: Cursor | None


@dataclass(frozen=True)
class IndexPager:
    """Paginates the current ``index`` by time descending, then by the integer ``id_field`` ascending.

    A page holds the first rows strictly after its cursor, so no row is repeated or skipped as the index grows, and no
    state is kept between fetches. Rows are deduplicated, and those with a null timestamp or id are excluded.

    Each fetch scans only a time range ending at the cursor, sized from the previous page's row density and widened
    only if it holds too few rows. At any depth, a fetch therefore scans about two pages of data, and shuffles and
    materializes little more than one.
    """

    index: Index
    id_field: str

    def page(self, limit: int = PAGE_SIZE, after: Cursor | None = None) -> Page:
        """Fetch up to ``limit`` rows, from the newest or ``after`` a cursor. An empty page keeps that cursor."""
        if limit < 1:
            raise ValueError("a page holds at least one row")
        candidates_df, candidate_count = self._candidates(limit, after)
        df = candidates_df.filter(F.col("row_pos") < limit).withColumnRenamed(
            "row_pos", "page_pos"
        )
        if not candidate_count:
            return Page(df, 0, after)
        time_us = F.unix_micros(self.index.time)
        max_us, min_us, last_id = df.agg(
            F.max(time_us), F.min(time_us), F.max_by(self.id_field, "page_pos")
        ).first()
        return Page(
            df,
            min(candidate_count, limit),
            Cursor(min_us, last_id, _PAGES_PER_SCAN * (max_us - min_us + 1)),
        )

    def pages(
        self, limit: int = PAGE_SIZE, after: Cursor | None = None
    ) -> Iterator[Page]:
        """Lazily yield the remaining pages. Each reflects the state of the index at the time it is fetched."""
        while (page := self.page(limit, after)).size:
            yield page
            after = page.cursor

    def _candidates(self, limit: int, after: Cursor | None) -> tuple[DataFrame, int]:
        """Scan back from the cursor for a full page or all remaining rows. Return the numbered rows and their count."""
        periods = filter(None, self.index.folders().values())
        starts_us = [
            to_micros(datetime.combine(day, time(), UTC) - EPOCH) for day in periods
        ] or [0]
        time_us = F.unix_micros(self.index.time)
        row_id = F.col(self.id_field)
        if after is None:
            latest_df = self.index.read(TimeRange.covering_ms(max(starts_us) // 1000))
            end_us = latest_df.agg(F.max(time_us)).first()[0] or max(starts_us)
            span_us = to_micros(_INITIAL_SCAN_SPAN)
            seek_filter = row_id.isNotNull()
        else:
            end_us = after.time_us
            span_us = max(after.reach_us, 1000)
            seek_filter = row_id.isNotNull() & (
                (time_us < end_us) | (time_us == end_us) & (row_id > after.row_id)
            )

        min_rows = limit + int(limit * _SPARE)
        while True:
            df = self.index.read(
                TimeRange.covering_ms((end_us - span_us) // 1000, end_us // 1000)
            ).filter(seek_filter)
            df, row_count = _take_first_slices(
                df, F.floor((end_us - time_us) / (span_us / _SLICES)), min_rows
            )
            if row_count < min_rows and end_us - span_us > min(starts_us):
                span_us *= (
                    min(_PAGES_PER_SCAN * min_rows // row_count, _FASTEST_GROWTH)
                    if row_count
                    else _FASTEST_GROWTH
                )
                continue
            numbered_df = number_distinct_rows(
                df, [F.desc(self.index.time_field), self.id_field]
            )
            distinct_count = numbered_df.count()
            if distinct_count >= limit or row_count < min_rows:
                return numbered_df, distinct_count
            min_rows = row_count + max(
                _PAGES_PER_SCAN * (limit - distinct_count),
                min(row_count - distinct_count, limit * _FASTEST_GROWTH),
            )


def _take_first_slices(
    df: DataFrame, slice_no: Column, min_rows: int
) -> tuple[DataFrame, int]:
    """Take slices in ascending order until they hold ``min_rows`` or run out. Return their rows and the row count."""
    row_count = 0
    for current_slice, slice_size in sorted(df.groupBy(slice_no).count().collect()):
        row_count += slice_size
        if row_count >= min_rows:
            return df.filter(slice_no <= current_slice), row_count
    return df, row_count
