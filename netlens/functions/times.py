"""UTC timestamp utilities: strict parsing, time bucketing and half-open ranges."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName, column
from netlens.functions.text import concat_parts

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_LOCAL = rf"{_DATE}T{_TIME_OF_DAY}(?:\.[0-9]{{1,6}})?"
_ISO_OFFSET = r"(Z|[+-][0-9]{2}:?[0-9]{2})"
# Matches UTC offsets of 18 hours or more, most of which Spark's built-in parser rejects.
_LARGE_OFFSET_ISO_TIME = rf"\A({_ISO_LOCAL})([+-])(1[89]|2[0-3]):?([0-5][0-9])\z"
_SECONDS_PER_DAY = 86_400


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_epoch_ms(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


_FIRST_MS, _LAST_MS = (
    to_epoch_ms(datetime(year, 1, 1, tzinfo=UTC)) for year in (1001, 9999)
)


def epoch_ms_to_timestamp(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the supported four-digit years to avoid overflow."""
    epoch_ms = column(epoch_ms)
    return F.timestamp_millis(F.when(epoch_ms.between(_FIRST_MS, _LAST_MS), epoch_ms))


def parse_iso_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with optional fractional seconds and offset, returning null if invalid.

    Offsets up to +/-23:59 are supported. Timestamps without an offset are interpreted as UTC.
    """
    text = column(text)
    local, sign, hours, minutes = (
        F.regexp_extract(text, _LARGE_OFFSET_ISO_TIME, group) for group in range(1, 5)
    )
    offset = F.when(sign == "+", 1).otherwise(-1) * (
        hours.try_cast("long") * 60 + minutes.try_cast("long")
    )
    fallback_micros = F.unix_micros(
        concat_parts(local, "Z").try_cast("timestamp")
    ) - offset * to_micros(timedelta(minutes=1))
    with_offset = F.coalesce(
        text.try_cast("timestamp"), F.timestamp_micros(fallback_micros)
    )
    return F.when(text.rlike(rf"\A{_ISO_LOCAL}{_ISO_OFFSET}\z"), with_offset).when(
        text.rlike(rf"\A{_ISO_LOCAL}\z"), concat_parts(text, "Z").try_cast("timestamp")
    )


def parse_plain_time(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as UTC. Return null if invalid or in year 0000, which means "never"."""
    text = column(text)
    return F.when(
        text.rlike(rf"\A(?!0000){_DATE} {_TIME_OF_DAY}\z"), concat_parts(text, "Z")
    ).try_cast("timestamp")


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def format_iso_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ``, truncating fractional seconds."""
    since_epoch = F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(timestamp)
    )
    timestamp_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return concat_parts(
        F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T")), "Z"
    )


def bucket_start(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket of size ``width`` that contains the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(width)))
    )


def bucket_end(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the exclusive bucket end: the first multiple of ``width`` strictly after the timestamp."""
    return shift_timestamp(bucket_start(timestamp, width), width)


def shift_timestamp(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration. Adding an interval instead would be affected by DST in the session time zone."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


@dataclass(frozen=True)
class TimeRange:
    """A half-open time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("a time range needs times with a zone")
        if self.start > self.end:
            raise ValueError(
                f"the range starts at {self.start}, after its end {self.end}"
            )

    @classmethod
    def before(
        cls, end: datetime, lookback: timedelta = timedelta(minutes=15)
    ) -> TimeRange:
        """Return the range that ends at ``end`` and spans ``lookback`` of elapsed time."""
        return cls(EPOCH + (end - EPOCH - lookback), end)

    @classmethod
    def covering_ms(cls, first_ms: int, last_ms: int = _LAST_MS) -> TimeRange:
        """Build a range from inclusive epoch millisecond bounds, clamped to the supported dates."""
        bounds = (
            min(max(epoch_ms, _FIRST_MS), _LAST_MS)
            for epoch_ms in (first_ms, last_ms + 1)
        )
        return cls(*(EPOCH + timedelta(milliseconds=epoch_ms) for epoch_ms in bounds))

    def widened(self, unit: timedelta) -> TimeRange:
        """Round the start down and the end up to multiples of ``unit``."""
        start, end = self.start - EPOCH, self.end - EPOCH
        return TimeRange(EPOCH + start - start % unit, EPOCH + end + -end % unit)

    def contains(self, timestamp: ColumnOrName) -> Column:
        timestamp = column(timestamp)
        return (timestamp >= self.start) & (timestamp < self.end)

    def contains_ms(self, epoch_ms: ColumnOrName) -> Column:
        """Check whether epoch milliseconds fall in the range, in a form that allows Parquet predicate pushdown."""
        epoch_ms = column(epoch_ms)
        ceil_offset = timedelta(microseconds=999)
        return (epoch_ms >= to_epoch_ms(self.start + ceil_offset)) & (
            epoch_ms < to_epoch_ms(self.end + ceil_offset)
        )
