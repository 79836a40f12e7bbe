"""Count events in a trailing window for many timestamps at once, without a range join."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.functions.times import to_micros
from netlens.operators.lookup import KeyBloomFilter, Lookup
from netlens.workspace import (
    ROWS_PER_TASK,
    observe_metrics,
    estimate_task_count,
    write_through,
)

_SEGMENT_DURATION = timedelta(seconds=10)
_ENTRY, _EXPIRY = 0, 1
_SAMPLES_PER_TASK = 100


def add_trailing_counts(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    lookback: timedelta,
    labels: Sequence[str] = (),
) -> DataFrame:
    """Add to each probe row the number of ``events`` with matching ``keys`` and a timestamp in ``[ts - lookback, ts)``.

    Also adds the timestamps ``first_event`` and ``last_event`` (null if no events match) and those events' ``labels``
    as ``first_<label>`` and ``last_<label>``. Timestamp ties are broken by the lowest labels. Keys must not be null,
    and exact duplicate event rows count once. The events are scanned once and the probes several times.

    A range join would be quadratic in the size of a hot key. Instead, each key's rows are split into time buckets
    (``lane``) one lookback long. An event enters the window in one bucket and expires at the same offset in the next.
    A probe's count is the sum of two running totals within its own bucket: the entries before it and the expiries at
    or after it. For skewed buckets that are too large for one task, the totals are computed within ten-second
    segments and then across segments.
    """
    lookback_micros = to_micros(lookback)
    time_micros = F.col("at")
    bucket_keys = [*keys, "lane"]
    probe_rows = probes.select(
        *keys,
        F.unix_micros("ts").alias("at"),
        F.struct(*probes.drop(*keys).columns).alias("probe"),
    )
    probe_rows = probe_rows.dropna(subset=[*keys, "at"]).withColumn(
        "lane", _floor_to_interval(time_micros, lookback_micros)
    )

    entry_micros = F.unix_micros("ts")
    boundaries = events.dropna(subset="ts").select(
        "*",
        F.posexplode(F.array(entry_micros, entry_micros + lookback_micros)).alias(
            "step", "at"
        ),
    )
    # Most buckets have no probe, so filter out their events during the scan.
    boundaries = (
        KeyBloomFilter(probe_rows, bucket_keys)
        .sift(
            boundaries.drop("ts").withColumn(
                "lane", _floor_to_interval(time_micros, lookback_micros)
            )
        )
        .distinct()
    )
    marks = write_through(
        boundaries.select(*bucket_keys, "at", "step", *labels)
    ).unionByName(probe_rows, allowMissingColumns=True)

    def unpack_event(name: str, sign: int) -> list[Column]:
        event = F.col("seen")[name]
        event_time = F.timestamp_micros(sign * (event["time"] if labels else event))
        return [
            event_time.alias(f"{name}_event"),
            *(event[label].alias(f"{name}_{label}") for label in labels),
        ]

    probe_cols = (
        name if name in keys else F.col("probe")[name].alias(name)
        for name in probes.columns
    )
    return _compute_probe_totals(marks, bucket_keys, lookback_micros, labels).select(
        *probe_cols, "seen.events", *unpack_event("first", 1), *unpack_event("last", -1)
    )


def _compute_probe_totals(
    marks: DataFrame,
    bucket_keys: Sequence[str],
    lookback_micros: int,
    labels: Sequence[str],
) -> DataFrame:
    """Return the probe rows with their trailing-window aggregates in ``seen``.

    ``marks`` is the union of the entry, expiry and probe rows.
    """
    marks = marks.withColumn("hash", F.xxhash64(*bucket_keys))
    bucket_keys = ["hash", *bucket_keys]
    row_count, skewed_hashes = _count_and_find_skewed_lanes(marks)
    is_skewed = F.col("hash").isin(skewed_hashes)
    segment_keys = [*bucket_keys, "segment"]
    marks = marks.withColumn(
        "segment",
        F.when(
            is_skewed, _floor_to_interval(F.col("at"), to_micros(_SEGMENT_DURATION))
        ).otherwise(F.col("lane")),
    )

    # A probe sorts first among rows with the same timestamp, so it counts the expiries at that time but not the entries.
    partitioned = marks.repartition(
        estimate_task_count(marks.sparkSession, row_count), "hash", "segment"
    )
    local_totals = (
        _with_aggregate_inputs(partitioned, lookback_micros, labels)
        .withColumn("seen", _seen(segment_keys, ["at", "step"]))
        .filter(F.isnull("step"))
    )
    if not skewed_hashes:
        return local_totals
    aggregates = (
        agg.alias(name)
        for name, agg in (
            _merge_aggregates("entries") | _merge_aggregates("expiries")
        ).items()
    )
    segment_totals = (
        _with_aggregate_inputs(marks.filter(is_skewed), lookback_micros, labels)
        .groupBy(*segment_keys)
        .agg(*aggregates)
    )
    cross_segment_lookup = Lookup(
        segment_totals.select(
            *segment_keys, _seen(bucket_keys, ["segment"]).alias("far")
        ),
        segment_keys,
    )
    partial_totals = (
        [F.col(struct_col)[name] for name in ("events", "first", "last")]
        for struct_col in ("seen", "far")
    )
    return cross_segment_lookup.attach(local_totals).withColumn(
        "seen", _merged(*partial_totals)
    )


def _count_and_find_skewed_lanes(marks: DataFrame) -> tuple[int, list[int]]:
    """Return the row count and the hashes of buckets that a sample suggests are too large for one task.

    Both are only used for partitioning and do not affect the event counts.
    """
    hashes, observation = observe_metrics(marks.select("hash"), rows=F.count("*"))
    sample_counts = (
        write_through(hashes.sample(_SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0))
        .groupBy("hash")
        .count()
    )
    return observation.get["rows"], [
        row.hash
        for row in sample_counts.filter(F.col("count") > _SAMPLES_PER_TASK).collect()
    ]


def _with_aggregate_inputs(
    marks: DataFrame, lookback_micros: int, labels: Sequence[str]
) -> DataFrame:
    """Add the input columns for ``_merge_aggregates``. The last event's time is negated so first and last both use ``min``."""
    input_cols = {}
    for kind, step, event_time in (
        ("entries", _ENTRY, F.col("at")),
        ("expiries", _EXPIRY, F.col("at") - lookback_micros),
    ):
        is_kind = F.col("step") == step
        input_cols[kind] = is_kind.cast("long")
        for prefix, signed_time in (("first", event_time), ("last", -event_time)):
            input_cols[f"{prefix}_{kind}"] = F.when(
                is_kind,
                F.struct(signed_time.alias("time"), *labels) if labels else signed_time,
            )
    return marks.withColumns(input_cols)


def _merge_aggregates(kind: str) -> dict[str, Column]:
    """Return aggregates that merge the count, first event and last event of either entries or expiries."""
    return {
        kind: F.sum(kind),
        f"first_{kind}": F.min(f"first_{kind}"),
        f"last_{kind}": F.min(f"last_{kind}"),
    }


def _seen(within: Sequence[str], order: Sequence[str]) -> Column:
    """Compute the count, first event and last event over a row's preceding entries and following expiries."""
    window = Window.partitionBy(*within)
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding = window.orderBy(*order).rowsBetween(*preceding_frame)
    # Spark recomputes an unbounded following frame for every row, so reverse the sort order instead.
    following = window.orderBy(*map(F.desc, order)).rowsBetween(*preceding_frame)
    entry_totals = [
        agg.over(preceding) for agg in _merge_aggregates("entries").values()
    ]
    return _merged(
        entry_totals,
        [agg.over(following) for agg in _merge_aggregates("expiries").values()],
    )


def _merged(totals: Sequence[Column], other: Sequence[Column]) -> Column:
    counts, first_events, last_events = zip(totals, other)
    event_count = fill_null(counts[0], 0) + fill_null(counts[1], 0)
    return F.struct(
        event_count.alias("events"),
        F.least(*first_events).alias("first"),
        F.least(*last_events).alias("last"),
    )


def _floor_to_interval(time_micros: Column, interval_micros: int) -> Column:
    return time_micros - F.pmod(time_micros, F.lit(interval_micros))
