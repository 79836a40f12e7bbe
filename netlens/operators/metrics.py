"""Host metrics: selecting items, cleaning their samples and aligning them to a one-minute grid."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null, recode
from netlens.functions.numbers import parse_double, round_exact
from netlens.functions.text import is_filled
from netlens.functions.times import (
    EPOCH,
    TimeRange,
    bucket_start,
    to_epoch_ms,
    shift_timestamp,
)
from netlens.operators.lookup import HotKeyLookup, KeyBloomFilter, Lookup
from netlens.operators.parsing import add_columns_with_pushdown_barrier
from netlens.operators.ranking import last_per_key
from netlens.schemas import DOUBLE, LONG, TEXT, make_struct
from netlens.workspace import get_shuffle_partitions, write_through

# Slots fall on second 30 of every minute and match samples up to 59 seconds away.
SLOT_SECONDS, SLOT_OFFSET, TOLERANCE = 60, 30, 59
# Clock values more than this many seconds from the epoch overflow a timestamp.
_MAX_EPOCH_SECONDS = 9 * 10**12


@dataclass(frozen=True)
class Metric:
    """A gauge definition: its source item keys, valid raw value range (inclusive) and scaling."""

    name: str
    item_keys: tuple[str, ...]
    lowest: float
    highest: float
    multiplier: float = 1
    divisor: float = 1
    decimals: int | None = None


METRICS = (
    Metric("response_time", ("icmppingsec",), -1, 100_000_000, multiplier=1000),
    Metric(
        "cpu_load",
        ("system.cpu.load", "system.cpu.util"),
        0,
        100,
        divisor=100,
        decimals=3,
    ),
    Metric("memory_usage", ("vm.memory.util",), 0, 100, divisor=100, decimals=3),
    Metric("packet_loss", ("icmppingloss",), 0, 100, divisor=100, decimals=3),
)
METRIC_NAMES = tuple(metric.name for metric in METRICS)
METRIC_INDEX_SCHEMA = make_struct(
    ip=TEXT, timestamp_ms=LONG, hostname=TEXT, **dict.fromkeys(METRIC_NAMES, DOUBLE)
)


def resolve_metric_items(
    items: DataFrame, metrics: Sequence[Metric] = METRICS
) -> DataFrame:
    """Return ``(itemid, hostid, metric)`` for the items that map to a metric.

    Keys are compared without their bracketed arguments. Items are deduplicated per host and key, keeping the last
    by name.
    """
    metric_by_key = {key: metric.name for metric in metrics for key in metric.item_keys}
    keyed = items.select(
        "hostid", F.substring_index("key_", "[", 1).alias("key"), "name", "itemid"
    )
    deduplicated = last_per_key(
        keyed.filter(F.col("key").isin(*metric_by_key)),
        ["hostid", "key"],
        ["name", "itemid"],
    )
    return deduplicated.select(
        "itemid", "hostid", recode("key", metric_by_key).alias("metric")
    )


class SampleCleaner:
    """Converts raw history, batch or streaming, into samples of the given metrics."""

    def __init__(self, items: DataFrame, metrics: Sequence[Metric] = METRICS) -> None:
        self.metrics = tuple(metrics)
        self.names = [metric.name for metric in metrics]
        self._items = Lookup(resolve_metric_items(items, metrics), ["itemid"])

    def clean(self, history: DataFrame) -> DataFrame:
        """Return ``(hostid, metric, itemid, clock, value)``, keeping unparseable or out-of-range values as null."""
        raw, scaled = F.col("raw"), F.col("scaled")
        scaling = {
            metric.name: F.when(
                raw.between(metric.lowest, metric.highest),
                raw * metric.multiplier / metric.divisor,
            )
            for metric in self.metrics
        }
        round_exprs = {
            places: round_exact(scaled, places)
            for places in {m.decimals for m in self.metrics} - {None}
        }
        rounding = {
            metric.name: round_exprs.get(metric.decimals, scaled)
            for metric in self.metrics
        }
        samples = add_columns_with_pushdown_barrier(
            self._items.attach(history, how="inner"), raw=parse_double("value")
        )
        samples = add_columns_with_pushdown_barrier(
            samples, scaled=recode("metric", scaling)
        )
        return samples.select(
            "hostid",
            "metric",
            "itemid",
            "clock",
            recode("metric", rounding).alias("value"),
        )

    def quality_counts(self, history: DataFrame) -> DataFrame:
        """Count valid and invalid samples for every selected item, including items with no samples."""
        counts = sample_quality(self.clean(history), "itemid")
        return self._items.entries.join(counts, "itemid", "left").fillna(
            0, ["valid", "invalid"]
        )


def sample_quality(samples: DataFrame, *group_cols: str) -> DataFrame:
    """Return the valid and invalid sample counts and the latest valid sample's clock for each group."""
    is_valid = F.col("value").isNotNull()
    return samples.groupBy(*group_cols).agg(
        F.count_if(is_valid).alias("valid"),
        F.count_if(~is_valid).alias("invalid"),
        F.max(F.when(is_valid, F.col("clock"))).alias("last_valid_clock"),
    )


def _slot_at_or_before(clock: Column) -> Column:
    return clock - F.pmod(clock - SLOT_OFFSET, F.lit(SLOT_SECONDS))


def last_slot_of(clock: Column) -> Column:
    """Return a sample's latest candidate slot in epoch seconds. A sample exactly on a slot matches only that slot."""
    return F.try_add(
        clock,
        F.pmod(SLOT_OFFSET - F.pmod(clock, F.lit(SLOT_SECONDS)), F.lit(SLOT_SECONDS)),
    )


def is_in_timestamp_range() -> Column:
    """Return whether ``clock`` fits in a timestamp. Out-of-range samples cannot be assigned to a slot."""
    return F.col("clock").between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def explode_candidate_slots(samples: DataFrame) -> DataFrame:
    """Explode each sample into one row per candidate ``slot``: the previous and the next, if within tolerance."""
    prev_slot = _slot_at_or_before(F.col("clock"))
    candidates = samples.filter(is_in_timestamp_range()).withColumn(
        "_slot", F.explode(F.array(prev_slot, prev_slot + SLOT_SECONDS))
    )
    within_tolerance = candidates.filter(
        F.abs(F.col("clock") - F.col("_slot")) <= TOLERANCE
    )
    return within_tolerance.select(
        *samples.columns, F.timestamp_seconds("_slot").alias("slot")
    )


def asof_nearest(
    candidates: DataFrame,
    metric_names: Sequence[str] = METRIC_NAMES,
    *extra_aggs: Column,
) -> DataFrame:
    """Return one wide row per host and slot with the nearest sample of each metric and any ``extra_aggs``.

    Exploding samples to their candidate slots turns the as-of join and the pivot into a single aggregation, which
    merges partial results and so also supports streaming. Ties are broken by latest clock, then highest item ID,
    then highest value. If the selected sample is invalid, the result is null.
    """
    sort_key = _sample_sort_key()
    values = (
        F.max(F.when(F.col("metric") == name, sort_key))["value"].alias(name)
        for name in metric_names
    )
    return candidates.groupBy("hostid", "slot").agg(*values, *extra_aggs)


def nearest_samples(candidates: DataFrame) -> DataFrame:
    """Keep the nearest sample per host, slot and metric. Later data can never make a dropped sample the nearest."""
    return last_per_key(candidates, ["hostid", "slot", "metric"], [_sample_sort_key()])


def _sample_sort_key() -> Column:
    negative_distance = -F.abs(F.col("clock") - F.unix_seconds("slot"))
    return F.struct(negative_distance.alias("nearness"), "clock", "itemid", "value")


def count_slotted_samples(name: str, valid: bool) -> Column:
    """Build an aggregate over slotted samples that counts a metric's valid or invalid ones, each in one slot only."""
    in_own_minute = F.col("clock") >= F.unix_seconds("slot")
    return F.count_if(
        in_own_minute & (F.col("metric") == name) & (F.isnotnull("value") == valid)
    )


def attach_host_addresses(
    aligned: DataFrame, addresses: Lookup, metric_names: Sequence[str] = METRIC_NAMES
) -> DataFrame:
    """Join each host's aligned rows to all of its addresses and select the metric index columns."""
    rows = addresses.attach(aligned, how="inner")
    return rows.select(
        "ip", F.unix_millis("slot").alias("timestamp_ms"), "hostname", *metric_names
    )


def align_metrics(
    samples: DataFrame, addresses: Lookup, metric_names: Sequence[str] = METRIC_NAMES
) -> DataFrame:
    """Build a metric index row for every address and minute with at least one value.

    ``addresses`` holds ``(ip, hostid, hostname)`` keyed by ``hostid``.
    """
    aligned = asof_nearest(explode_candidate_slots(samples), metric_names).dropna(
        how="all", subset=list(metric_names)
    )
    return attach_host_addresses(aligned, addresses, metric_names)


def drop_incomplete_rows(
    rows: DataFrame, metric_names: Sequence[str] = METRIC_NAMES
) -> DataFrame:
    """Drop aligned rows in which any of the given metrics is null."""
    return rows.dropna(how="any", subset=list(metric_names))


def _minute(time_ms_col: str) -> Column:
    return F.floor(F.col(time_ms_col) / (SLOT_SECONDS * 1000))


def anti_join_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows with no stored row for the same address and minute, ignoring seconds."""
    existing_keys = stored.select(
        "ip", _minute("timestamp_ms").alias("_minute")
    ).distinct()
    candidates = rows.withColumn("_minute", _minute("timestamp_ms"))
    return candidates.join(existing_keys, ["ip", "_minute"], "left_anti").select(
        *rows.columns
    )


def minute_grid(addresses: DataFrame, time_range: TimeRange) -> DataFrame:
    """Expand each row of ``addresses`` with the ``timestamp_ms`` of every slot in ``time_range``.

    The grid is exploded by day first, so no row holds more than a day's slots and a long range uses all tasks.
    """
    step = timedelta(seconds=SLOT_SECONDS)
    offset = timedelta(seconds=SLOT_OFFSET)
    start, end = (
        -((EPOCH + offset - bound) // step)
        for bound in (time_range.start, time_range.end)
    )
    slots_per_day = timedelta(days=1) // step
    day = F.col("_day")
    days = F.explode(
        F.sequence(F.lit(start).cast("long"), F.lit(end), F.lit(slots_per_day))
    )
    address_days = addresses.withColumn("_day", days).filter(day < end)
    address_days = address_days.repartition(
        get_shuffle_partitions(addresses.sparkSession)
    )
    slots = address_days.withColumn(
        "_slot",
        F.explode(F.sequence(day, F.least(day + slots_per_day, F.lit(end)) - 1)),
    )
    seconds = F.col("_slot") * SLOT_SECONDS + SLOT_OFFSET
    return slots.select(*addresses.columns, (seconds * 1000).alias("timestamp_ms"))


def trends(
    rows: DataFrame,
    bucket_minutes: Sequence[int] = (5, 60),
    metric_names: Sequence[str] = METRIC_NAMES,
) -> DataFrame:
    """Compute the min, mean and max of aligned rows per address, metric and time bucket, for each bucket width."""
    values = rows.unpivot(
        ["ip", "hostname", "timestamp_ms"], list(metric_names), "metric", "value"
    ).dropna(subset="value")
    width_ms = F.col("bucket_minutes").cast("long") * 60_000
    start = F.timestamp_millis(
        F.col("timestamp_ms") - F.pmod("timestamp_ms", width_ms)
    ).alias("bucket_start")
    return (
        values.withColumn(
            "bucket_minutes", F.explode(F.lit(sorted(set(bucket_minutes))))
        )
        .groupBy("ip", "metric", "bucket_minutes", start, "hostname")
        .agg(
            F.count("*").alias("slots"),
            F.min("value").alias("min_value"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )


def coverage_gaps(samples: DataFrame) -> DataFrame:
    """Find runs of slots that no valid sample covers, between each series' first and last valid sample.

    Samples are first reduced to distinct slots, so the window sorts at most one row per series and minute.
    """
    valid = samples.filter(F.col("value").isNotNull()).select(
        "hostid", "metric", "clock"
    )
    covered = (
        explode_candidate_slots(valid)
        .select("hostid", "metric", F.unix_seconds("slot").alias("slot"))
        .distinct()
    )
    prev_slot = F.lag("slot").over(
        Window.partitionBy("hostid", "metric").orderBy("slot")
    )
    gap_start = F.col("previous") + SLOT_SECONDS
    gap_end = F.col("slot") - SLOT_SECONDS
    return (
        covered.withColumn("previous", prev_slot)
        .filter(gap_start <= gap_end)
        .select(
            "hostid",
            "metric",
            F.timestamp_seconds(gap_start).alias("first_slot"),
            F.timestamp_seconds(gap_end).alias("last_slot"),
            ((gap_end - gap_start) / SLOT_SECONDS + 1).cast("long").alias("slots"),
        )
    )


def metrics_at_alerts(
    alerts: DataFrame, samples: DataFrame, addresses: Lookup
) -> DataFrame:
    """Return the aligned metrics of each alert's client and server for the minute in which the alert fired.

    A Bloom filter drops samples for unneeded slots before the shuffle, regardless of the number of alerts.
    """
    slot = shift_timestamp(
        bucket_start("ts", timedelta(seconds=SLOT_SECONDS)),
        timedelta(seconds=SLOT_OFFSET),
    )
    endpoints = (
        alerts.withColumns(
            {"slot": slot, "client": F.col("client_ip"), "server": F.col("server_ip")}
        )
        .unpivot(["alert_id", "alert_name", "slot"], ["client", "server"], "side", "ip")
        .filter(is_filled("ip"))
    )
    alert_slots = write_through(
        endpoints.select("ip", "slot").distinct().join(addresses.entries, "ip")
    )
    candidates = KeyBloomFilter(alert_slots, ["hostid", "slot"]).sift(
        explode_candidate_slots(samples)
    )
    aligned = asof_nearest(candidates).dropna(how="all", subset=list(METRIC_NAMES))
    # A host has one aligned row per slot, so this join has no hot key and needs no salting.
    metrics_lookup = HotKeyLookup(
        aligned.join(alert_slots, ["hostid", "slot"]), ["ip", "slot"]
    )
    matched = metrics_lookup.attach(endpoints, how="inner")
    return matched.select(
        "alert_id", "side", "alert_name", "ip", "hostname", *METRIC_NAMES
    ).distinct()


def group_percentiles(
    samples: DataFrame,
    hosts: DataFrame,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate quantiles of each metric per host group, using mergeable sketches of bounded size."""
    group_names = F.array_distinct(F.array_compact("hostgroups.name"))
    groups = Lookup(
        hosts.select("hostid", F.explode(group_names).alias("host_group")), ["hostid"]
    )
    valid = samples.filter(F.col("value").isNotNull()).select(
        "hostid", "metric", "value"
    )
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        groups.attach(valid, how="inner")
        .groupBy("host_group", "metric")
        .agg(
            F.count("*").alias("samples"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def shift_timestamps(rows: DataFrame, now: datetime) -> DataFrame:
    """Shift every ``timestamp_ms`` by the same offset so that the latest equals ``now``. Scans ``rows`` twice."""
    latest_ms = rows.agg(fill_null(F.max("timestamp_ms"), 0)).first()[0]
    return rows.withColumn(
        "timestamp_ms", F.col("timestamp_ms") - latest_ms + to_epoch_ms(now)
    )
