"""Idempotently sync host metrics into a minute-aligned index."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.functions.times import TimeRange
from netlens.operators import metrics
from netlens.operators.inventory import resolve_hosts
from netlens.operators.lookup import Lookup
from netlens.operators.metrics import METRICS, Metric, SampleCleaner
from netlens.sources.index import Index
from netlens.workspace import observe_metrics, estimate_task_count, write_through

log = logging.getLogger(__name__)

# The lookback window of a run, and the delay that gives each minute's samples time to arrive.
PERIOD = timedelta(minutes=30)
SETTLING_TIME = timedelta(seconds=75)

_MINUTE = timedelta(minutes=1)


class MonitoredHosts:
    """Monitored addresses and their metric items, resolved once and reused across runs.

    Addresses are discovered from the hosts' main interfaces unless ``ips`` lists them; unknown ones are skipped.
    """

    def __init__(
        self,
        hosts: DataFrame,
        items: DataFrame,
        ips: Collection[str] | None = None,
        gauges: Sequence[Metric] = METRICS,
    ) -> None:
        self.addresses = Lookup(resolve_hosts(hosts, ips), ["hostid"])
        self.cleaner = SampleCleaner(self.addresses.matching(items), gauges)

    def minute_rows(self, history: DataFrame) -> DataFrame:
        """Return the minute-aligned rows for ``history``, including rows with missing metrics."""
        return metrics.align_metrics(
            self.cleaner.clean(history), self.addresses, self.cleaner.names
        )

    def unbroken_minutes(self, history: DataFrame, time_range: TimeRange) -> DataFrame:
        """Return one row per address and minute in ``time_range``, filling gaps with nulls."""
        start_sec = math.floor(time_range.start.timestamp())
        end_sec = math.ceil(time_range.end.timestamp())
        samples = history.filter(
            F.col("clock").between(
                start_sec - metrics.TOLERANCE, end_sec + metrics.TOLERANCE
            )
        )
        grid = metrics.minute_grid(
            self.addresses.entries.select("ip", "hostname"), time_range
        )
        return grid.join(
            self.minute_rows(samples).drop("hostname"), ["ip", "timestamp_ms"], "left"
        )


@dataclass(frozen=True)
class SyncReport:
    """Valid and invalid sample counts per metric, and the number of rows appended."""

    valid: dict[str, int]
    invalid: dict[str, int]
    appended: int


def sync_metrics(
    monitored: MonitoredHosts,
    history: DataFrame,
    index_path: str,
    now: datetime,
    period: timedelta = PERIOD,
    keep_partial_rows: bool = False,
    run_no: int | None = None,
) -> SyncReport:
    """Append the minutes between ``now - period`` and ``now - SETTLING_TIME`` that are missing from the index.

    Rows are anti-joined against the index, so runs can overlap or be repeated. Unless ``keep_partial_rows`` is set,
    a row is skipped if it lacks a metric that any host reported in the period, so a later run can write it in full.
    ``run_no`` is stored with each row if the index schema has that column.
    """
    index = Index.open(history.sparkSession, index_path)
    start, end = now - period, now - SETTLING_TIME
    minute_range = TimeRange(start, end + timedelta.resolution).widened(_MINUTE)
    samples = history.filter(
        F.col("clock").between(
            math.ceil(start.timestamp()), math.floor(end.timestamp())
        )
    )
    metric_names = monitored.cleaner.names
    aligned, valid_counts, invalid_counts = _align_and_count(
        monitored.cleaner.clean(samples), metric_names, samples.count()
    )

    rows = metrics.attach_host_addresses(
        aligned.dropna(how="all", subset=metric_names),
        monitored.addresses,
        metric_names,
    )
    rows = rows.filter(minute_range.contains_ms("timestamp_ms"))
    if not keep_partial_rows:
        rows = metrics.drop_incomplete_rows(rows, list(valid_counts))
    new_rows = metrics.anti_join_stored(rows, index.read(minute_range)).withColumn(
        "run_no", F.lit(run_no)
    )

    report = SyncReport(
        valid_counts,
        invalid_counts,
        appended=index.append(new_rows) if valid_counts else 0,
    )
    log.info("synced metrics up to %s into %s: %s", end, index_path, report)
    return report


def _align_and_count(
    samples: DataFrame, metric_names: Sequence[str], max_samples: int
) -> tuple[DataFrame, dict[str, int], dict[str, int]]:
    """Align samples to slots and count the valid and invalid samples of each reported metric in a single pass.

    Alignment sorts each partition, and history files decompress to many times their size on disk, so the samples are
    first repartitioned by host and slot to bound the partition size.
    """
    count_columns = {
        (name, is_valid): f"_{name}_{is_valid}"
        for name in metric_names
        for is_valid in (True, False)
    }
    count_exprs = (
        metrics.count_slotted_samples(*key).alias(column)
        for key, column in count_columns.items()
    )
    slotted = metrics.explode_candidate_slots(samples).repartition(
        estimate_task_count(samples.sparkSession, max_samples), "hostid", "slot"
    )
    aligned = metrics.asof_nearest(slotted, metric_names, *count_exprs)
    aligned, observation = observe_metrics(
        aligned,
        **{column: fill_null(F.sum(column), 0) for column in count_columns.values()},
    )
    aligned = write_through(aligned.drop(*count_columns.values()))
    counts = dict(zip(count_columns, map(observation.get.get, count_columns.values())))
    reported_metrics = [
        name for name in metric_names if counts[name, True] or counts[name, False]
    ]
    return aligned, *(
        {name: counts[name, is_valid] for name in reported_metrics}
        for is_valid in (True, False)
    )


def backfill_metrics(
    monitored: MonitoredHosts,
    history: DataFrame,
    index_path: str,
    run_no: int | None = None,
) -> int:
    """Append all minutes of ``history`` missing from the index, including partial rows, and return the row count."""
    index = Index.open(history.sparkSession, index_path)
    min_clock, max_clock, out_of_range_count = history.agg(
        F.min("clock"), F.max("clock"), F.count_if(~metrics.is_in_timestamp_range())
    ).first()
    if out_of_range_count:
        log.warning(
            "%d samples have a clock that no timestamp can hold, and fill no minute",
            out_of_range_count,
        )
    if min_clock is None:
        return 0
    time_range = TimeRange.covering_ms(
        (min_clock - metrics.TOLERANCE) * 1000, (max_clock + metrics.TOLERANCE) * 1000
    )
    new_rows = metrics.anti_join_stored(
        monitored.minute_rows(history), index.read(time_range.widened(_MINUTE))
    )
    appended_count = index.append(new_rows.withColumn("run_no", F.lit(run_no)))
    log.info("backfilled %d rows into %s", appended_count, index_path)
    return appended_count
