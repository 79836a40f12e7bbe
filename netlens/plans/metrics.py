"""Queries over host metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.times import TimeRange
from netlens.jobs.metric_load import load_metric_files, read_metric_batches
from netlens.jobs.metric_sync import (
    PERIOD,
    MonitoredHosts,
    backfill_metrics,
    sync_metrics,
)
from netlens.operators import metrics
from netlens.operators.inventory import resolve_hosts
from netlens.operators.metrics import METRIC_INDEX_SCHEMA, METRIC_NAMES, SampleCleaner
from netlens.plans import AS_OF
from netlens.schemas import INT, LONG, extend_schema
from netlens.sources import payloads
from netlens.sources.index import Index
from netlens.sources.positional import write_row_bundles
from netlens.sources.tables import read_table, spread
from netlens.streaming.metrics import read_streamed_metrics, stream_metric_sync
from netlens.streaming.replay import replay, replay_table
from netlens.streaming.settled_metrics import open_settled_index, stream_settled_minutes
from netlens.workspace import new_folder

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
BATCH_ENDS = (AS_OF - timedelta(minutes=40), AS_OF - timedelta(minutes=20))


def _load_monitored_hosts(spark: SparkSession, data_dir: str) -> MonitoredHosts:
    return MonitoredHosts(
        read_table(spark, data_dir, "mon_hosts"),
        read_table(spark, data_dir, "mon_items"),
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mon_history")


def _read_saved_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "saved_payloads"))


def _create_index(spark: SparkSession) -> Index:
    return Index.create(
        spark,
        new_folder(spark, "metric-index"),
        extend_schema(METRIC_INDEX_SCHEMA, run_no=INT),
        "timestamp_ms",
    )


def monitored_ip_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each monitored IP to its host and the host's inventory name."""
    return resolve_hosts(read_table(spark, data_dir, "mon_hosts"))


def metric_samples_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-check, scale and round the samples of all four metrics, setting invalid values to null."""
    return SampleCleaner(read_table(spark, data_dir, "mon_items")).clean(
        _read_history(spark, data_dir)
    )


def metric_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid samples per item, to find items reporting bad data or no data."""
    return SampleCleaner(read_table(spark, data_dir, "mon_items")).quality_counts(
        _read_history(spark, data_dir)
    )


def metric_minute_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per monitored IP and minute that has at least one metric."""
    return _load_monitored_hosts(spark, data_dir).minute_rows(
        _read_history(spark, data_dir)
    )


def metric_minute_grid(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    lookback: timedelta = timedelta(minutes=75),
) -> DataFrame:
    """Build a dense minute grid per monitored IP over ``lookback`` and the minute starting ``now``; gaps are null."""
    time_range = TimeRange(now - lookback, now + timedelta(minutes=1))
    return _load_monitored_hosts(spark, data_dir).unbroken_minutes(
        _read_history(spark, data_dir), time_range
    )


def metric_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, mean and max of each metric per IP, over five-minute and hourly windows."""
    return metrics.trends(metric_minute_align(spark, data_dir))


def metric_sync(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    runs: int = 3,
    every: timedelta = timedelta(minutes=20),
) -> DataFrame:
    """Populate a new metric index from the last ``runs`` scheduled syncs, and return its rows with run numbers."""
    monitored_hosts = _load_monitored_hosts(spark, data_dir)
    history = _read_history(spark, data_dir)
    index = _create_index(spark)
    for run_no in range(1, runs + 1):
        sync_metrics(
            monitored_hosts,
            history,
            index.path,
            now - every * (runs - run_no),
            run_no=run_no,
        )
    return index.read()


def metric_batch_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union another collector's batches, which differ in column set and order, into one typed table."""
    return read_metric_batches(_read_saved_payloads(spark, data_dir))


def metric_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``metric_batch_union`` into a new index, backfill gaps from the history, and return the backfilled rows."""
    index = _create_index(spark)
    index.append(metric_batch_union(spark, data_dir))
    backfill_metrics(
        _load_monitored_hosts(spark, data_dir),
        _read_history(spark, data_dir),
        index.path,
        run_no=1,
    )
    return index.read().filter(F.col("run_no").isNotNull()).drop("run_no")


def metric_stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync samples using a streaming query, and return the minutes that have all four metrics."""
    path = new_folder(spark, "metric-stream")
    start_query = partial(
        stream_metric_sync,
        monitored=_load_monitored_hosts(spark, data_dir),
        index_path=path,
    )
    replay_table(spark, data_dir, "mon_history", "clock", start_query)
    return read_streamed_metrics(spark, path)


def metric_settled_minutes(
    spark: SparkSession,
    data_dir: str,
    batch_ends: Sequence[datetime] = BATCH_ENDS,
    delayed_one_in: int = 7,
) -> DataFrame:
    """Stream the history into an index, writing each minute once when it is 75 seconds old, and return the index.

    Batches end at ``batch_ends``. Samples with a ``clock`` divisible by ``delayed_one_in`` arrive one batch late, to
    show the impact of slow pollers compared with ``metric_stream_sync``. ``batch_no`` is the batch that finalised a row.
    """
    return _stream_with_delays(
        spark, data_dir, batch_ends, delayed_one_in, catch_up=timedelta(0)
    )


def metric_caught_up_minutes(
    spark: SparkSession,
    data_dir: str,
    batch_ends: Sequence[datetime] = BATCH_ENDS,
    delayed_one_in: int = 7,
    catch_up: timedelta = PERIOD,
) -> DataFrame:
    """Extend ``metric_settled_minutes`` with minutes completed by late samples within ``catch_up`` (default 30 min).

    Each minute is still written once, with the first ``batch_no`` in which it was both old enough and complete.
    """
    return _stream_with_delays(spark, data_dir, batch_ends, delayed_one_in, catch_up)


def _stream_with_delays(
    spark: SparkSession,
    data_dir: str,
    batch_ends: Sequence[datetime],
    delayed_one_in: int,
    catch_up: timedelta,
) -> DataFrame:
    folder = new_folder(spark, "settled-metrics")
    history = _read_history(spark, data_dir)
    clock = F.col("clock")
    delay = (clock % delayed_one_in == 0).cast("int")
    arrival_batch = sum(
        ((clock >= end.timestamp()).cast("int") for end in batch_ends), delay
    )
    paths = {"index_path": f"{folder}/index", "late_path": f"{folder}/late"}
    start_query = partial(
        stream_settled_minutes,
        monitored=_load_monitored_hosts(spark, data_dir),
        catch_up=catch_up,
        **paths,
    )
    replay(
        spark,
        "mon_history",
        (
            history.filter(arrival_batch == batch_no)
            for batch_no in range(len(batch_ends) + 2)
        ),
        start_query,
    )
    return open_settled_index(spark, paths["index_path"]).read()


def metric_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of consecutive minutes with no valid sample, per host and metric."""
    return metrics.coverage_gaps(metric_samples_clean(spark, data_dir))


def alert_metric_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load, latency and loss of each alert's endpoints in the minute it fired."""
    monitored_hosts = _load_monitored_hosts(spark, data_dir)
    samples = monitored_hosts.cleaner.clean(_read_history(spark, data_dir))
    return metrics.metrics_at_alerts(
        read_table(spark, data_dir, "alerts"), samples, monitored_hosts.addresses
    )


def approx_metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p95 and p99 of each metric per host group."""
    hosts = read_table(spark, data_dir, "mon_hosts")
    return metrics.group_percentiles(
        metric_samples_clean(spark, data_dir), hosts, QUANTILES
    )


def metric_bulk_load(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load saved files of positional rows into a new index, shifting timestamps so that the latest equals ``now``."""
    folder = new_folder(spark, "metric-load")
    metric_payloads = _read_saved_payloads(spark, data_dir).filter(
        F.col("kind") == "metric_rows"
    )
    write_row_bundles(metric_payloads, f"{folder}/files")
    schema_with_lineage = extend_schema(
        METRIC_INDEX_SCHEMA, payload_id=LONG, row_pos=INT
    )
    index = Index.create(spark, f"{folder}/index", schema_with_lineage, "timestamp_ms")
    load_metric_files(spark, f"{folder}/files", index.path, now, bundled=True)
    return index.read().select(
        "payload_id", "row_pos", "timestamp_ms", "ip", "hostname", *METRIC_NAMES
    )


def history_export_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse samples from saved history responses, and log the number of failed and malformed responses."""
    saved_payloads = _read_saved_payloads(spark, data_dir)
    payloads.log_outcomes(saved_payloads, [payloads.HISTORY_RESPONSE])
    return payloads.read_history_export(saved_payloads)
