"""Commands for host metrics."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from netlens.commands.options import (
    ARRIVALS_OPTION,
    DATA_OPTION,
    FILES_PER_BATCH_OPTION,
    INDEX_OPTION,
    IPS_OPTION,
    LATENESS_OPTION,
    MAX_LEAD_OPTION,
    NOW_OPTION,
    OUT_OPTION,
    STREAM_OPTIONS,
    command,
    minutes,
    moment,
    option,
    read_tables,
    required_option,
    build_stream_settings,
    flag_option,
)
from netlens.jobs import metric_load, metric_sync
from netlens.sources.tables import read_table
from netlens.streaming.metrics import stream_metric_sync
from netlens.streaming.running import stream_table
from netlens.streaming.settled_metrics import stream_settled_minutes

_PARTIAL_ROWS_OPTION = flag_option(
    "--keep-partial-rows", "also store minutes that lack some metrics"
)


def _load_monitored_hosts(
    spark: SparkSession, args: Namespace
) -> metric_sync.MonitoredHosts:
    return metric_sync.MonitoredHosts(
        *read_tables(spark, args, "mon_hosts", "mon_items"), args.ips
    )


@command(
    "sync-metrics",
    DATA_OPTION,
    INDEX_OPTION,
    NOW_OPTION,
    IPS_OPTION,
    option(
        "--period", "minutes to look back", type=minutes, default=metric_sync.PERIOD
    ),
    _PARTIAL_ROWS_OPTION,
)
def _sync_metrics(spark: SparkSession, args: Namespace) -> None:
    """Append the latest finalized one-minute buckets to the metric index."""
    history = read_table(spark, args.data, "mon_history")
    hosts = _load_monitored_hosts(spark, args)
    metric_sync.sync_metrics(
        hosts, history, args.index, args.now, args.period, args.keep_partial_rows
    )


@command("backfill-metrics", DATA_OPTION, INDEX_OPTION, IPS_OPTION)
def _backfill_metrics(spark: SparkSession, args: Namespace) -> None:
    """Backfill gaps in the metric index from the full history."""
    metric_sync.backfill_metrics(
        _load_monitored_hosts(spark, args),
        read_table(spark, args.data, "mon_history"),
        args.index,
    )


@command(
    "stream-metrics",
    DATA_OPTION,
    ARRIVALS_OPTION,
    OUT_OPTION,
    IPS_OPTION,
    *STREAM_OPTIONS,
    LATENESS_OPTION,
    FILES_PER_BATCH_OPTION,
)
def _stream_metrics(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Continuously update minute-aligned metrics from incoming samples."""
    history = stream_table(spark, args.arrivals, "mon_history", args.files_per_batch)
    return stream_metric_sync(
        history,
        _load_monitored_hosts(spark, args),
        args.out,
        build_stream_settings(args),
    )


@command(
    "stream-settled-metrics",
    DATA_OPTION,
    ARRIVALS_OPTION,
    INDEX_OPTION,
    IPS_OPTION,
    *STREAM_OPTIONS,
    _PARTIAL_ROWS_OPTION,
    MAX_LEAD_OPTION,
    required_option("--late", "index for the samples that come too late"),
    option(
        "--settling-time",
        "minutes to wait for a slot's samples",
        type=minutes,
        default=metric_sync.SETTLING_TIME,
    ),
    option(
        "--catch-up",
        "further minutes in which late samples may complete a minute",
        type=minutes,
        default="0",
    ),
)
def _stream_settled_metrics(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Append each one-minute bucket to the metric index once, after it is finalized."""
    history = stream_table(spark, args.arrivals, "mon_history")
    hosts = _load_monitored_hosts(spark, args)
    options = args.settling_time, args.keep_partial_rows, args.catch_up
    return stream_settled_minutes(
        history, hosts, args.index, args.late, build_stream_settings(args), *options
    )


@command(
    "load-metrics",
    required_option("--folder", "folder of JSON files with positional rows"),
    INDEX_OPTION,
    option(
        "--now",
        "move the rows so that the newest lands on this ISO time, or on 'now'",
        type=moment,
    ),
    flag_option("--bundled", "each file packs many bodies as JSON records"),
)
def _load_metrics(spark: SparkSession, args: Namespace) -> None:
    """Load another collector's files into the metric index."""
    metric_load.load_metric_files(
        spark, args.folder, args.index, args.now, args.bundled
    )
