"""Commands for intrusion events."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from netlens.commands.options import (
    INDEX_OPTION,
    LATENESS_OPTION,
    NOW_OPTION,
    OUT_OPTION,
    RESULT_OPTION,
    STREAM_OPTIONS,
    command,
    multi_value_option,
    minutes,
    option,
    write_or_show_result,
    required_option,
    build_stream_settings,
    flag_option,
)
from netlens.functions.times import TimeRange
from netlens.jobs import event_ingest
from netlens.jobs.event_reports import export_events, refresh_dashboard
from netlens.jobs.log_follow import (
    INTERVAL,
    FollowSettings,
    LogFollower,
    get_sensor_status,
)
from netlens.operators import dashboards
from netlens.operators.events import KEYED_TYPES, EventRules
from netlens.sources.event_log import LAYOUTS, RAW, stream_event_log
from netlens.sources.index import Index
from netlens.sources.log_folder import COPY_TIME
from netlens.streaming.events import stream_event_counts, stream_event_ingest

_RULE_OPTIONS = (
    multi_value_option("--event-types", "event types to keep", default=KEYED_TYPES),
    multi_value_option("--alert-allow", "keep only these signature ids", type=int),
    multi_value_option("--alert-deny", "drop these signature ids", type=int),
    multi_value_option("--anomaly-allow", "keep only these anomaly events"),
    multi_value_option("--anomaly-deny", "drop these anomaly events"),
)
_EVENT_LOG_OPTIONS = (
    required_option("--log", "log file, or folder of log files"),
    option("--layout", "how the log files are laid out", choices=LAYOUTS, default=RAW),
    *_RULE_OPTIONS,
)
_EVENT_LOOKBACK_OPTION = option(
    "--lookback", "minutes of events to read", type=minutes, default=dashboards.LOOKBACK
)


def _build_event_rules(args: Namespace) -> EventRules:
    return EventRules(
        args.event_types,
        args.alert_allow,
        args.alert_deny,
        args.anomaly_allow,
        args.anomaly_deny,
    )


@command(
    "ingest-events",
    *_EVENT_LOG_OPTIONS,
    INDEX_OPTION,
    option("--quarantine", "table for the rejected lines"),
)
def _ingest_events(spark: SparkSession, args: Namespace) -> None:
    """Incrementally ingest new events into the event index."""
    settings = event_ingest.IngestSettings(
        args.log, args.index, _build_event_rules(args), args.layout, args.quarantine
    )
    event_ingest.ingest_log(spark, settings)


@command(
    "follow-log",
    required_option("--log", "folder with one folder per sensor, or one live file"),
    INDEX_OPTION,
    required_option("--state", "folder for the read positions"),
    *_RULE_OPTIONS,
    option("--quarantine", "index for the rejected lines, if not with the state"),
    option("--files", "pattern for the names of the live and rotated files"),
    option("--every", "minutes between runs", type=minutes, default=INTERVAL),
    option(
        "--copy-time",
        "minutes from a rotation's copy to its truncation, at most",
        type=minutes,
        default=COPY_TIME,
    ),
    flag_option("--once", "stop after one run"),
)
def _follow_log(spark: SparkSession, args: Namespace) -> None:
    """Tail logs across rotations, ingesting each complete line once."""
    paths = (args.log, args.index, args.state)
    rules = _build_event_rules(args)
    settings = FollowSettings(
        *paths, rules, args.quarantine, args.files, copy_time=args.copy_time
    )
    follower = LogFollower(spark, settings)
    if args.once:
        follower.run()
    else:
        follower.follow(args.every)


@command(
    "log-status",
    required_option("--state", "folder of a follower's read positions"),
    RESULT_OPTION,
)
def _show_log_status(spark: SparkSession, args: Namespace) -> None:
    """Show each followed sensor's last write time, incomplete lines and corrupt archives."""
    write_or_show_result(get_sensor_status(spark, args.state), args)


@command("stream-events", *_EVENT_LOG_OPTIONS, INDEX_OPTION, *STREAM_OPTIONS)
def _stream_events(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Ingest rotated log files into the event index as they arrive."""
    lines = stream_event_log(spark, args.log, args.layout)
    index = Index.open(spark, args.index)
    return stream_event_ingest(
        lines, index, build_stream_settings(args), _build_event_rules(args)
    )


@command(
    "stream-event-counts",
    *_EVENT_LOG_OPTIONS,
    OUT_OPTION,
    *STREAM_OPTIONS,
    LATENESS_OPTION,
)
def _stream_event_counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Continuously update event counts per five-minute window."""
    lines = stream_event_log(spark, args.log, args.layout)
    return stream_event_counts(
        lines, args.out, build_stream_settings(args), _build_event_rules(args)
    )


@command(
    "refresh-dashboard",
    INDEX_OPTION,
    OUT_OPTION,
    NOW_OPTION,
    _EVENT_LOOKBACK_OPTION,
    option(
        "--bucket",
        "minutes per bar of the time chart",
        type=minutes,
        default=dashboards.BUCKET,
    ),
)
def _refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Recompute the intrusion dashboard's charts from the event index."""
    aligned_range = TimeRange.before(args.now, args.lookback).widened(args.bucket)
    refresh_dashboard(
        Index.open(spark, args.index), args.out, aligned_range, args.bucket
    )


@command("export-events", INDEX_OPTION, OUT_OPTION, NOW_OPTION, _EVENT_LOOKBACK_OPTION)
def _export_events(spark: SparkSession, args: Namespace) -> None:
    """Export recent events as JSON documents of positional rows."""
    export_events(
        Index.open(spark, args.index),
        args.out,
        TimeRange.before(args.now, args.lookback),
    )
