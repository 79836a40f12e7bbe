"""Commands for incidents, notifications and triage."""

from __future__ import annotations

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from netlens.commands.options import (
    ARRIVALS_OPTION,
    DATA_OPTION,
    NOW_OPTION,
    OUT_OPTION,
    RESULT_OPTION,
    STREAM_OPTIONS,
    command,
    minutes,
    moment,
    option,
    write_or_show_result,
    required_option,
    build_stream_settings,
)
from netlens.functions.times import TimeRange
from netlens.jobs import alert_outbox, alert_triage
from netlens.jobs.incident_sync import sync_incidents
from netlens.operators.incident_spans import CHANGE_SCHEMA
from netlens.operators.incidents import DEFAULT_PROJECT
from netlens.operators.messages import ConsoleLinkBuilder
from netlens.operators.related import list_related_alerts
from netlens.sources.stored_lookups import parse_alert_routes
from netlens.sources.tables import read_table
from netlens.streaming.incidents import stream_incidents
from netlens.streaming.running import stream_table
from netlens.streaming.tracked_incidents import stream_tracked_incidents

_PROJECT_OPTION = option(
    "--project", "key of the tracker's project", default=DEFAULT_PROJECT
)
_BASE_URL_OPTION = option(
    "--base-url",
    "start of the links into the alert console",
    default=ConsoleLinkBuilder.base_url,
)
_STORE_OPTION = required_option(
    "--store", "folder for the opened incidents and the outbox"
)
_LOOKBACK_OPTIONS = (
    NOW_OPTION,
    option("--lookback", "minutes of alerts to read, instead of all", type=minutes),
)


def _read_recent_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    time_range = (
        None if args.lookback is None else TimeRange.before(args.now, args.lookback)
    )
    return read_table(spark, args.data, "alerts", time_range)


@command(
    "sync-incidents", DATA_OPTION, _STORE_OPTION, _PROJECT_OPTION, *_LOOKBACK_OPTIONS
)
def _sync_incidents(spark: SparkSession, args: Namespace) -> None:
    """Open an incident, or comment on the open ones, for each unprocessed alert."""
    sync_incidents(
        _read_recent_alerts(spark, args),
        read_table(spark, args.data, "incidents"),
        args.store,
        args.project,
    )


@command(
    "stream-incidents",
    DATA_OPTION,
    ARRIVALS_OPTION,
    _STORE_OPTION,
    _PROJECT_OPTION,
    *STREAM_OPTIONS,
)
def _stream_incidents(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Open and comment on incidents as alerts arrive."""
    alerts = stream_table(spark, args.arrivals, "alerts")
    read_incidents = partial(read_table, data_dir=args.data, name="incidents")
    return stream_incidents(
        alerts, read_incidents, args.store, build_stream_settings(args), args.project
    )


@command(
    "stream-tracked-incidents",
    ARRIVALS_OPTION,
    required_option(
        "--changes",
        f"folder in which the tracker's changes appear, with {', '.join(CHANGE_SCHEMA.names)}",
    ),
    _STORE_OPTION,
    _PROJECT_OPTION,
    *STREAM_OPTIONS,
)
def _stream_tracked_incidents(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Open and comment on incidents as alerts and the tracker's open and close events arrive."""
    alerts = stream_table(spark, args.arrivals, "alerts")
    changes = stream_table(spark, args.changes, CHANGE_SCHEMA)
    return stream_tracked_incidents(
        alerts, changes, args.store, build_stream_settings(args), args.project
    )


@command(
    "list-related-alerts",
    DATA_OPTION,
    RESULT_OPTION,
    required_option(
        "--seeds",
        "Parquet table with a key, alert_name, client_ip, server_ip, since and until",
    ),
    option("--key", "the column that identifies a seed", default="issue_key"),
)
def _list_related_alerts(spark: SparkSession, args: Namespace) -> None:
    """List the alerts that match each seed's rule, endpoints and time range."""
    alerts = read_table(spark, args.data, "alerts")
    write_or_show_result(
        list_related_alerts(spark.read.parquet(args.seeds), alerts, args.key), args
    )


@command(
    "queue-alerts",
    DATA_OPTION,
    OUT_OPTION,
    _BASE_URL_OPTION,
    _PROJECT_OPTION,
    *_LOOKBACK_OPTIONS,
)
def _queue_alerts(spark: SparkSession, args: Namespace) -> None:
    """Queue alerts for the destinations of their routes."""
    routes = parse_alert_routes(read_table(spark, args.data, "lookup_rows"))
    alert_outbox.queue_alerts(
        _read_recent_alerts(spark, args),
        routes,
        args.out,
        ConsoleLinkBuilder(args.base_url),
        args.project,
    )


@command(
    "queue-cards",
    DATA_OPTION,
    OUT_OPTION,
    _BASE_URL_OPTION,
    required_option("--set-aside", "table for the broken messages"),
)
def _queue_cards(spark: SparkSession, args: Namespace) -> None:
    """Queue a card for each saved webhook payload."""
    payloads = read_table(spark, args.data, "saved_payloads")
    alert_outbox.queue_cards(
        payloads, args.out, args.set_aside, ConsoleLinkBuilder(args.base_url)
    )


@command(
    "triage-alerts",
    DATA_OPTION,
    OUT_OPTION,
    required_option("--model", "new folder for the model"),
    required_option(
        "--since",
        "score the alerts from this ISO time on, and learn from the earlier ones",
        type=moment,
    ),
)
def _triage_alerts(spark: SparkSession, args: Namespace) -> None:
    """Score recent alerts by false-positive probability."""
    report = alert_triage.triage_alerts(
        read_table(spark, args.data, "alerts"), args.model, args.since
    )
    report.scores.write.parquet(args.out)
