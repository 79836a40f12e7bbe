"""Queries over intrusion detection system (IDS) sensor logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netlens.functions.times import TimeRange
from netlens.jobs.event_ingest import IngestSettings, ingest_log, get_quarantine_table
from netlens.operators import correlation, dashboards, events
from netlens.plans import AS_OF
from netlens.schemas import INT, extend_schema, parse_fields
from netlens.sources.batch_export import export_batches, to_event_batches
from netlens.sources.event_log import SHIPPED, ship_event_log, stream_event_log
from netlens.sources.index import Index
from netlens.sources.stored_lookups import parse_sensor_lists
from netlens.sources.tables import read_table, spread
from netlens.streaming.events import (
    open_event_count_table,
    stream_event_counts,
    stream_event_ingest,
)
from netlens.streaming.replay import split_into_batches, replay_table
from netlens.streaming.running import StreamSettings
from netlens.workspace import checkpoint, new_folder

SESSION_TYPES = (*events.KEYED_TYPES, "dns", "tls", "flow")
SESSION_FIELDS = """
    line_no bigint, sensor string, timestamp_ms bigint, event_type string, src_ip string, src_port int, dest_ip ip4,
    dest_port int, client_ip string, server_ip string, event_signature string, payload_printable string
"""


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "ids_log"))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.ingest_events(_read_log_lines(spark, data_dir))


def _last_day(spark: SparkSession, data_dir: str, now: datetime) -> DataFrame:
    return _read_events(spark, data_dir).filter(
        TimeRange.before(now, dashboards.LOOKBACK).contains_ms("timestamp_ms")
    )


def _create_index(
    spark: SparkSession, folder: str, schema: StructType = events.EVENT_INDEX_SCHEMA
) -> Index:
    return Index.create(spark, f"{folder}/index", schema, "timestamp_ms")


def _ingest_into_new_index(
    spark: SparkSession, data_dir: str, schema: StructType, rules: events.EventRules
) -> DataFrame:
    folder = new_folder(spark, "event-ingest")
    index = _create_index(spark, folder, schema)
    ship_event_log(_read_log_lines(spark, data_dir), f"{folder}/log")
    ingest_log(spark, IngestSettings(f"{folder}/log", index.path, rules, SHIPPED))
    return index.read()


def ids_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived log from files into a new event index, and return the index."""
    return _ingest_into_new_index(
        spark, data_dir, events.EVENT_INDEX_SCHEMA, events.EventRules()
    )


def ids_custom_index_ingest(
    spark: SparkSession,
    data_dir: str,
    fields: str = SESSION_FIELDS,
    event_types: Sequence[str] = SESSION_TYPES,
) -> DataFrame:
    """Ingest the log into a new index with a custom schema, and return the index.

    The default also keeps DNS, TLS and flow events and their payloads, and validates only the destination address.
    """
    return _ingest_into_new_index(
        spark, data_dir, parse_fields(fields), events.EventRules(event_types)
    )


def ids_ingest_resume(
    spark: SparkSession, data_dir: str, stops: Sequence[str] = ("ids-20250309-12",)
) -> DataFrame:
    """Ingest the log incrementally, ending a run before each file name in ``stops``, and tag events with their run.

    Late events that arrive behind their sensor's high-water mark are dropped.
    """
    folder = new_folder(spark, "event-ingest")
    index = _create_index(
        spark, folder, extend_schema(events.EVENT_INDEX_SCHEMA, run_no=INT)
    )
    lines = _read_log_lines(spark, data_dir)
    log_file = F.col("log_file")
    for run_no, (start_file, stop_file) in enumerate(
        pairwise(["", *sorted(stops), None]), start=1
    ):
        pending_lines = lines.filter(log_file >= start_file)
        ship_event_log(
            (
                pending_lines
                if stop_file is None
                else pending_lines.filter(log_file < stop_file)
            ),
            f"{folder}/log",
        )
        ingest_log(
            spark,
            IngestSettings(f"{folder}/log", index.path, layout=SHIPPED, run_no=run_no),
        )
    return index.read().select(
        "line_no", "sensor", "run_no", "timestamp_ms", "event_type", "event_signature"
    )


def ids_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each line rejected during ingestion, with the reason, and return the quarantine table."""
    folder = new_folder(spark, "event-ingest")
    index = _create_index(spark, folder)
    quarantine = get_quarantine_table(spark, f"{folder}/quarantine")
    ship_event_log(_read_log_lines(spark, data_dir), f"{folder}/log")
    ingest_log(
        spark,
        IngestSettings(
            f"{folder}/log", index.path, layout=SHIPPED, quarantine_path=quarantine.path
        ),
    )
    return quarantine.read().select("line_no", "sensor", "reason", "line")


def ids_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line counts and high-water marks per sensor and log file, treating each file as one ingest run."""
    parsed_lines = events.parse_and_validate_lines(_read_log_lines(spark, data_dir))
    return events.counters_per_file(
        checkpoint(parsed_lines.select("sensor", "log_file", "event_time", "reason"))
    )


def ids_allow_deny(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events by their sensor's allow and deny lists."""
    sensor_lists = parse_sensor_lists(read_table(spark, data_dir, "lookup_rows"))
    events_df = _read_events(spark, data_dir).select(
        "line_no", "sensor", "event_type", "alert_signature_id", "event_signature"
    )
    return events.filter_allow_deny(events_df, sensor_lists).select(
        "line_no", "sensor", "event_type", "rule_key"
    )


def ids_export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each sensor's events in time order as JSON documents of 500 positional rows."""
    return export_batches(
        to_event_batches(_read_events(spark, data_dir)),
        new_folder(spark, "event-export"),
    )


def ids_stream_ingest(
    spark: SparkSession, data_dir: str, rotations: int = 3
) -> DataFrame:
    """Stream the archived log into a new event index, restarting the stream for each log rotation."""
    folder = new_folder(spark, "event-stream")
    index = _create_index(spark, folder)
    settings = StreamSettings(f"{folder}/checkpoint", until_done=True)
    for batch in split_into_batches(
        read_table(spark, data_dir, "ids_log"), "line_no", rotations
    ):
        ship_event_log(spread(batch), f"{folder}/log")
        stream_event_ingest(
            stream_event_log(spark, f"{folder}/log", SHIPPED), index, settings
        ).awaitTermination()
    return index.read()


def ids_stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and blocked events per sensor, type and five-minute window, using a streaming query."""
    path = new_folder(spark, "event-counts")
    replay_table(
        spark, data_dir, "ids_log", "line_no", partial(stream_event_counts, path=path)
    )
    return open_event_count_table(spark, path).read()


def ids_events_over_time(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Count events per 30-minute window and type over the last day, newest first."""
    return dashboards.events_over_time(_last_day(spark, data_dir, now))


def ids_top_signatures(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the 50 most frequent signatures in the last day."""
    return dashboards.top_signatures(_last_day(spark, data_dir, now))


def ids_top_source_ips(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the 50 most frequent source IPs in the last day."""
    return dashboards.top_source_ips(_last_day(spark, data_dir, now))


def ids_top_destination_ips(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the 100 most frequent destination IPs in the last day."""
    return dashboards.top_destination_ips(_last_day(spark, data_dir, now))


def ids_keep_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events in the ten most frequent categories, plus uncategorised events."""
    checkpointed_events = checkpoint(
        _read_events(spark, data_dir).select("line_no", "event_type", "event_category")
    )
    return dashboards.keep_top_categories(checkpointed_events, "event_category")


def ids_subnet_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named subnets targeted by events, with their signature and client counts."""
    return dashboards.subnet_exposure(
        _read_events(spark, data_dir), read_table(spark, data_dir, "subnet_lookup")
    )


def ids_event_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each event with flows between its IPs and alerts on either IP within an hour, reporting the nearest."""
    events_df = _read_events(spark, data_dir).select(
        "line_no", "timestamp_ms", "client_ip", "server_ip"
    )
    return correlation.correlate_events(
        events_df, *(read_table(spark, data_dir, name) for name in ("flows", "alerts"))
    )
