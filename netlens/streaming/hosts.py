"""Streaming host checks. The set of monitored hosts is fixed when the stream starts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netlens.functions.times import TimeRange, to_micros
from netlens.operators import checks, triggers
from netlens.operators.lookup import Lookup
from netlens.operators.subnets import PrivacyClassifier
from netlens.schemas import BOOLEAN, LONG, TEXT, TIME, extend_schema, make_struct
from netlens.sources.subnet_versions import SubnetVersions, resolve_privacy_lookup
from netlens.streaming.running import LiveTable, StreamSettings
from netlens.workspace import cached

_HOST_WINDOW_SCHEMA = make_struct(host_ip=TEXT, window_end=TIME)
_PEER_KEYS = ("host_ip", "outbound", "peer", "window_end")


def open_alert_level_table(spark: SparkSession, path: str) -> LiveTable:
    """Open the output table of ``stream_alert_levels``."""
    return LiveTable(spark, path, ["host_ip", "poll_time"])


def stream_alert_levels(
    alerts: DataFrame,
    hosts: Lookup,
    path: str,
    settings: StreamSettings,
    lookback: timedelta = checks.ALERT_LOOKBACK,
) -> StreamingQuery:
    """Maintain sliding-window alert counts and the trigger level per host and poll."""
    windowed = settings.bounded(
        checks.assign_sliding_windows(alerts, lookback), "window_end"
    )
    levels = triggers.compute_alert_levels(windowed, hosts).withColumnRenamed(
        "window_end", "poll_time"
    )
    return open_alert_level_table(alerts.sparkSession, path).follow(levels, settings)


def open_connection_table(spark: SparkSession, path: str) -> LiveTable:
    """Open the output table of ``stream_connections``."""
    return LiveTable(spark, path, checks.HOST_WINDOW)


def stream_connections(
    flows: DataFrame,
    privacy: PrivacyClassifier | SubnetVersions,
    hosts: Lookup,
    path: str,
    settings: StreamSettings,
    width: timedelta = checks.CONNECTION_LOOKBACK,
) -> StreamingQuery:
    """Maintain exact distinct peer counts per host and tumbling window.

    Spark's streaming deduplication would shuffle every flow of a high-traffic pair to one task. To avoid that skew,
    each task deduplicates its own flows first, and the distinct peers are anti-joined against a table of seen peers.
    If ``privacy`` is a versioned subnet lookup, each window uses the version valid at its end.
    """
    spark = flows.sparkSession
    count_table = open_connection_table(spark, path)
    peer_table = LiveTable(spark, f"{settings.checkpoint_path}/peers", _PEER_KEYS)
    count_table.prepare(
        extend_schema(
            _HOST_WINDOW_SCHEMA, **dict.fromkeys(checks.CONNECTION_COUNTS, LONG)
        ),
        settings,
    )
    peer_table.prepare(
        extend_schema(_HOST_WINDOW_SCHEMA, outbound=BOOLEAN, peer=TEXT), settings
    )

    def count_new_peers(batch: DataFrame, batch_id: int) -> None:
        windowed = checks.assign_tumbling_windows(batch, width)
        endpoints = windowed.select(
            "ts",
            "window_end",
            F.explode(F.array(checks.CLIENT, checks.SERVER)).alias("host_ip"),
        )
        window_range = _get_open_window_range(
            hosts.matching(endpoints), count_table, batch_id, settings.lateness
        )
        if window_range is None:
            return
        peers = checks.distinct_peers(windowed, hosts)
        seen_peers = peer_table.revisions(window_range, before=batch_id)
        with cached(
            peers.filter(window_range.contains("window_end")).join(
                seen_peers, list(_PEER_KEYS), "left_anti"
            )
        ) as new_peers:
            increments = checks.count_peers(
                new_peers, resolve_privacy_lookup(privacy, window_range)
            )
            count_table.store(
                _add_to_totals(
                    increments, count_table.read(window_range, before=batch_id)
                ),
                batch_id,
                settings,
            )
            # Write this last, because writing to a table invalidates every cache derived from it.
            peer_table.store(new_peers, batch_id, settings)

    return settings.start(flows.writeStream.foreachBatch(count_new_peers))


def _get_open_window_range(
    peers: DataFrame, count_table: LiveTable, batch_id: int, lateness: timedelta | None
) -> TimeRange | None:
    """Return the range of the batch's window ends, excluding those ``lateness`` or more behind earlier batches."""
    end_ms = F.unix_millis("window_end")
    min_end_ms, max_end_ms = peers.agg(F.min(end_ms), F.max(end_ms)).first()
    if min_end_ms is not None and lateness is not None:
        max_stored_ms = (
            count_table.revisions(TimeRange.covering_ms(min_end_ms), before=batch_id)
            .agg(F.max(end_ms))
            .first()[0]
        )
        min_end_ms = (
            min_end_ms
            if max_stored_ms is None
            else max(min_end_ms, max_stored_ms - to_micros(lateness) // 1000 + 1)
        )
    return (
        None
        if min_end_ms is None or min_end_ms > max_end_ms
        else TimeRange.covering_ms(min_end_ms, max_end_ms)
    )


def _add_to_totals(increments: DataFrame, previous_totals: DataFrame) -> DataFrame:
    """Return the updated totals for windows that have new peers."""
    combined = increments.withColumn("gained", F.lit(True)).unionByName(
        previous_totals, allowMissingColumns=True
    )
    sums = (F.sum(name).alias(name) for name in checks.CONNECTION_COUNTS)
    return (
        combined.groupBy(*checks.HOST_WINDOW)
        .agg(F.bool_or("gained").alias("gained"), *sums)
        .filter("gained")
    )
