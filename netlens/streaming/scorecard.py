"""Poll all check items using the aggregates stored by the flow streams, without scanning raw flows."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from netlens.functions.times import EPOCH, TimeRange
from netlens.jobs.host_poll import get_hosts_to_check, store_items
from netlens.jobs.service_history import ServiceHistory
from netlens.operators.checks import POLL_INTERVAL
from netlens.operators.scorecard import CheckOptions, Poll
from netlens.operators.sliding_peers import (
    SlidingPeerCounter,
    SlidingProfilePeerCounter,
)
from netlens.sources import stored_lookups
from netlens.sources.tables import read_table
from netlens.streaming.peer_polls import open_peer_poll_table


@dataclass(frozen=True)
class StreamedChecks:
    """Stream output paths for port summaries, connection counts and profile counts, and the counts' poll interval."""

    services_path: str
    connections_path: str
    profiles_path: str
    every: timedelta = POLL_INTERVAL


def poll_from_streams(
    spark: SparkSession,
    data_dir: str,
    stream_outputs: StreamedChecks,
    items_path: str,
    now: datetime,
    ips: Collection[str] | None = None,
    options: CheckOptions = CheckOptions(),
) -> DataFrame:
    """Store and return the same items as ``poll_hosts`` for the streams' latest poll time at or before ``now``.

    Cost scales with the number of hosts, ports and recent alerts, not with traffic volume. Peer counts use the
    lookbacks of their streams, and flow-based items cover only the flows ingested so far. Stored items are never
    updated, so wait until the streams have passed the poll time before polling.
    """
    poll_time = now - (now - EPOCH) % stream_outputs.every
    poll = Poll(get_hosts_to_check(spark, data_dir, ips), poll_time, options=options)
    poll_range = TimeRange(poll_time, poll_time + timedelta.resolution)
    counts = (
        open_peer_poll_table(spark, path)
        .read(poll_range)
        .select("host_ip", *counter_cls.counts)
        for path, counter_cls in (
            (stream_outputs.profiles_path, SlidingProfilePeerCounter),
            (stream_outputs.connections_path, SlidingPeerCounter),
        )
    )
    items = poll.items_with(
        counts,
        read_table(
            spark, data_dir, "alerts", TimeRange.before(poll_time, poll.reach.alerts)
        ),
        ServiceHistory.open(spark, stream_outputs.services_path).flows(
            TimeRange.before(poll_time, poll.reach.services)
        ),
        stored_lookups.applications(read_table(spark, data_dir, "lookup_rows")),
    )
    return store_items(spark, items, items_path, poll_time)
