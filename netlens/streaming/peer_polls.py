"""Distinct peer counts per host and poll over a 30-minute sliding window, updated from the flow stream."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netlens.functions.columns import fill_null
from netlens.functions.times import to_micros
from netlens.operators.lookup import Lookup
from netlens.operators.sliding_peers import SlidingPeerCounter
from netlens.operators.subnets import PrivacyClassifier
from netlens.schemas import FLOWS, LONG, TEXT, TIME, make_struct
from netlens.sources.host_roster import HostRoster, get_current_hosts
from netlens.sources.index import Index
from netlens.sources.memory import JobStateStore
from netlens.sources.subnet_versions import SubnetVersions, resolve_privacy_lookup
from netlens.streaming.running import LiveTable, StreamSettings
from netlens.workspace import cached, estimate_task_count

ALLOWED_LATENESS = timedelta(hours=6)


def open_peer_poll_table(spark: SparkSession, path: str) -> LiveTable:
    """Open the table of counts per host and poll written by ``stream_peer_polls``."""
    return LiveTable(spark, f"{path}/polls", ["host_ip", "poll_time"])


def open_late_flow_index(spark: SparkSession, path: str) -> Index:
    """Open or create the index of flows quarantined by ``stream_peer_polls``."""
    return Index.create(spark, f"{path}/late_flows", FLOWS, "ts")


def stream_peer_polls(
    flows: DataFrame,
    privacy: PrivacyClassifier | SubnetVersions,
    hosts: Lookup | HostRoster,
    path: str,
    settings: StreamSettings,
    polls: SlidingPeerCounter = SlidingPeerCounter(),
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Maintain exact counts of each host's private and public peers for all ``polls``, by direction or profile.

    A host has a row for each poll whose window contains a peer, and a row of zeros for the next poll. Rows are written
    in advance for all polls covering the flows so far, so an idle host's counts drop even while the stream is stopped.

    A flow more than ``lateness`` behind the maximum event time of earlier batches is quarantined. Polls before that
    watermark are therefore final, and peers that appear only in their windows are evicted from state. If ``privacy``
    is a versioned subnet lookup, each poll uses the version valid at its time; publish versions one lookback early,
    since rows are written in advance. A flow more than ``settings.max_lead`` in the future is also quarantined and
    does not advance the watermark.

    If ``hosts`` is a roster, a flow counts for the hosts listed at its event time, and roster updates need no restart.
    The counts of a removed host drop to zero like those of an idle one.
    """
    if lateness < timedelta(0):
        raise ValueError("the allowed lateness cannot be negative")
    spark = flows.sparkSession
    table = open_peer_poll_table(spark, path)
    late_flows = open_late_flow_index(spark, path)
    table.prepare(
        make_struct(host_ip=TEXT, poll_time=TIME, **dict.fromkeys(polls.counts, LONG)),
        settings,
    )
    state_store = settings.memory(
        spark, polls.schema, lookback=str(polls.lookback), every=str(polls.every)
    )
    counter = _PeerCounter(
        polls,
        to_micros(lateness),
        privacy,
        hosts,
        table,
        late_flows,
        state_store,
        settings,
    )
    return settings.start_batches(flows, state_store, counter.handle, [late_flows])


@dataclass(frozen=True)
class _PeerCounter:
    polls: SlidingPeerCounter
    lateness_us: int
    privacy: PrivacyClassifier | SubnetVersions
    hosts: Lookup | HostRoster
    table: LiveTable
    late_flows: Index
    memory: JobStateStore
    settings: StreamSettings

    def handle(self, flows: DataFrame, batch_id: int) -> None:
        event_us = F.unix_micros("ts")
        previous_max_us = self.memory.facts.get("newest_us")
        is_on_time = (
            event_us.isNotNull()
            if previous_max_us is None
            else fill_null(event_us >= previous_max_us - self.lateness_us, False)
        )
        is_on_time &= ~self.settings.is_premature(
            F.unix_seconds("ts"), self.memory, batch_id
        )
        on_time_us = F.when(is_on_time, event_us)
        aggregates = (
            F.min(on_time_us),
            F.max(on_time_us),
            F.count(on_time_us),
            F.count_if(~is_on_time),
        )
        min_us, max_us, flow_count, late_count = flows.agg(*aggregates).first()
        if late_count:
            self.late_flows.append_once(
                flows.filter(~is_on_time), self.memory.label(batch_id)
            )
        if min_us is None:
            self.memory.commit(batch_id)
            return
        with cached(
            self.polls.sightings(
                flows.filter(is_on_time), get_current_hosts(self.hosts)
            )
        ) as observations:
            totals = self._new_totals(
                observations,
                flow_count,
                *map(self.polls.first_poll_after, (min_us, max_us)),
            )
            self.table.store(totals, batch_id, self.settings)
            self._remember(
                observations,
                batch_id,
                max_us if previous_max_us is None else max(previous_max_us, max_us),
            )

    def _new_totals(
        self, observations: DataFrame, flow_count: int, first_poll: int, last_poll: int
    ) -> DataFrame:
        """Return the totals changed by these observations, reading stored data only for the surrounding polls."""
        polls_per_window = self.polls.polls_in_view
        stored_observations = self.memory.rows().filter(
            F.col("poll").between(
                first_poll - polls_per_window, last_poll + polls_per_window
            )
        )
        affected_range = self.polls.times_of(first_poll, last_poll + polls_per_window)
        previous_totals = self.table.read(affected_range, before=self.memory.batch + 1)
        task_count = estimate_task_count(
            observations.sparkSession, flow_count + stored_observations.count()
        )
        new_intervals = self.polls.newly_in_view(
            observations, stored_observations, task_count
        )
        return self.polls.count(
            new_intervals,
            resolve_privacy_lookup(self.privacy, affected_range),
            previous_totals,
            task_count,
        )

    def _remember(
        self, observations: DataFrame, batch_id: int, max_event_us: int
    ) -> None:
        """Commit the observations that open polls still need. Expired ones are evicted once per lookback."""
        min_retained_poll = (
            self.polls.first_poll_after(max_event_us - self.lateness_us)
            - self.polls.polls_in_view
            + 1
        )
        evicted_to = self.memory.facts.get("swept_to")
        should_evict = (
            evicted_to is None
            or min_retained_poll - evicted_to >= self.polls.polls_in_view
            or self.memory.is_scattered
        )
        if should_evict:
            observations = self.memory.rows().unionByName(observations).distinct()
            evicted_to = min_retained_poll
        retained = observations.filter(
            F.col("poll") >= min_retained_poll
        ).sortWithinPartitions("poll")
        self.memory.commit(
            batch_id,
            retained,
            replace=should_evict,
            newest_us=max_event_us,
            swept_to=evicted_to,
        )
