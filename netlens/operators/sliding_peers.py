"""Sliding-window distinct peer counts, updated incrementally without recomputing any window.

Polls are indexed by the number of intervals since the epoch. An *observation* records that a host communicated with a
peer in the interval before a ``poll``; it stays in the window from that poll on for the whole lookback. Counts can only
grow as flows arrive, and a new observation increments them only at polls not covered by another one of the same peer.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta
from itertools import product
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netlens.functions.text import is_filled
from netlens.functions.times import TimeRange, to_micros
from netlens.operators import checks
from netlens.operators.lookup import Lookup
from netlens.operators.profiles import CONVERSATION_KEY, ProfileMatcher
from netlens.operators.subnet_history import SubnetHistory
from netlens.operators.subnets import PrivacyClassifier
from netlens.schemas import BOOLEAN, LONG, TEXT, make_struct
from netlens.workspace import ROWS_PER_TASK

OBSERVATION_SCHEMA = make_struct(host_ip=TEXT, outbound=BOOLEAN, peer=TEXT, poll=LONG)
PROFILE_OBSERVATION_SCHEMA = make_struct(host_ip=TEXT, role=TEXT, peer=TEXT, poll=LONG)

_ROLES = tuple(map("_".join, product(("matched", "unmatched"), ("client", "server"))))


@dataclass(frozen=True)
class SlidingPeerCounter:
    """Counts each host's distinct outbound and inbound peers over a sliding window.

    Polls occur at each multiple of ``every`` and cover the preceding ``lookback``, start inclusive. Subclasses may
    extract and count other peer categories.
    """

    schema: ClassVar[StructType] = OBSERVATION_SCHEMA
    counts: ClassVar[tuple[str, ...]] = checks.CONNECTION_COUNTS

    lookback: timedelta = checks.CONNECTION_LOOKBACK
    every: timedelta = checks.POLL_INTERVAL

    def __post_init__(self) -> None:
        if (
            not timedelta(0) < self.every <= self.lookback
            or self.lookback % self.every
            or self.every.microseconds
        ):
            raise ValueError(
                "the lookback must be a whole number of poll intervals, and those whole seconds"
            )

    @property
    def polls_in_view(self) -> int:
        """Number of polls whose window includes a given flow."""
        return self.lookback // self.every

    def first_poll_after(self, time_us: int) -> int:
        return time_us // to_micros(self.every) + 1

    def times_of(self, first_poll: int, last_poll: int) -> TimeRange:
        return TimeRange.covering_ms(
            *(poll * to_micros(self.every) // 1000 for poll in (first_poll, last_poll))
        )

    def sightings(self, flows: DataFrame, hosts: Lookup) -> DataFrame:
        """Return distinct observations (``OBSERVATION_SCHEMA``). Map-side deduplication avoids skew from busy pairs."""
        peers = checks.distinct_peers(
            checks.assign_tumbling_windows(flows, self.every), hosts
        ).filter(is_filled("peer"))
        return self._numbered(peers)

    def newly_in_view(
        self, new_df: DataFrame, known_df: DataFrame, tasks: int
    ) -> DataFrame:
        """Return each peer's poll ranges ``[first, beyond)`` covered by observations in ``new_df`` but not ``known_df``.

        Rows are repartitioned by host into ``tasks`` partitions so that a host's peers can be summed locally. Only
        skewed hosts, with too many observations for one task, are salted by peer (``part``). Both inputs are read twice.
        """
        combined = new_df.withColumn("known", F.lit(False)).unionByName(
            known_df.withColumn("known", F.lit(True))
        )
        rows_per_host = combined.groupBy(F.xxhash64("host_ip").alias("host")).count()
        skewed_host_hashes = [
            row.host
            for row in rows_per_host.filter(F.col("count") > ROWS_PER_TASK).collect()
        ]
        salt = F.pmod(
            F.xxhash64("peer"),
            F.when(F.xxhash64("host_ip").isin(skewed_host_hashes), tasks).otherwise(1),
        )
        combined = combined.withColumn("part", salt).repartition(
            tasks, "host_ip", "part"
        )

        key_cols = [name for name in self.schema.names if name != "poll"]
        # Addresses tend to share prefixes and so sort slowly. Sorting by hash first avoids most string comparisons.
        combined = combined.withColumn("hash", F.xxhash64(*key_cols))
        peer_window = Window.partitionBy("hash", *key_cols, "part").orderBy(
            "poll", F.desc("known")
        )
        last_known_poll = F.max(F.when(F.col("known"), F.col("poll"))).over(
            _cumulative_window(peer_window)
        )
        bounds = {
            "first": F.greatest("poll", last_known_poll + self.polls_in_view),
            "beyond": F.least(
                F.col("poll") + self.polls_in_view, F.lead("poll").over(peer_window)
            ),
        }
        return (
            combined.withColumns(bounds)
            .filter(F.col("first") < F.col("beyond"))
            .select(*key_cols, "part", *bounds)
        )

    def count(
        self,
        poll_ranges: DataFrame,
        privacy: PrivacyClassifier | SubnetHistory,
        before: DataFrame,
        tasks: int,
    ) -> DataFrame:
        """Apply ranges from ``newly_in_view`` to ``before`` and return updated ``counts`` per host and ``poll_time``.

        Each range becomes a +1 delta at its start and a -1 delta at its exclusive end, and the counts are running sums
        of a host's deltas. This avoids duplicating a peer for every poll in its range. The poll after each range is
        also emitted, so a host gets a row of zeros even if no further flows arrive for it.
        """
        poll = F.col("poll")
        sign = F.col("sign")
        stored_poll = self._poll_of("poll_time")
        stored_deltas = before.select(
            "host_ip", *self.counts, _explode_deltas(stored_poll, stored_poll + 1)
        )
        stored_deltas = stored_deltas.select(
            "host_ip",
            "poll",
            *((sign * F.col(name)).alias(name) for name in self.counts),
        )
        deltas = self._gains(poll_ranges, privacy).unionByName(
            stored_deltas, allowMissingColumns=True
        )
        deltas = deltas.repartition(tasks, "host_ip")
        deltas = deltas.withColumns(
            {"hash": F.xxhash64("host_ip"), "is_new": F.isnotnull("gained")}
        )

        host_window = Window.partitionBy("hash", "host_ip").orderBy("poll", "is_new")
        running_sums = (
            F.sum(name).over(_cumulative_window(host_window)).alias(name)
            for name in ("gained", *self.counts)
        )
        totals = deltas.select(
            "host_ip",
            "poll",
            "is_new",
            F.lead("poll").over(host_window).alias("next"),
            *running_sums,
        )
        has_increased = F.col("gained") > 0
        changed = totals.filter(
            ~poll.eqNullSafe(F.col("next")) & (has_increased | F.col("is_new"))
        )
        affected_polls = F.sequence(
            poll, F.when(has_increased, F.col("next") - 1).otherwise(poll)
        )
        poll_counts = changed.withColumn("poll", F.explode(affected_polls))
        return poll_counts.select(
            "host_ip", self._time_of("poll").alias("poll_time"), *self.counts
        )

    def _gains(
        self, poll_ranges: DataFrame, privacy: PrivacyClassifier | SubnetHistory
    ) -> DataFrame:
        """Compute the delta of each count, and their total as ``gained``, per host, salt and poll."""
        if boundaries := sorted(
            {self.first_poll_after(start - 1) for start in privacy.starts_us}
        ):
            # A peer's privacy may change between lookup versions, so split ranges at version boundaries.
            split_points = F.filter(
                F.lit(boundaries),
                lambda poll: (F.col("first") < poll) & (poll < F.col("beyond")),
            )
            starts = F.concat(F.array("first"), split_points)
            ends = F.concat(split_points, F.array("beyond"))
            subranges = F.inline(F.arrays_zip(starts, ends)).alias("first", "beyond")
            poll_ranges = poll_ranges.select(
                *poll_ranges.drop("first", "beyond").columns, subranges
            )
        flagged = privacy.flag(
            poll_ranges.withColumn("window_end", self._time_of("first")), "peer"
        )
        deltas = flagged.select("*", _explode_deltas(F.col("first"), F.col("beyond")))
        sign = F.col("sign")
        sums = (
            F.sum(F.when(predicate, sign).otherwise(0)).alias(name)
            for name, predicate in zip(self.counts, self._kinds())
        )
        return (
            deltas.groupBy("host_ip", "part", "poll")
            .agg(F.sum(sign).alias("gained"), *sums)
            .drop("part")
        )

    def _kinds(self) -> list[Column]:
        """Return one predicate per entry in ``counts``, selecting the privacy-flagged peers that it includes."""
        outbound = F.col("outbound")
        private = F.col("private")
        return [
            direction & scope
            for direction in (outbound, ~outbound)
            for scope in (private, ~private)
        ]

    def _numbered(self, peers: DataFrame) -> DataFrame:
        return peers.withColumn("poll", self._poll_of("window_end")).select(
            *self.schema.names
        )

    def _poll_of(self, time: str) -> Column:
        return F.expr(f"unix_micros({time}) DIV {to_micros(self.every):d}")

    def _time_of(self, poll: str) -> Column:
        return F.timestamp_micros(F.col(poll) * to_micros(self.every))


def _explode_deltas(start: Column, end: Column) -> Column:
    """Return a generator of two ``(poll, sign)`` rows: +1 at poll ``start`` and -1 at poll ``end``."""
    deltas = (
        F.struct(poll.alias("poll"), F.lit(sign).alias("sign"))
        for poll, sign in ((start, 1), (end, -1))
    )
    return F.inline(F.array(*deltas))


def _cumulative_window(in_order: WindowSpec) -> WindowSpec:
    return in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class SlidingProfilePeerCounter(SlidingPeerCounter):
    """Computes the eight ``checks.profile_peer_counts`` metrics over a sliding window, for each host as a server.

    Each flow yields one observation for its client and one for its server, each with a matched or unmatched ``role``.
    The server is the host itself, so the same distinct count used for clients gives server counts of 0 or 1.
    """

    schema: ClassVar[StructType] = PROFILE_OBSERVATION_SCHEMA
    counts: ClassVar[tuple[str, ...]] = tuple(
        map("_".join, product(_ROLES, ("public", "private")))
    )

    lookback: timedelta = checks.PROFILE_LOOKBACK
    profiles: ProfileMatcher = field(kw_only=True)

    def sightings(self, flows: DataFrame, hosts: Lookup) -> DataFrame:
        """Return distinct observations (``PROFILE_OBSERVATION_SCHEMA``).

        Each conversation is matched against the profiles once per interval, regardless of its flow count.
        """
        windowed_flows = checks.assign_tumbling_windows(flows, self.every)
        conversations = hosts.distinct_matching(
            windowed_flows, [checks.SERVER], ["window_end", *CONVERSATION_KEY]
        )
        endpoints = self.profiles.flag_allowed(conversations).withColumn(
            "side", F.explode(F.lit(["client", "server"]))
        )
        observation_cols = {
            "host_ip": F.col(checks.SERVER),
            "role": F.concat_ws(
                "_", F.when(F.col("allowed"), "matched").otherwise("unmatched"), "side"
            ),
            "peer": F.when(F.col("side") == "client", F.col(checks.CLIENT)).otherwise(
                F.col(checks.SERVER)
            ),
        }
        return self._numbered(
            endpoints.withColumns(observation_cols).filter(is_filled("peer"))
        ).distinct()

    def _kinds(self) -> list[Column]:
        private = F.col("private")
        return [
            (F.col("role") == role) & scope
            for role in _ROLES
            for scope in (~private, private)
        ]
