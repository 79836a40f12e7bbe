"""Compare sliding-window peer counts with a full recount of each poll's window, using synthetic flows."""

from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from random import Random

import pytest
from pyspark.sql import functions as F

from netlens.jobs.host_poll import get_hosts_to_check
from netlens.operators import sliding_peers
from netlens.operators.sliding_peers import OBSERVATION_SCHEMA, SlidingPeerCounter
from netlens.operators.subnets import PrivacyClassifier
from netlens.schemas import FLOWS, LONG, SUBNET_LOOKUP, TEXT, TIME, make_struct
from netlens.sources.index import Index
from netlens.sources.subnet_versions import SubnetVersions
from netlens.streaming.peer_polls import (
    open_late_flow_index,
    open_peer_poll_table,
    stream_peer_polls,
)
from tests.plain import EPOCH
from tests.support import ago, to_multiset, to_mapping, physical_plan, table
from tests.test_streaming import StreamFeeder

HOSTS = ["10.0.0.1", "10.0.0.2"]
ADDRESSES = [*HOSTS * 3, "10.0.0.3", "10.0.0.4", "8.8.8.8", "9.9.9.9", "::1", "", None]
PRIVATE_NETWORKS = [{"row_no": 0, "cidr": "10.0.0.0/8", "privacy": "Private"}]


def flow(minutes_ago, client, server=HOSTS[0], flow_id=0):
    return {
        "flow_id": flow_id,
        "ts": ago(minutes=minutes_ago),
        "client_ip": client,
        "server_ip": server,
    }


def expected_peer_counts(flows, polls):
    timestamps = [row["ts"] for row in flows]
    poll_time, previous_counts, rows = (
        min(timestamps) - (min(timestamps) - EPOCH) % polls.every,
        {},
        Counter(),
    )
    while poll_time <= max(timestamps) + 2 * polls.lookback:
        peers = defaultdict(set)
        for row in (
            row for row in flows if poll_time - polls.lookback <= row["ts"] < poll_time
        ):
            client = row["client_ip"]
            server = row["server_ip"]
            for host, peer, column in ((client, server, 0), (server, client, 2)):
                if peer:
                    peers[host, column + (not peer.startswith("10."))].add(peer)
        for host in HOSTS:
            counts = [len(peers[host, column]) for column in range(4)]
            rows[host, poll_time, *counts] += any(counts) or any(
                previous_counts.get(host, ())
            )
            previous_counts[host] = counts
        poll_time += polls.every
    return +rows


def make_feed(spark, base_dir, privacy=None, max_lead=None, **options):
    privacy = privacy or PrivacyClassifier(
        table(spark, SUBNET_LOOKUP, PRIVATE_NETWORKS)
    )
    hosts = get_hosts_to_check(spark, "", HOSTS)
    start_stream = partial(
        stream_peer_polls, privacy=privacy, hosts=hosts, path=str(base_dir), **options
    )
    return StreamFeeder(
        spark,
        base_dir,
        "flows",
        start_stream,
        batches_per_compaction=3,
        max_lead=max_lead,
    )


@pytest.mark.parametrize(
    "polls",
    [
        SlidingPeerCounter(),
        SlidingPeerCounter(timedelta(minutes=7), timedelta(minutes=7)),
    ],
)
def test_counts_are_exact_after_each_batch_despite_out_of_order_flows_and_crash(
    spark, tmp_path, polls
):
    rng, lateness = Random(1), timedelta(minutes=45)
    feed, accepted_flows, late_ids = (
        make_feed(spark, tmp_path, polls=polls, lateness=lateness),
        [],
        [],
    )
    for batch_no, min_age in enumerate((200, 170, 150, 20)):
        ages_minutes = (
            min_age + rng.randrange(0, 100, 5) + rng.choice([0, 0, 1e-6, 2])
            for _ in range(50)
        )
        batch = [
            flow(age, *rng.choices(ADDRESSES, k=2), flow_id=100 * batch_no + n)
            for n, age in enumerate(ages_minutes)
        ]
        watermark = (
            max(row["ts"] for row in accepted_flows) - lateness
            if accepted_flows
            else EPOCH
        )
        accepted_flows += [row for row in batch if row["ts"] >= watermark]
        late_ids += [row["flow_id"] for row in batch if row["ts"] < watermark] * 2
        if batch_no == 1:
            feed.deliver_and_crash(table(spark, FLOWS, batch * 2), Index)
            continue
        feed.deliver(table(spark, FLOWS, batch * 2))
        assert to_multiset(
            open_peer_poll_table(spark, str(tmp_path)).read()
        ) == expected_peer_counts(accepted_flows, polls)
    late_rows = open_late_flow_index(spark, str(tmp_path)).read().collect()
    assert late_ids and sorted(row.flow_id for row in late_rows) == sorted(late_ids)


def test_idle_host_count_drops_to_zero_and_peers_are_evicted_from_state(
    spark, tmp_path
):
    feed = make_feed(spark, tmp_path, lateness=timedelta(minutes=10))
    feed.deliver(table(spark, FLOWS, [flow(99, "8.8.8.8")]))
    counts = to_mapping(
        open_peer_poll_table(spark, str(tmp_path)).read(), "poll_time", "public_to"
    )
    assert counts == {ago(minutes=minutes): 1 for minutes in range(70, 100, 5)} | {
        ago(minutes=65): 0
    }

    feed.deliver(
        table(spark, FLOWS, [flow(36, "9.9.9.9"), flow(35, "::1"), flow(0, "10.0.0.3")])
    )
    state_store = feed.settings.memory(
        spark, OBSERVATION_SCHEMA, lookback="0:30:00", every="0:05:00"
    )
    assert {row.peer for row in state_store.rows().collect()} == {"::1", "10.0.0.3"}
    with pytest.raises(ValueError, match="was written with the settings"):
        make_feed(
            spark, tmp_path, polls=SlidingPeerCounter(timedelta(hours=1))
        ).deliver(table(spark, FLOWS, []))


def test_future_dated_flow_is_quarantined_without_advancing_watermark(spark, tmp_path):
    feed = make_feed(spark, tmp_path, max_lead=timedelta(minutes=1))
    valid_flows = [flow(20, "8.8.8.8"), flow(10, "9.9.9.9")]
    feed.deliver(
        table(spark, FLOWS, [valid_flows[0], flow(-(10**8), "10.0.0.3", flow_id=7)])
    )
    feed.deliver(table(spark, FLOWS, valid_flows[1:]))
    assert to_multiset(
        open_peer_poll_table(spark, str(tmp_path)).read()
    ) == expected_peer_counts(valid_flows, SlidingPeerCounter())
    assert to_multiset(
        open_late_flow_index(spark, str(tmp_path)).read().select("flow_id")
    ) == {(7,): 1}


def test_privacy_uses_lookup_version_in_effect_at_poll_time(spark, tmp_path):
    versions = SubnetVersions(spark, str(tmp_path / "versions"))
    versions.publish(table(spark, SUBNET_LOOKUP, []))
    versions.publish(table(spark, SUBNET_LOOKUP, PRIVATE_NETWORKS), ago(minutes=10))
    make_feed(spark, tmp_path, versions).deliver(
        table(spark, FLOWS, [flow(21, "10.0.0.3")])
    )
    rows = (
        open_peer_poll_table(spark, str(tmp_path))
        .read()
        .orderBy("poll_time")
        .select("private_to", "public_to")
        .collect()
    )
    assert list(map(tuple, rows)) == [(0, 1)] * 2 + [(1, 0)] * 4 + [(0, 0)]


def test_high_volume_pair_is_aggregated_before_shuffle(spark):
    flow_columns = {
        "ts": F.lit(ago()),
        "client_ip": F.lit("8.8.8.8"),
        "server_ip": F.expr("concat('10.0.0.', id % 2)"),
    }
    observations_df = SlidingPeerCounter().sightings(
        spark.range(100_000).withColumns(flow_columns),
        get_hosts_to_check(spark, "", HOSTS),
    )
    assert (
        len(observations_df.collect()) == 1
        and "HashAggregate"
        in physical_plan(observations_df).split("hashpartitioning")[1]
    )
    with pytest.raises(ValueError, match="whole number of poll intervals"):
        SlidingPeerCounter(timedelta(minutes=12))


def test_skewed_host_is_salted_and_peers_are_not_duplicated_per_poll(
    spark, monkeypatch
):
    monkeypatch.setattr(sliding_peers, "ROWS_PER_TASK", 20)
    polls = SlidingPeerCounter()
    privacy = PrivacyClassifier(table(spark, SUBNET_LOOKUP, PRIVATE_NETWORKS))
    flows = [
        flow(3 * n, f"{9 + n % 2}.1.1.{n % 7}", HOSTS[n % 10 == 0]) for n in range(60)
    ]
    observations_df = polls.sightings(
        table(spark, FLOWS, flows), get_hosts_to_check(spark, "", HOSTS)
    )
    intervals_df = polls.newly_in_view(
        observations_df, observations_df.limit(0), tasks=4
    )
    salt_counts = to_mapping(
        intervals_df.select("host_ip", "part").distinct().groupBy("host_ip").count(),
        "host_ip",
        "count",
    )
    assert (
        intervals_df.count() == len(flows)
        and salt_counts[HOSTS[0]] > 1
        and salt_counts[HOSTS[1]] == 1
    )

    previous_counts_df = table(
        spark,
        make_struct(host_ip=TEXT, poll_time=TIME, **dict.fromkeys(polls.counts, LONG)),
        [],
    )
    assert to_multiset(
        polls.count(intervals_df, privacy, previous_counts_df, tasks=4)
    ) == expected_peer_counts(flows, polls)
