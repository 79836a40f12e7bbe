"""Test profile polls, host roster updates and polls read from streaming output tables. All flows are synthetic."""

import shutil
from collections import Counter
from datetime import timedelta
from itertools import product
from random import Random

import pytest
from netlens.operators.profiles import ProfileMatcher
from netlens.operators.sliding_peers import SlidingProfilePeerCounter
from netlens.operators.subnets import PrivacyClassifier
from netlens.schemas import FLOWS, SUBNET_LOOKUP, TEXT, TIME, make_struct, string_fields
from netlens.sources.host_roster import HostRoster
from netlens.sources.index import Index
from netlens.streaming.peer_polls import open_peer_poll_table, stream_peer_polls
from tests.support import ago, to_multiset, table
from tests.test_peer_polls import ADDRESSES, HOSTS, PRIVATE_NETWORKS, flow
from tests.test_streaming import StreamFeeder

PROFILES_SCHEMA = make_struct(
    **string_fields(
        "name", "client_cidr", "server_cidr", "port_from", "port_to", "protocol"
    )
)


def addresses(spark, *ips):
    return table(spark, make_struct(ip=TEXT), ({"ip": ip} for ip in ips))


def expected_server_counts(flows):
    """Compute the eight expected peer counts per server and poll, given a single profile that allows port 443."""
    expected = Counter()
    for host in {row["server_ip"] for row in flows}:
        server_flows, previous_counts = [
            row for row in flows if row["server_ip"] == host
        ], []
        for poll_time in (ago(minutes=minutes) for minutes in range(400, -100, -5)):
            window_flows = [
                row
                for row in server_flows
                if poll_time - timedelta(hours=1) <= row["ts"] < poll_time
            ]
            counts = []
            for is_matched, column, is_private in product(
                (True, False), ("client_ip", "server_ip"), (False, True)
            ):
                peers = {
                    row[column]
                    for row in window_flows
                    if row[column] and (row["server_port"] == 443) == is_matched
                }
                counts.append(
                    sum(peer.startswith("10.") == is_private for peer in peers)
                )
            expected[host, poll_time, *counts] += any(counts + previous_counts)
            previous_counts = counts
    return +expected


def test_profile_polls_are_exact_after_out_of_order_data_crash_and_roster_update(
    spark, tmp_path
):
    def start(flows, settings):
        return stream_peer_polls(
            flows, privacy, roster, str(tmp_path), settings, peer_counter
        )

    def make_batch(min_age_minutes):
        random_flows = (
            flow(rng.randrange(min_age_minutes, 300), *rng.choices(ADDRESSES, k=2))
            for _ in range(70)
        )
        return [
            row | {"server_port": rng.choice([443, 22, None])} for row in random_flows
        ]

    rng = Random(3)
    roster = HostRoster(spark, str(tmp_path / "roster"))
    matcher = ProfileMatcher(
        table(
            spark,
            PROFILES_SCHEMA,
            [{"name": "web", "port_from": "443", "port_to": "443"}],
        )
    )
    privacy = PrivacyClassifier(table(spark, SUBNET_LOOKUP, PRIVATE_NETWORKS))
    peer_counter = SlidingProfilePeerCounter(profiles=matcher)
    first = make_batch(101)
    second = make_batch(0)
    updated_hosts = [HOSTS[0], "8.8.8.8"]
    roster.publish(addresses(spark, *HOSTS))
    feeder = StreamFeeder(spark, tmp_path, "flows", start)
    feeder.deliver_and_crash(table(spark, FLOWS, first), Index)
    HostRoster(spark, str(tmp_path / "roster")).publish(
        addresses(spark, *updated_hosts), ago(minutes=100)
    )
    feeder.deliver(table(spark, FLOWS, second + first[:9]))

    def is_in_roster(row):
        return row["server_ip"] in (
            HOSTS if row["ts"] < ago(minutes=100) else updated_hosts
        )

    assert to_multiset(
        open_peer_poll_table(spark, str(tmp_path)).read()
    ) == expected_server_counts(list(filter(is_in_roster, first + second)))


def test_hosts_match_roster_version_effective_at_event_time(
    spark, tmp_path, either_join
):
    roster = HostRoster(spark, str(tmp_path))
    with pytest.raises(LookupError):
        roster.hosts()
    roster.publish(addresses(spark, "a", "b", "b", "", None))
    roster.publish(addresses(spark, "b", "c"), ago(minutes=20))
    roster.publish(addresses(spark, "a", "b"), ago(minutes=10))
    for valid_from in (None, ago(minutes=10)):
        with pytest.raises(ValueError, match="needs a start"):
            roster.publish(addresses(spark), valid_from)

    minutes_ago = (10**8, 21, 20, 11, 10, -5)
    probes = (
        {"host_ip": ip, "ts": ago(minutes=minutes)}
        for ip, minutes in product([*"abc", "", None], minutes_ago)
    )
    active_minutes = {"a": (10**8, 21, 10, -5), "b": minutes_ago, "c": (20, 11)}
    expected = Counter(
        (ip, ago(minutes=minutes))
        for ip, offsets in active_minutes.items()
        for minutes in offsets
    )
    assert (
        to_multiset(
            roster.hosts().matching(
                table(spark, make_struct(host_ip=TEXT, ts=TIME), probes)
            )
        )
        == expected
    )
