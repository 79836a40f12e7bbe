"""Test port lists and changes derived from the port summaries against a full scan of the flows."""

from collections import Counter
from datetime import timedelta
from functools import partial

import pytest

from netlens.functions.times import TimeRange
from netlens.jobs import host_poll
from netlens.jobs.host_poll import get_hosts_to_check, poll_hosts
from netlens.jobs.service_history import ServiceHistory
from netlens.operators.scorecard import OVERRIDE_SCHEMA
from netlens.sources.tables import read_table
from netlens.streaming.flows import stream_service_history
from tests.plain import ReferenceQueries, floor_time
from tests.support import ago, to_multiset, list_data_files, to_mapping, table
from tests.test_streaming import StreamFeeder

WEEK = timedelta(days=7)
POLL = timedelta(minutes=5)


@pytest.fixture(scope="module")
def history(spark, awkward_data, tmp_path_factory):
    """Build a history by streaming flows newest first, so the whole second batch is late, then replaying a subset."""
    folder = tmp_path_factory.mktemp("services")
    flows = read_table(spark, awkward_data, "flows")
    history = ServiceHistory.create(spark, str(folder / "history"))
    feeder = StreamFeeder(
        spark,
        folder,
        "flows",
        partial(stream_service_history, history=history),
        batches_per_compaction=2,
    )
    for batch_filter in (
        flows.ts >= ago(minutes=20),
        flows.ts < ago(minutes=20),
        flows.flow_id < 300,
    ):
        feeder.deliver(flows.filter(batch_filter))
    return history


@pytest.fixture(scope="module")
def listed(awkward_data):
    reference = ReferenceQueries(awkward_data)
    flows_with_port = [
        flow for flow in reference.flows if flow["server_port"] is not None
    ]

    def get_ports_by_host(poll_time, lookback=WEEK):
        window_flows = [
            flow
            for flow in flows_with_port
            if poll_time - lookback <= flow["ts"] < poll_time
        ]
        ports = {
            (flow["server_ip"], flow["server_port"])
            for flow in window_flows
            if flow["server_port"] < 49152
        }
        return {
            host: sorted(port for server, port in ports if server == host)
            for host in reference.hosts
        }

    return get_ports_by_host


def test_point_in_time_port_lists_match_full_scan(spark, awkward_data, history, listed):
    hosts = get_hosts_to_check(spark, awkward_data)
    for as_of, lookback in (
        (ago(), WEEK),
        (ago(days=1), timedelta(days=6)),
        (ago(days=6, microseconds=-1), WEEK / 7),
    ):
        assert to_mapping(
            history.lists(hosts, as_of, lookback), "host_ip", "ports"
        ) == listed(as_of, lookback)
    with pytest.raises(ValueError, match="a day or more"):
        history.lists(hosts, ago(), timedelta(hours=23))


@pytest.mark.parametrize(
    ("lookback", "since"), [(WEEK, None), (WEEK / 7, ago(days=5, hours=23, minutes=55))]
)
def test_changes_match_diff_of_consecutive_port_lists(
    spark, awkward_data, history, listed, lookback, since
):
    times, expected = {
        floor_time(flow["ts"], 5) for flow in ReferenceQueries(awkward_data).flows
    }, Counter()
    times |= {time + lookback for time in times}
    for poll_time in {time + step * POLL for time in times for step in range(3)}:
        before, after = listed(poll_time - POLL, lookback), listed(poll_time, lookback)
        for host in after:
            if (
                before[host] != after[host]
                and (since or poll_time) <= poll_time <= ago()
            ):
                diffs = (
                    sorted({*left[host]} - {*right[host]})
                    for left, right in ((after, before), (before, after))
                )
                expected[host, poll_time, len(after[host]), *map(tuple, diffs)] += 1
    assert (
        to_multiset(
            history.changes(
                get_hosts_to_check(spark, awkward_data), ago(), since, lookback
            )
        )
        == expected
    )
    assert any(closed for *_, closed in expected)


def test_replayed_batch_writes_nothing_and_compaction_keeps_one_row_per_port_and_day(
    spark, awkward_data, tmp_path
):
    history = ServiceHistory.create(spark, str(tmp_path))
    flows = read_table(spark, awkward_data, "flows")
    history.add(flows, "first")
    files_before = list_data_files(tmp_path)
    assert (
        history.add(flows, "first") == 0 and list_data_files(tmp_path) == files_before
    )

    recent_rows = to_multiset(
        history.index.read(TimeRange.before(ago(days=-1), timedelta(days=10)))
    )
    history.add(flows)
    history.compact(ago(), retention=WEEK)
    assert (
        history.add(flows, "first") == 0
        and to_multiset(history.index.read()) == recent_rows
    )


def test_poll_reads_one_hour_of_flows_unless_lookback_is_under_one_day(
    spark, awkward_data, history, listed, tmp_path, monkeypatch
):
    def read_table_spy(spark, data_dir, name, within=None):
        scanned_spans.extend([within.end - within.start] if name == "flows" else [])
        return read_table(spark, data_dir, name, within)

    def poll_service_counts(now, **kwargs):
        items = poll_hosts(
            spark, awkward_data, str(tmp_path), now, service_history=history, **kwargs
        )
        return to_mapping(items.filter("item = 'services'"), "host_ip", "value")

    scanned_spans = []
    monkeypatch.setattr(host_poll, "read_table", read_table_spy)
    assert poll_service_counts(ago()) == {
        host: len(ports) for host, ports in listed(ago()).items()
    }
    assert scanned_spans == [timedelta(hours=1)]

    ports_by_host = listed(ago(minutes=20), timedelta(minutes=20))
    overrides = table(
        spark,
        OVERRIDE_SCHEMA,
        ({"host_ip": host, "services_minutes": 20} for host in ports_by_host),
    )
    assert poll_service_counts(ago(minutes=20), overrides=overrides) == {
        host: len(ports) for host, ports in ports_by_host.items()
    }
