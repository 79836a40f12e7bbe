"""Test that streaming results match batch results regardless of micro-batch boundaries, input order and restarts."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from netlens.jobs.incident_sync import IncidentStore
from netlens.jobs.metric_sync import MonitoredHosts
from netlens.operators.checks import (
    distinct_peers,
    build_host_lookup,
    assign_tumbling_windows,
)
from netlens.operators.inventory import discover_host_ips
from netlens.operators.subnets import PrivacyClassifier
from netlens.schemas import ALERTS, FLOWS, SUBNET_LOOKUP, TEXT, make_struct
from netlens.sources.event_log import stream_event_log
from netlens.sources.index import Index
from netlens.sources.ledger import Ledger
from netlens.sources.tables import read_table
from netlens.streaming import hosts as live
from netlens.streaming.events import (
    OBSERVATION_NAME,
    open_event_count_table,
    stream_event_counts,
    stream_event_ingest,
)
from netlens.streaming.incidents import stream_incidents
from netlens.streaming.metrics import read_streamed_metrics, stream_metric_sync
from netlens.streaming.running import StreamSettings, stream_table
from tests.support import (
    ago,
    assert_tables_equal,
    run_reference_query,
    to_mapping,
    physical_plan,
    table,
)
from tests.test_event_ingest import IngestHarness, make_alert_json


class StreamFeeder:
    """Writes input batches to a file source and restarts the streaming query for each one."""

    def __init__(self, spark, folder, source, start, **settings):
        self.spark = spark
        self.arrivals = str(folder / "arrivals")
        self.source = source
        self.start = start
        self.settings = StreamSettings(
            str(folder / "checkpoint"), until_done=True, **settings
        )

    def deliver(self, df):
        df.write.mode("append").parquet(self.arrivals)
        self.start(
            stream_table(self.spark, self.arrivals, self.source), settings=self.settings
        ).awaitTermination()

    def deliver_and_crash(self, df, sink):
        """Deliver ``df`` and fail the query after it appends to ``sink`` but before it commits the batch."""
        original_append = sink.append

        def append_and_fail(*args):
            original_append(*args)
            raise RuntimeError("stopped")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(sink, "append", append_and_fail)
            self.deliver(df)

    def deliver_shuffled(self, data_dir):
        df = read_table(self.spark, data_dir, self.source)
        first, second, third = (
            df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == n) for n in range(3)
        )
        self.deliver(first)
        self.deliver_and_crash(second, Index)
        self.deliver(third)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture(scope="module")
def hosts(spark, awkward_data):
    return build_host_lookup(
        discover_host_ips(read_table(spark, awkward_data, "mon_hosts"))
    )


def test_event_counts(spark, awkward_data, tmp_path, out):
    start = partial(stream_event_counts, path=out)
    StreamFeeder(spark, tmp_path, "ids_log", start).deliver_shuffled(awkward_data)
    assert_tables_equal(
        open_event_count_table(spark, out).read(),
        run_reference_query("ids_stream_event_counts", awkward_data),
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        StreamFeeder(spark, tmp_path / "afresh", "ids_log", start).deliver(
            read_table(spark, awkward_data, "ids_log")
        )


def test_metrics(spark, awkward_data, tmp_path, out):
    monitored = MonitoredHosts(
        *(read_table(spark, awkward_data, name) for name in ("mon_hosts", "mon_items"))
    )
    start = partial(stream_metric_sync, monitored=monitored, index_path=out)
    StreamFeeder(spark, tmp_path, "mon_history", start).deliver_shuffled(awkward_data)
    assert_tables_equal(
        read_streamed_metrics(spark, out),
        run_reference_query("metric_stream_sync", awkward_data),
    )
    all_minutes = read_streamed_metrics(spark, out, keep_partial_rows=True)
    assert_tables_equal(
        all_minutes, run_reference_query("metric_minute_align", awkward_data)
    )


def test_alert_levels(spark, awkward_data, hosts, tmp_path, out):
    start = partial(live.stream_alert_levels, hosts=hosts, path=out)
    StreamFeeder(spark, tmp_path, "alerts", start).deliver_shuffled(awkward_data)
    levels = live.open_alert_level_table(spark, out)
    expected = run_reference_query("host_stream_alert_levels", awkward_data)
    assert_tables_equal(levels.read(), expected)
    assert levels.revisions().count() > len(expected)
    levels.compact(ago(days=-2))
    assert_tables_equal(levels.revisions().drop("revision"), expected)


def test_hot_ip_pair_is_partially_aggregated_before_shuffle(
    spark, tmp_path, out, either_join
):
    host_lookup = build_host_lookup(table(spark, make_struct(ip=TEXT), [{"ip": "h"}]))
    privacy = PrivacyClassifier(table(spark, SUBNET_LOOKUP, []))
    rows = [
        {"flow_id": n, "ts": ago(), "client_ip": f"c{n % 3 and n}", "server_ip": "h"}
        for n in range(3000)
    ]
    table(spark, FLOWS, rows).write.parquet(str(tmp_path / "flows"))
    settings = StreamSettings(str(tmp_path / "checkpoint"), until_done=True)
    query = live.stream_connections(
        stream_table(spark, str(tmp_path / "flows"), "flows"),
        privacy,
        host_lookup,
        out,
        settings,
    )
    query.awaitTermination()
    assert live.open_connection_table(spark, out).read().first().public_to == 2001
    assert not query.lastProgress.stateOperators

    batch_df = assign_tumbling_windows(
        spark.read.parquet(str(tmp_path / "flows")), timedelta(minutes=30)
    )
    plan_above_scan = physical_plan(distinct_peers(batch_df, host_lookup)).partition(
        "FileScan"
    )[0]
    assert "HashAggregate" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]


def test_incidents(spark, awkward_data, tmp_path, out):
    read_tracked = partial(read_table, data_dir=awkward_data, name="incidents")
    start = partial(stream_incidents, read_tracked=read_tracked, store_path=out)
    feeder = StreamFeeder(spark, tmp_path, "alerts", start)
    alerts = read_table(spark, awkward_data, "alerts")
    feeder.deliver(alerts.filter("alert_id < 50"))
    feeder.deliver_and_crash(alerts.filter("alert_id BETWEEN 40 AND 300"), Ledger)
    feeder.deliver(alerts.filter("alert_id >= 250"))
    assert_tables_equal(
        IncidentStore(spark, out).outbox.read(),
        run_reference_query("incident_stream", awkward_data),
    )


@pytest.mark.parametrize("source", ["alerts", "flows"])
def test_windows_past_allowed_lateness_are_not_updated(spark, tmp_path, out, source):
    host_lookup = build_host_lookup(table(spark, make_struct(ip=TEXT), [{"ip": "h"}]))
    if source == "alerts":
        schema = ALERTS
        start = live.stream_alert_levels
        sink = live.open_alert_level_table(spark, out)
        count_col = "total"
    else:
        start = partial(
            live.stream_connections,
            privacy=PrivacyClassifier(table(spark, SUBNET_LOOKUP, [])),
        )
        schema = FLOWS
        sink = live.open_connection_table(spark, out)
        count_col = "public_to"
    feeder = StreamFeeder(
        spark,
        tmp_path,
        source,
        partial(start, hosts=host_lookup, path=out),
        lateness=timedelta(hours=2),
    )
    for client in ("a", "b"):
        rows = [
            {"ts": ago(hours=hours, minutes=1), "client_ip": client, "server_ip": "h"}
            for hours in (0, 1, 5)
        ]
        feeder.deliver(table(spark, schema, rows))
    counts = to_mapping(sink.read(), sink.keys[-1], count_col)
    assert [counts[ago(hours=hours)] for hours in (0, 1, 5)] == [2, 2, 1]


def test_rotated_log_files_are_ingested_exactly_once_regardless_of_lateness(
    spark, tmp_path
):
    harness = IngestHarness(spark, tmp_path)
    settings = StreamSettings(str(tmp_path / "checkpoint"), until_done=True)

    def run_ingest():
        query = stream_event_ingest(
            stream_event_log(spark, str(harness.logs), files_per_batch=1),
            harness.index,
            settings,
        )
        query.awaitTermination()
        return query

    harness.log(
        "a",
        make_alert_json(10, 1),
        make_alert_json(10, 1),
        "{deliberately cut",
        name="00.json",
    )
    assert tuple(run_ingest().lastProgress.observedMetrics[OBSERVATION_NAME]) == (
        2,
        1,
        0,
        0,
    )
    harness.log("a", make_alert_json(90_000, 2), name="01.json")
    harness.log("b", make_alert_json(5, 3), name="00.json")
    run_ingest()
    run_ingest()
    assert harness.signatures() == [1, 1, 2, 3]
    with pytest.raises(ValueError, match="a stream writes"):
        harness.index.append(harness.index.read())


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    harness = IngestHarness(spark, tmp_path)
    harness.log("a", make_alert_json(10, 1), name="00.json")
    settings = StreamSettings(
        str(tmp_path / "checkpoint"), every=timedelta(milliseconds=200)
    )
    query = stream_event_ingest(
        stream_event_log(spark, str(harness.logs)), harness.index, settings
    )
    try:
        query.processAllAvailable()
        harness.log("a", make_alert_json(5, 2), name=".01.json")
        (harness.logs / "a" / ".01.json").rename(harness.logs / "a" / "01.json")
        for _ in range(
            2
        ):  # The first call may return after a directory listing that started before the file existed
            query.processAllAvailable()
        assert query.isActive and harness.signatures() == [1, 2]
    finally:
        query.stop()
