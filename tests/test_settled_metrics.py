"""Test that each minute of metrics is written exactly once, when it is finalized. All samples are synthetic."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from netlens.jobs.metric_sync import MonitoredHosts
from netlens.operators.metrics import METRICS
from netlens.plans import AS_OF
from netlens.schemas import HISTORY, HOSTS, ITEMS, LONG, TIME, make_struct
from netlens.sources.memory import JobStateStore
from netlens.streaming.running import StreamSettings
from netlens.streaming.settled_metrics import (
    open_late_sample_index,
    open_settled_index,
    stream_settled_minutes,
)
from tests.support import to_multiset, list_data_files, table
from tests.test_streaming import StreamFeeder

START = int(AS_OF.timestamp())
LOAD, MEMORY, UNKNOWN = 1, 2, 3


class MonitoredHost:
    """Test host with CPU load and memory items. Times are seconds after ``START``, so slots fall at 30, 90, 150..."""

    def __init__(self, spark, folder, max_lead=None, **options):
        hosts = table(
            spark,
            HOSTS,
            [{"hostid": 1, "interfaces": [{"ip": "10.0.0.1", "main": "1"}]}],
        )
        item_keys = {LOAD: "system.cpu.load", MEMORY: "vm.memory.util"}
        items = table(
            spark,
            ITEMS,
            (
                {"itemid": item, "hostid": 1, "key_": key}
                for item, key in item_keys.items()
            ),
        )
        self.spark = spark
        self.index = str(folder / "index")
        self.late = str(folder / "late")
        options |= {"monitored": MonitoredHosts(hosts, items, gauges=METRICS[1:3])}
        start = partial(
            stream_settled_minutes,
            index_path=self.index,
            late_path=self.late,
            **options,
        )
        self.feed = StreamFeeder(spark, folder, "mon_history", start, max_lead=max_lead)

    def report(self, *samples):
        rows = (
            {"itemid": item, "clock": START + offset, "value": str(value)}
            for item, offset, value in samples
        )
        self.feed.deliver(table(self.spark, HISTORY, rows))

    def minutes(self):
        rows = open_settled_index(self.spark, self.index).read().collect()
        return sorted(
            (
                row.timestamp_ms // 1000 - START,
                row.cpu_load,
                row.memory_usage,
                row.batch_no,
            )
            for row in rows
        )

    def remembered(self):
        state_df = self.feed.settings.memory(
            self.spark, make_struct(clock=LONG, slot=TIME)
        ).rows()
        return sorted(
            (clock - START, slot.timestamp() - START)
            for clock, slot in to_multiset(state_df).elements()
        )


def test_minute_is_finalized_after_75_seconds_and_never_updated(spark, tmp_path):
    host = MonitoredHost(spark, tmp_path)
    host.report((LOAD, 20, 10), (MEMORY, 30, 10), (UNKNOWN, 104, 0))
    assert host.minutes() == []

    host.report((LOAD, 35, 20), (LOAD, 35, 20), (LOAD, 36, 30), (UNKNOWN, 105, 0))
    assert host.minutes() == [(30, 0.2, 0.1, 2)] and host.remembered() == [(36, 90)]
    files_before = list_data_files(host.index)

    host.report(
        (LOAD, 30, 99),
        (MEMORY, 31, 40),
        (MEMORY, -5, 99),
        (UNKNOWN, 0, 0),
        (LOAD, 165, 50),
    )
    assert host.minutes() == [
        (30, 0.2, 0.1, 2),
        (90, 0.3, 0.4, 3),
    ] and files_before < list_data_files(host.index)
    assert host.remembered() == [(165, 150), (165, 210)]
    late_df = (
        open_late_sample_index(spark, host.late)
        .read()
        .select("itemid", "clock", "value", "batch_no")
    )
    assert to_multiset(late_df) == {
        (LOAD, START + 30, 0.99, 3): 1,
        (MEMORY, START - 5, 0.99, 3): 1,
    }


def test_batch_retried_after_crash_before_commit_writes_no_duplicates(spark, tmp_path):
    def fail_commit(*_, **__):
        raise RuntimeError("stopped")

    host = MonitoredHost(spark, tmp_path, keep_partial_rows=True)
    host.report((LOAD, 30, 10), (LOAD, 90, 20), (UNKNOWN, 110, 0))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(JobStateStore, "commit", fail_commit)
        host.report((MEMORY, 30, 30), (MEMORY, 90, 40), (UNKNOWN, 170, 0))
    host.report()
    assert host.minutes() == [(30, 0.1, None, 1), (90, 0.2, 0.4, 2)]
    assert open_late_sample_index(spark, host.late).read().count() == 1


def test_late_samples_complete_minute_once_within_catch_up_window(spark, tmp_path):
    def fail_commit(*_, **__):
        raise RuntimeError("stopped")

    host = MonitoredHost(
        spark, tmp_path, catch_up=timedelta(minutes=5), keep_partial_rows=True
    )
    host.report(
        (LOAD, 30, 10),
        (MEMORY, 30, 10),
        (LOAD, 90, 20),
        (LOAD, 210, 30),
        (UNKNOWN, 285, 0),
    )
    assert host.minutes() == [(30, 0.1, 0.1, 1)]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(JobStateStore, "commit", fail_commit)
        host.report((LOAD, 30, 99), (MEMORY, 30, 99), (MEMORY, 50, 40))
    host.report((MEMORY, 89, 99), (UNKNOWN, 585, 0))
    assert host.minutes() == [(30, 0.1, 0.1, 1), (90, 0.2, 0.4, 2), (210, 0.3, None, 3)]
    late_df = (
        open_late_sample_index(spark, host.late).read().select("clock", "batch_no")
    )
    assert to_multiset(late_df) == {(START + 30, 2): 2, (START + 89, 3): 1}
    assert (
        host.feed.settings.memory(spark, make_struct(slot=TIME), catch_up="0:05:00")
        .rows()
        .isEmpty()
    )
    with pytest.raises(ValueError, match="was written with the settings"):
        MonitoredHost(spark, tmp_path, catch_up=timedelta(hours=1)).report()


def test_future_dated_sample_is_quarantined_and_finalizes_no_minutes(spark, tmp_path):
    host = MonitoredHost(spark, tmp_path, max_lead=timedelta(minutes=1))
    host.report((LOAD, 30, 10), (LOAD, 5 * 10**9, 99))
    host.report((MEMORY, 30, 20), (UNKNOWN, 105, 0))
    assert host.minutes() == [(30, 0.1, 0.2, 2)] and host.remembered() == []
    assert to_multiset(
        open_late_sample_index(spark, host.late).read().select("clock", "batch_no")
    ) == {(START + 5 * 10**9, 1): 1}


def test_replayed_batch_reuses_future_cutoff_from_first_attempt(spark, tmp_path):
    def is_premature(settings, batch_id):
        tomorrow = F.unix_seconds(F.current_timestamp()) + 86_400
        return (
            spark.range(1)
            .select(settings.is_premature(tomorrow, settings.memory(spark), batch_id))
            .first()[0]
        )

    strict = StreamSettings(str(tmp_path), max_lead=timedelta(0))
    lenient = replace(strict, max_lead=timedelta(days=2))
    assert [
        is_premature(strict, 0),
        is_premature(lenient, 0),
        is_premature(lenient, 1),
    ] == [True, True, False]
