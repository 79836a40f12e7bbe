import json
from datetime import timedelta

import pytest

from netlens.functions.times import TimeRange, to_epoch_ms
from netlens.jobs.metric_load import LoadReport, load_metric_files, get_quarantine_table
from netlens.jobs.metric_sync import MonitoredHosts, backfill_metrics, sync_metrics
from netlens.operators.metrics import METRIC_INDEX_SCHEMA, Metric
from netlens.plans import AS_OF
from netlens.schemas import HISTORY, HOSTS, ITEMS
from netlens.sources.index import Index
from tests.support import ago, list_data_files, to_dicts, to_mapping, table

SLOT_TIMESTAMP = int(AS_OF.timestamp()) - 570
PING_A, CPU_A, PING_B, FAN_A = 1, 2, 3, 4


def monitored(spark, **options):
    hosts = [
        {"hostid": n, "interfaces": [{"ip": f"10.0.0.{n}", "main": "1"}]}
        for n in (1, 2)
    ]
    item_specs = {
        PING_A: (1, "icmppingsec"),
        CPU_A: (1, "system.cpu.util[,idle]"),
        FAN_A: (1, "fan"),
    }
    item_specs[PING_B] = (2, "icmppingsec")
    items = [
        {"itemid": item_id, "hostid": host_id, "name": "", "key_": key}
        for item_id, (host_id, key) in item_specs.items()
    ]
    return MonitoredHosts(
        table(spark, HOSTS, hosts), table(spark, ITEMS, items), **options
    )


def history(spark, *samples):
    """Build a history DataFrame from (item ID, offset in seconds from SLOT_TIMESTAMP, value) tuples."""
    rows = (
        {"itemid": item_id, "clock": SLOT_TIMESTAMP + offset, "value": value}
        for item_id, offset, value in samples
    )
    return table(spark, HISTORY, rows)


@pytest.fixture
def index(spark, tmp_path):
    return Index.create(
        spark, str(tmp_path / "index"), METRIC_INDEX_SCHEMA, "timestamp_ms"
    )


@pytest.mark.parametrize(
    ("samples", "by_slot"),
    [
        ([(0, "1")], {0: 1000}),
        ([(1, "1")], {0: 1000, 60: 1000}),
        ([(-10, "1"), (10, "2")], {-60: 1000, 0: 2000, 60: 2000}),
        ([(0, "timeout"), (5, "1")], {60: 1000}),
        ([(0, "1"), (0, "2"), (0, None)], {0: 2000}),
    ],
)
def test_slot_uses_nearest_sample(spark, samples, by_slot):
    aligned_df = monitored(spark).minute_rows(
        history(spark, *((PING_A, *sample) for sample in samples))
    )
    assert to_mapping(aligned_df, "timestamp_ms", "response_time") == {
        (SLOT_TIMESTAMP + offset) * 1000: v for offset, v in by_slot.items()
    }


def test_grid_includes_hosts_without_samples_and_ongoing_outages(spark):
    samples_df = history(
        spark, (PING_A, -SLOT_TIMESTAMP, "9"), (PING_A, -119, "1"), (PING_A, 60, "2")
    )
    grid_df = monitored(spark).unbroken_minutes(
        samples_df, TimeRange(ago(seconds=630), AS_OF)
    )
    slots = [(SLOT_TIMESTAMP + 60 * minute) * 1000 for minute in range(-1, 10)]
    expected = dict.fromkeys(slots) | {slots[0]: 1000, slots[2]: 2000}
    assert (
        to_mapping(grid_df.filter("ip = '10.0.0.1'"), "timestamp_ms", "response_time")
        == expected
    )
    assert to_mapping(
        grid_df.filter("ip = '10.0.0.2'"), "timestamp_ms", "response_time"
    ) == dict.fromkeys(slots)


@pytest.mark.parametrize(
    ("seconds", "minutes"), [(0, 0), (59, 0), (60, 1), (86_400, 1440), (400_000, 6666)]
)
def test_grid_has_one_row_per_ip_and_minute(spark, seconds, minutes):
    time_range = TimeRange.before(ago(seconds=30), timedelta(seconds=seconds))
    rows = to_dicts(monitored(spark).unbroken_minutes(history(spark), time_range))
    assert (
        len(rows)
        == len({(row["ip"], row["timestamp_ms"]) for row in rows})
        == 2 * minutes
    )


def test_sync_defers_partial_rows_and_writes_no_duplicate_minutes(spark, index):
    hosts = monitored(spark)
    initial_samples = [
        (PING_A, 0, "1"),
        (CPU_A, 0, "50"),
        (PING_B, 0, "1"),
        (PING_A, 60, "1"),
        (CPU_A, 61, "101"),
    ]
    report = sync_metrics(hosts, history(spark, *initial_samples), index.path, AS_OF)
    assert (report.valid, report.invalid) == (
        {"response_time": 3, "cpu_load": 1},
        {"response_time": 0, "cpu_load": 1},
    )
    assert report.appended == 1

    files_before = list_data_files(index.path)
    assert (
        sync_metrics(
            hosts, history(spark, *initial_samples), index.path, AS_OF
        ).appended
        == 0
    )
    assert list_data_files(index.path) == files_before

    updated_df = history(spark, *initial_samples, (CPU_A, 60, "25"), (CPU_A, 0, "99"))
    assert (
        sync_metrics(
            hosts, updated_df, index.path, AS_OF + timedelta(seconds=7.5)
        ).appended
        == 1
    )
    assert sorted(to_mapping(index.read(), "timestamp_ms", "cpu_load").values()) == [
        0.25,
        0.5,
    ]
    assert (
        sync_metrics(
            hosts, updated_df, index.path, AS_OF, keep_partial_rows=True
        ).appended
        == 1
    )


def test_explicit_ip_list_skips_unknown_addresses(spark, index):
    samples_df = history(spark, (PING_A, 0, "1"), (CPU_A, 0, "50"), (PING_B, 0, "2"))
    sync_metrics(
        monitored(spark, ips=["10.0.0.2", "10.9.9.9"]), samples_df, index.path, AS_OF
    )
    assert to_mapping(index.read(), "ip", "response_time") == {"10.0.0.2": 2000}


def test_supports_custom_metrics(spark):
    hosts = monitored(
        spark, gauges=[Metric("fan_hz", ("fan",), 0, 9000, divisor=60, decimals=1)]
    )
    assert to_mapping(
        hosts.minute_rows(history(spark, (FAN_A, 0, "1000"))), "ip", "fan_hz"
    ) == {"10.0.0.1": 16.7}


def test_backfill_skips_minutes_already_stored_with_unaligned_timestamps(spark, index):
    index.append(
        table(
            spark,
            METRIC_INDEX_SCHEMA,
            [{"ip": "10.0.0.1", "timestamp_ms": (SLOT_TIMESTAMP + 29) * 1000 + 999}],
        )
    )
    hosts = monitored(spark)
    samples_df = history(spark, (PING_A, 1, "1"))
    assert [backfill_metrics(hosts, samples_df, index.path) for _ in range(2)] == [1, 0]


def test_backfill_tolerates_out_of_range_timestamps(spark, index, caplog):
    index.append(
        table(spark, METRIC_INDEX_SCHEMA, [{"ip": "10.0.0.1", "timestamp_ms": 2**62}])
    )
    samples_df = history(
        spark, (PING_A, 0, "1"), (PING_A, 2**62, "1"), (PING_A, -(2**62), "1")
    )
    assert backfill_metrics(monitored(spark), samples_df, index.path) == 1
    assert index.read().count() == 2 and "2 samples have a clock" in caplog.text


def test_loads_metric_files_and_quarantines_invalid_input(spark, index, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    row = ["10.0.0.1", "a", 1, 0.5, "high", None]
    (input_dir / "good.json").write_text(
        json.dumps([[1000, *row], [9000], ["5", *row], [4000, *row]], indent=1)
    )
    (input_dir / "none.json").write_text("[]")
    (input_dir / "cut.json").write_text("[[1000,")  # deliberately corrupted

    assert load_metric_files(spark, str(input_dir), index.path, AS_OF) == LoadReport(
        2, rejected_rows=2, broken_files=1
    )
    assert to_mapping(index.read(), "timestamp_ms", "memory_usage") == {
        to_epoch_ms(AS_OF) - 3000: None,
        to_epoch_ms(AS_OF): None,
    }
    quarantined = {
        (row["file"], row["row_pos"])
        for row in to_dicts(get_quarantine_table(index).read())
    }
    assert quarantined == {("good.json", 1), ("good.json", 2), ("cut.json", None)}
