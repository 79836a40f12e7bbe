"""Tests for event ingestion. All log lines, valid and malformed, are synthetic."""

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from netlens.functions.times import to_epoch_ms
from netlens.jobs.event_ingest import (
    IngestReport,
    IngestSettings,
    ingest_log,
    get_watermark_table,
    get_quarantine_table,
)
from netlens.operators import events
from netlens.operators.events import EVENT_INDEX_SCHEMA, EventRules
from netlens.plans import intrusion
from netlens.schemas import INT, LOG_LINES, LONG, TEXT, TIME, parse_fields, make_struct
from netlens.sources import event_log
from netlens.sources.index import Index, IndexNotFound
from netlens.sources.snapshots import SnapshotTable
from netlens.sources.tables import read_table
from tests.support import (
    ago,
    assert_tables_equal,
    to_multiset,
    list_data_files,
    to_dicts,
    run_reference_query,
    to_mapping,
    physical_plan,
    table,
)


def make_alert_json(seconds_ago, signature_id=1, **fields):
    timestamp = ago(seconds=seconds_ago).isoformat()
    event = {
        "timestamp": timestamp,
        "event_type": "alert",
        "alert": {"signature_id": signature_id},
    }
    return json.dumps(event | fields)


class IngestHarness:
    """Test helper that appends to per-sensor log files and ingests them into an index."""

    def __init__(self, spark, folder, schema=EVENT_INDEX_SCHEMA):
        self.spark, self.logs = spark, folder / "logs"
        self.index = Index.create(spark, str(folder / "index"), schema, "timestamp_ms")

    def log(self, sensor, *lines, name="events.json"):
        (self.logs / sensor).mkdir(parents=True, exist_ok=True)
        with open(self.logs / sensor / name, "a") as file:
            file.writelines(f"{line}\n" for line in lines)

    def ingest(self, **settings):
        return ingest_log(
            self.spark, IngestSettings(str(self.logs), self.index.path, **settings)
        )

    def signatures(self):
        return sorted(row.alert_signature_id for row in self.index.read().collect())

    def marks(self):
        return to_mapping(get_watermark_table(self.index).read(), "sensor", "mark")


@pytest.fixture
def site(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


def test_each_sensor_resumes_from_its_own_watermark(site, tmp_path):
    site.log(
        "a",
        make_alert_json(50, 1),
        make_alert_json(50, 1),
        make_alert_json(40, event_type="dns"),
        "",
        "{cut",
        "[]",
        make_alert_json(45, src_port="any"),
    )
    site.log("b", make_alert_json(90, 2))
    assert site.ingest() == IngestReport(processed=3, skipped=2, invalid=2, late=0)
    assert site.marks() == {"a": ago(seconds=40), "b": ago(seconds=90)}

    site.log("a", make_alert_json(40, 3), make_alert_json(39.999999, 4))
    site.log("b", make_alert_json(60, 5))
    quarantine = get_quarantine_table(site.spark, str(tmp_path / "quarantine"))
    assert site.ingest(quarantine_path=quarantine.path) == IngestReport(
        processed=2, skipped=6, invalid=2, late=4
    )
    reasons = {row.reason for row in quarantine.read().collect()}
    assert reasons == {"other_type", "malformed", "not_object", "bad_port"}

    files_before = list_data_files(f"{site.index.path}/period_start=2025-03-10")
    assert (
        site.ingest().processed == 0
        and list_data_files(f"{site.index.path}/period_start=2025-03-10")
        == files_before
    )
    assert site.signatures() == [1, 1, 2, 4, 5]


def test_incremental_run_reads_only_new_and_appended_files(site):
    site.log("a b", make_alert_json(50, 1), name="old [1].json")
    site.log("a b", make_alert_json(40, 2), name="growing 100%.json")
    site.ingest()

    # Change the file's content but preserve its size and mtime to detect whether it is re-read.
    old_log = site.logs / "a b" / "old [1].json"
    mtime_ns = old_log.stat().st_mtime_ns
    old_log.write_text(f"{make_alert_json(10, 9)}\n")
    os.utime(old_log, ns=(mtime_ns, mtime_ns))
    assert site.ingest() == IngestReport(processed=0, skipped=0, invalid=0, late=0)

    site.log("a b", make_alert_json(30, 3), name="growing 100%.json")
    site.log("c", make_alert_json(20, 4))
    assert site.ingest() == IngestReport(processed=2, skipped=1, invalid=0, late=1)
    assert site.signatures() == [1, 2, 3, 4]


def test_quarantine_retains_lines_across_log_rotation_without_duplicates(
    site, tmp_path
):
    quarantine = get_quarantine_table(site.spark, str(tmp_path / "quarantine"))
    dns_line = make_alert_json(40, event_type="dns")
    site.log("a", "{cut", dns_line)
    site.ingest(quarantine_path=quarantine.path)
    site.log("a", "[]")
    (site.logs / "a" / "events.json").rename(site.logs / "a" / "events.1.json")
    site.ingest(quarantine_path=quarantine.path)
    (site.logs / "a" / "events.1.json").write_text("{cut again")
    site.ingest(quarantine_path=quarantine.path)
    expected = {
        "{cut": "malformed",
        dns_line: "other_type",
        "[]": "not_object",
        "{cut again": "malformed",
    }
    assert to_mapping(quarantine.read(), "line", "reason") == expected


def test_quarantine_preserves_repeated_lines_and_exact_sensor_name(site, tmp_path):
    quarantine = get_quarantine_table(site.spark, str(tmp_path / "quarantine"))
    sensor = "site b+ż 50%20"
    site.log(sensor, make_alert_json(50), *["{cut"] * 3, name="day 1.json")
    site.ingest(quarantine_path=quarantine.path)
    site.log(sensor, "{cut", name="day 1.json")
    site.log(sensor, make_alert_json(40), *["{cut"] * 2, name="day 2.json")
    site.ingest(quarantine_path=quarantine.path)
    assert to_multiset(quarantine.read().select("sensor", "log_file")) == {
        (sensor, "day 1.json"): 4,
        (sensor, "day 2.json"): 2,
    }
    assert site.marks() == {sensor: ago(seconds=40)}


def test_backlog_is_read_in_batches_using_initial_watermarks(site, monkeypatch):
    monkeypatch.setattr(event_log, "_PATHS_PER_PORTION", 4)
    site.log("a", make_alert_json(100, 0))
    site.ingest()
    for i in range(1, 13):
        site.log(
            "a",
            make_alert_json(i, i),
            make_alert_json(50, 50),
            name=f"rotated-{i}.json",
        )
    assert site.ingest() == IngestReport(processed=24, skipped=0, invalid=0, late=0)
    assert site.signatures() == [*range(13), *[50] * 12]


def test_watermark_does_not_regress_after_log_rotation(site):
    site.log("a", make_alert_json(10))
    site.ingest()
    (site.logs / "a" / "events.json").write_text(make_alert_json(500))
    site.ingest()
    assert site.marks() == {"a": ago(seconds=10)}


def test_crash_before_watermark_commit_does_not_lose_or_duplicate_rows(
    site, monkeypatch
):
    def simulate_crash(*_):
        raise KeyboardInterrupt

    site.log("a", make_alert_json(60, 1))
    site.ingest()
    site.log("a", make_alert_json(50, 2), make_alert_json(50, 2))
    site.log("new", make_alert_json(70, 3))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SnapshotTable, "replace", simulate_crash)
        site.ingest()
    site.log("a", make_alert_json(50, 2), make_alert_json(55, 4))
    site.ingest()
    assert site.signatures() == [1, 2, 2, 2, 3, 4]


def test_index_schema_determines_output_columns(spark, tmp_path):
    site = IngestHarness(
        spark,
        tmp_path,
        make_struct(
            vlan=INT, timestamp_ms=LONG, server_ip=TEXT, src_port=INT, host=TEXT
        ),
    )
    site.log(
        "a",
        make_alert_json(
            2, vlan=7, host="probe", src_ip="10.0.0.1", src_port=0, dest_port=9
        ),
        make_alert_json(1, vlan=0, host=""),
    )
    site.ingest()
    rows = site.index.read().orderBy("timestamp_ms").drop("timestamp_ms").collect()
    assert [tuple(row) for row in rows] == [
        (7, "10.0.0.1", 0, "probe"),
        (None, None, None, None),
    ]


def test_only_ip4_fields_are_validated_as_ip_addresses(spark, tmp_path):
    fields = "timestamp_ms bigint, src_ip string, dest_ip ip4, client_ip string, relay ip4, note string, proto string"
    site = IngestHarness(spark, tmp_path, parse_fields(fields))
    site.log(
        "a",
        make_alert_json(
            3,
            src_ip="::1",
            dest_ip="::2",
            relay="10.0.0.3",
            note='say "5"',
            proto="tcp",
        ),
    )
    site.log(
        "a",
        make_alert_json(
            2, src_ip="", dest_ip="10.0.0.2", dest_port=1, relay="10.0.0.03", note=""
        ),
    )
    site.log(
        "a",
        make_alert_json(
            1, src_ip=5, dest_ip="10.0.0", dest_port=1, relay=7, note={"not": "text"}
        ),
    )
    site.ingest(actions={"proto": F.upper})
    assert [
        tuple(row)
        for row in site.index.read()
        .orderBy("timestamp_ms")
        .drop("timestamp_ms")
        .collect()
    ] == [
        ("::1", None, "::1", "10.0.0.3", 'say "5"', "TCP"),
        ("", "10.0.0.2", "10.0.0.2", None, None, None),
        (None, None, None, None, None, None),
    ]


def test_custom_index_includes_standard_and_extra_event_types(spark, any_data):
    custom_df = intrusion.ids_custom_index_ingest(spark, any_data)
    shared_cols = [
        "line_no",
        "sensor",
        "timestamp_ms",
        "event_type",
        "src_port",
        "dest_ip",
        "dest_port",
        "event_signature",
    ]
    is_standard = F.col("event_type").isin(*events.KEYED_TYPES)
    assert_tables_equal(
        custom_df.filter(is_standard).select(shared_cols),
        run_reference_query("ids_ingest", any_data).select(shared_cols),
    )

    expected = Counter()
    for row in to_dicts(run_reference_query("ids_rejected_lines", any_data)):
        event = defaultdict(
            lambda: None,
            json.loads(row["line"]) if row["reason"] == "other_type" else {},
        )
        has_valid_ports = all(
            type(event[port]) in (int, type(None)) for port in ("src_port", "dest_port")
        )
        if event["event_type"] in ("dns", "tls", "flow") and has_valid_ports:
            string_fields = {
                name: value for name, value in event.items() if isinstance(value, str)
            }
            src_ip = string_fields.get("src_ip")
            payload = string_fields.get("payload_printable")
            expected[row["line_no"], src_ip, payload or None, None] += 1
    assert (
        to_multiset(
            custom_df.filter(~is_standard).select(
                "line_no", "src_ip", "payload_printable", "event_signature"
            )
        )
        == expected
    )


def test_fails_fast_on_invalid_settings_or_missing_index(spark, tmp_path):
    with pytest.raises(ValueError, match="log_path"):
        IngestSettings("", "index")
    for event_types in ((), "alert"):
        with pytest.raises(ValueError):
            EventRules(event_types)
    with pytest.raises(IndexNotFound):
        ingest_log(spark, IngestSettings(str(tmp_path), str(tmp_path / "absent")))


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        (EventRules(), [0, 1, 2]),
        (EventRules(alert_deny=[1], anomaly_deny=["odd"]), [1]),
        (EventRules(alert_allow=[1], alert_deny=[1], anomaly_allow=["other"]), [0]),
        (EventRules(["dns", "anomaly"], alert_allow=[9]), [2, 3]),
    ],
)
def test_allowlist_takes_precedence_over_denylist(spark, rules, kept):
    anomaly = make_alert_json(1, event_type="anomaly", anomaly={"event": "odd"})
    lines = [
        make_alert_json(1, 1),
        make_alert_json(1, 2),
        anomaly,
        make_alert_json(1, event_type="dns"),
    ]
    lines_df = table(
        spark, LOG_LINES, ({"line_no": n, "line": line} for n, line in enumerate(lines))
    )
    assert (
        sorted(row.line_no for row in events.ingest_events(lines_df, rules).collect())
        == kept
    )


def test_actions_transform_individual_columns(spark):
    validated_df = events.parse_and_validate_lines(
        table(spark, LOG_LINES, [{"line": make_alert_json(1, proto="tcp")}])
    )
    assert (
        events.flatten_events(validated_df, actions={"proto": F.upper}).first().proto
        == "TCP"
    )


@pytest.mark.parametrize(
    ("kind", "value"), [(LONG, to_epoch_ms(ago(seconds=1))), (TIME, ago(seconds=1))]
)
def test_event_time_is_converted_to_timestamp_field_type(spark, kind, value):
    events_df = events.ingest_events(
        table(spark, LOG_LINES, [{"line": make_alert_json(1)}]),
        target=make_struct(timestamp=kind),
    )
    assert to_dicts(events_df) == [{"timestamp": value}]


def test_lines_are_parsed_once_without_shuffle(spark, sample_data):
    plan = physical_plan(
        events.ingest_events(read_table(spark, sample_data, "ids_log")).filter(
            "src_port > 0"
        )
    )
    assert plan.count("from_json(StructField(values") == 1 and "Exchange" not in plan


def test_exported_batches_round_trip_to_index_rows(spark, any_data):
    expected = defaultdict(list)
    for row in to_dicts(
        run_reference_query("ids_ingest", any_data)
        .sort_by("line_no")
        .sort_by("timestamp_ms")
    ):
        del row["line_no"]
        expected[row.pop("sensor")].append(row)
    batches = to_dicts(intrusion.ids_export_batches(spark, any_data))
    assert sorted((batch["sensor"], batch["batch_no"]) for batch in batches) == sorted(
        (sensor, start // 500)
        for sensor, rows in expected.items()
        for start in range(0, len(rows), 500)
    )
    for batch in batches:
        rows = expected[batch["sensor"]][batch["batch_no"] * 500 :][:500]
        assert json.loads(batch["body"]) == {
            "columns": list(rows[0]),
            "indexName": "ids_events",
            "sortTimestamp": True,
            "rows": [list(row.values()) for row in rows],
        }
        summary = batch["row_count"], batch["first_ms"], batch["last_ms"]
        assert summary == (len(rows), rows[0]["timestamp_ms"], rows[-1]["timestamp_ms"])
