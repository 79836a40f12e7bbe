"""Run each CLI command end to end to check that its options are passed to the job."""

import shutil

import pytest

from netlens.cli import main, parse_arguments
from netlens.operators.incident_spans import extract_status_changes
from netlens.operators.related import alert_seeds
from netlens.sources.index import Index
from netlens.sources.snapshots import SnapshotTable
from netlens.sources.tables import read_table
from tests.support import assert_tables_equal, list_data_files, read_rows

NOW_ARGS = "--now 2025-03-10T01:00"
SAMPLES_ARGS = "--arrivals {work}/mon_history"
STREAM_ARGS = "--checkpoint {work}/checkpoint --until-done"


@pytest.fixture
def run(spark, awkward_data, tmp_path):
    for name in ("alerts", "flows", "mon_history"):
        (tmp_path / name).mkdir()
        shutil.copy(f"{awkward_data}/{name}.parquet", tmp_path / name)
    (tmp_path / "logs" / "sensor").mkdir(parents=True)
    lines = (row["line"] for row in read_rows(awkward_data, "ids_log"))
    (tmp_path / "logs" / "sensor" / "0.json").write_text(
        "\n".join(lines), encoding="utf-8"
    )
    (tmp_path / "rows").mkdir()
    (tmp_path / "rows" / "0.json").write_text('[[1, "10.0.0.1", "a", 1, 1, 1, 1]]')
    return lambda command: main(
        command.format(data=awkward_data, work=tmp_path, out=tmp_path / "out").split()
    )


@pytest.mark.parametrize(
    ("fields", "command"),
    [
        (
            "events",
            "ingest-events --log {work}/logs --alert-deny 1 2 --event-types alert",
        ),
        ("events", f"stream-events --log {{work}}/logs {STREAM_ARGS}"),
        (
            "metrics",
            f"sync-metrics --data {{data}} {NOW_ARGS} --period 60 --keep-partial-rows",
        ),
        ("metrics", "backfill-metrics --data {data} --ips 10.0.0.1 10.0.0.2"),
        (
            "followed-events",
            "follow-log --log {work}/logs --state {work}/state --files *.json --once",
        ),
        (
            "metrics",
            f"stream-settled-metrics --data {{data}} {SAMPLES_ARGS} --late {{work}}/late {STREAM_ARGS}",
        ),
        ("flows", "append-index --rows {work}/flows"),
        ("metrics", "load-metrics --folder {work}/rows --now now"),
    ],
)
def test_command_populates_index(spark, run, tmp_path, fields, command):
    run(f"create-index --index {{out}} --fields {fields}")
    run(command + " --index {out}")
    assert Index.open(spark, str(tmp_path / "out")).read().count() > 0


@pytest.mark.parametrize(
    "command",
    [
        "sync-inventory --data {data} --lookup {out}",
        f"sync-incidents --data {{data}} --store {{out}} --project OPS {NOW_ARGS} --lookback 60",
        "queue-alerts --data {data} --out {out} --base-url https://other.example/?q=",
        "queue-cards --data {data} --out {out} --set-aside {work}/broken",
        "triage-alerts --data {data} --out {out} --model {work}/model --since 2025-03-10",
        "label-servers --data {data} --out {out} --model {work}/roles.json",
        f"estimate-peers --data {{data}} --out {{out}} --sketches {{work}}/sketches {NOW_ARGS} --days 2",
        f"poll-hosts --data {{data}} --out {{out}} {NOW_ARGS} --ips 10.0.0.1 --alerts-lookback 60",
        f"poll-hosts --data {{data}} --out {{out}} {NOW_ARGS} --alert-names A B --server-only --ephemeral-ports",
        f"refresh-problems --data {{data}} --out {{out}} {NOW_ARGS}",
        f"query ids_top_signatures --data {{data}} --out {{out}} {NOW_ARGS}",
        f"stream-event-counts --log {{work}}/logs --out {{out}} {STREAM_ARGS} --lateness 60",
        f"stream-metrics --data {{data}} --arrivals {{work}}/mon_history --out {{out}} {STREAM_ARGS} --lateness 60",
        f"stream-alert-levels --data {{data}} --arrivals {{work}}/alerts --out {{out}} {STREAM_ARGS}",
        f"stream-connections --data {{data}} --arrivals {{work}}/flows --out {{out}} {STREAM_ARGS}",
        f"stream-incidents --data {{data}} --arrivals {{work}}/alerts --store {{out}} {STREAM_ARGS}",
    ],
    ids=lambda command: command.split()[0],
)
def test_command_writes_table(run, tmp_path, command):
    run(command)
    assert list_data_files(tmp_path / "out")


def test_flow_streams_read_published_lookups(run, tmp_path):
    flow_args = "--arrivals {work}/flows --versions {work}/versions --until-done"
    run("publish-lookup --data {data} --versions {work}/versions")
    run(
        f"stream-flow-labels {flow_args} --out {{work}}/labelled --checkpoint {{work}}/first"
    )
    run(
        f"stream-peer-polls {flow_args} --data {{data}} --out {{out}} --checkpoint {{work}}/second --poll-interval 15"
    )
    assert list_data_files(tmp_path / "labelled") and list_data_files(tmp_path / "out")


def test_service_history_and_address_timeline_are_queryable(spark, run, tmp_path):
    run(
        f"stream-services --arrivals {{work}}/flows --service-history {{work}}/history {STREAM_ARGS}"
    )
    run(
        f"list-services --data {{data}} --service-history {{work}}/history --ips 10.0.0.1 {NOW_ARGS} --out {{work}}/ports"
    )
    run(
        f"file-by-address --data {{data}} --index {{work}}/timeline {NOW_ARGS} --lookback 60"
    )
    run(
        f"look-up-address --index {{work}}/timeline --ips 10.0.0.1 {NOW_ARGS} --out {{out}}"
    )
    assert 80 in spark.read.parquet(str(tmp_path / "ports")).first().ports
    assert {
        row.source for row in spark.read.parquet(str(tmp_path / "out")).collect()
    } == {"flow", "alert"}


def test_commands_accept_status_changes_and_seeds(spark, awkward_data, run, tmp_path):
    extract_status_changes(read_table(spark, awkward_data, "incidents")).write.parquet(
        str(tmp_path / "changes")
    )
    alert_seeds(read_table(spark, awkward_data, "alerts")).write.parquet(
        str(tmp_path / "seeds")
    )
    run(
        f"stream-tracked-incidents --arrivals {{work}}/alerts --changes {{work}}/changes --store {{work}}/it {STREAM_ARGS}"
    )
    run(
        "list-related-alerts --data {data} --seeds {work}/seeds --key seed_id --out {out}"
    )
    assert list_data_files(tmp_path / "it" / "outbox") and list_data_files(
        tmp_path / "out"
    )


def test_cursor_and_offset_pagination_return_same_second_page(
    spark, run, tmp_path, capsys
):
    run("create-index --index {out} --fields flows")
    run("append-index --rows {work}/flows --index {out}")
    run("fetch-page --index {out} --limit 20 --out {work}/first")
    run(
        f"fetch-page --index {{out}} --limit 20 --out {{work}}/second --cursor {capsys.readouterr().out}"
    )
    run(
        "fetch-offset --index {out} --limit 20 --offset 20 --result {work}/result --out {work}/skipped"
    )
    next_cursor, total = capsys.readouterr().out.split()
    assert next_cursor.count(":") == 2 and total == "900"
    cursor_page, offset_page = (
        spark.read.parquet(str(tmp_path / name)) for name in ("second", "skipped")
    )
    assert_tables_equal(cursor_page.drop("page_pos"), offset_page.drop("row_pos"))


def test_maintain_index_prints_deletable_partitions(spark, run, tmp_path, capsys):
    run("create-index --index {out} --fields flows")
    run("append-index --rows {work}/flows --index {out}")
    for _ in range(2):
        run(f"maintain-index --index {{out}} {NOW_ARGS} --retention-days 1")
        assert (
            f"{tmp_path}/out/period_start=2025-03-09" in capsys.readouterr().out.split()
        )


def test_sync_ipam_applies_filter_flags(spark, run, tmp_path):
    flags = (
        "--no-dhcp --offline --exclude-prefixes temp retired --excluded {work}/excluded"
    )
    run("sync-ipam --sources {data} --own-ranks --lookup {out} " + flags)
    assert SnapshotTable(spark, str(tmp_path / "excluded")).read().count() > 0
    lookup = SnapshotTable(spark, str(tmp_path / "out")).read()
    assert lookup.count() > 0 == lookup.filter("description LIKE 'retired%'").count()


def test_reports_read_ingested_index(spark, run, tmp_path):
    run("create-index --index {work}/index --fields events")
    run("ingest-events --log {work}/logs --index {work}/index")
    run(
        f"refresh-dashboard --index {{work}}/index --out {{out}} {NOW_ARGS} --bucket 60"
    )
    run(f"export-events --index {{work}}/index --out {{work}}/export {NOW_ARGS}")
    buckets = (
        SnapshotTable(spark, str(tmp_path / "out" / "events_over_time"))
        .read()
        .collect()
    )
    documents = spark.read.json(str(tmp_path / "export")).collect()
    assert (
        sum(bucket.events for bucket in buckets)
        == sum(document.row_count for document in documents)
        > 0
    )


def test_lookup_export_import_round_trip(spark, run, tmp_path):
    run("sync-ipam --sources {data} --own-ranks --lookup {out}")
    run("export-lookup --lookup {out} --files {work}/files --form document")
    run(
        "import-lookup --lookup {work}/subnet_lookup.parquet --files {work}/files --form document"
    )
    synced = SnapshotTable(spark, str(tmp_path / "out")).read()
    assert_tables_equal(
        read_table(spark, str(tmp_path), "subnet_lookup").drop("row_no"),
        synced.drop("row_no"),
    )


def test_parses_options_from_file(tmp_path):
    (tmp_path / "site.args").write_text(
        "--log=logs\n--index=index\n--alert-deny\n7\n8\n"
    )
    assert parse_arguments(
        ["ingest-events", f"@{tmp_path / 'site.args'}"]
    ).alert_deny == [7, 8]
    with pytest.raises(SystemExit):
        parse_arguments(["ingest-events", "--log", "logs"])
