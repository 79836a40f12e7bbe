import json
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netlens import workspace
from netlens.functions.times import TimeRange
from netlens.schemas import INT, LONG, TEXT, TIME, make_struct
from netlens.sources.index import Index, IndexNotFound
from netlens.sources.ledger import Ledger
from netlens.sources.lookup_files import (
    CSV,
    DOCUMENT,
    FORMATS,
    LookupExport,
    read_lookup,
)
from netlens.sources.snapshots import EmptySnapshot, SnapshotTable
from tests.support import ago, to_multiset, list_data_files, to_dicts, table

INDEX_SCHEMA = make_struct(ts=TIME, id=LONG, note=TEXT)


def inject_failure(df):
    """Return a copy of the DataFrame that raises an error when evaluated."""
    return df.withColumn(
        df.columns[0], F.coalesce(F.raise_error("lost the source"), df.columns[0])
    )


def test_index_append_conforms_schema_sorts_and_partitions_by_period(spark, tmp_path):
    index = Index.create(spark, str(tmp_path), INDEX_SCHEMA, "ts", "weekly")
    rows = [
        {"id": n, "extra": "x", "ts": ago(hours=hours)}
        for n, hours in enumerate([0, 200, 2, 1, 100, 3] * 4)
    ]
    assert (
        index.append(
            table(spark, make_struct(id=INT, extra=TEXT, ts=TIME), rows).coalesce(1)
        )
        == 24
    )
    assert index.read().dtypes == [
        ("ts", "timestamp"),
        ("id", "bigint"),
        ("note", "string"),
    ]
    times_by_week = {
        path.parent.name: pq.read_table(path)["ts"].to_pylist()
        for path in list_data_files(tmp_path)
    }
    row_counts = {
        name.removeprefix("period_start="): len(times)
        for name, times in times_by_week.items()
    }
    assert row_counts == {"2025-02-24": 4, "2025-03-03": 12, "2025-03-10": 8}
    assert all(times == sorted(times) for times in times_by_week.values())
    assert index.read(TimeRange(ago(hours=100), ago(hours=2))).count() == 8
    assert index.read(TimeRange(ago(days=90), ago(days=60))).count() == 0


def test_empty_append_writes_nothing(spark, tmp_path):
    index = Index.create(spark, str(tmp_path), INDEX_SCHEMA, "ts")
    paths_before = set(tmp_path.rglob("*"))
    assert index.append(table(spark, INDEX_SCHEMA, [])) == 0
    assert (
        set(tmp_path.rglob("*")) == paths_before
        and index.is_empty()
        and index.read().count() == 0
    )


def test_time_range_read_prunes_partitions(spark, tmp_path):
    index = Index.create(spark, str(tmp_path), INDEX_SCHEMA, "ts")
    index.append(
        table(
            spark,
            INDEX_SCHEMA,
            [{"id": hours, "ts": ago(hours=hours)} for hours in (0, 1, 2, 25, 26)],
        )
    )
    for path in list_data_files(tmp_path) - list_data_files(
        tmp_path / "period_start=2025-03-09"
    ):
        path.write_text(
            "deliberately corrupted, so that opening it would fail the test"
        )
    assert sorted(
        row.id
        for row in index.read(
            TimeRange.before(ago(hours=1), timedelta(days=1))
        ).collect()
    ) == [2, 25]


def test_index_definition_is_persisted_and_immutable(spark, tmp_path):
    with pytest.raises(IndexNotFound):
        Index.open(spark, str(tmp_path))
    created = Index.create(spark, str(tmp_path), INDEX_SCHEMA, "ts")
    assert (
        Index.open(spark, str(tmp_path))
        == Index.create(spark, str(tmp_path), INDEX_SCHEMA, "ts")
        == created
    )
    for time_field, rotation in (("ts", "weekly"), ("note", "daily"), ("ts", "hourly")):
        with pytest.raises(ValueError):
            Index.create(spark, str(tmp_path), INDEX_SCHEMA, time_field, rotation)


def test_snapshot_is_replaced_only_when_changed(spark, tmp_path):
    def make_df(*notes):
        return table(spark, make_struct(note=TEXT), ({"note": note} for note in notes))

    snapshot = SnapshotTable(spark, str(tmp_path / "lookup"))
    assert snapshot.read(INDEX_SCHEMA).count() == 0
    assert snapshot.replace_if_changed(make_df("a", None, "b")) == "created"
    files_before = list_data_files(tmp_path)
    assert (
        snapshot.replace_if_changed(make_df("b", "a", None)) == "unchanged"
        and list_data_files(tmp_path) == files_before
    )
    assert snapshot.replace_if_changed(make_df("b", "a", None, "a")) == "replaced"
    assert (
        snapshot.replace_if_changed(make_df("b", "a", None, "a").toDF("renamed"))
        == "replaced"
    )
    with pytest.raises(EmptySnapshot):
        snapshot.replace_if_changed(make_df())
    assert snapshot.replace_if_changed(make_df(), allow_empty=True) == "replaced"


def test_interrupted_replace_preserves_previous_snapshot(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path))
    snapshot.replace(spark.range(3))
    with pytest.raises(Exception, match="lost the source"):
        snapshot.replace(inject_failure(spark.range(5)))
    snapshot.replace(spark.range(7))
    Path(snapshot.current_folder(), "_SUCCESS").unlink()
    assert snapshot.read(INDEX_SCHEMA).count() == 3
    snapshot.replace(snapshot.read(INDEX_SCHEMA).union(spark.range(1)))
    assert snapshot.read(INDEX_SCHEMA).count() == 4


def test_existing_parquet_table_is_used_as_initial_snapshot(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path / "lookup"))
    spark.range(3).write.parquet(snapshot.path)
    snapshot.replace(snapshot.read().union(spark.range(1)))
    assert snapshot.read().count() == 4
    Path(snapshot.current_folder(), "_SUCCESS").unlink()
    assert snapshot.read().count() == 3


def test_ledger_appends_only_new_keys(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"), make_struct(id=LONG), ["id"])
    assert [ledger.append_missing(spark.range(size)) for size in (0, 3, 3, 5)] == [
        0,
        3,
        0,
        2,
    ]
    assert to_multiset(ledger.read()) == to_multiset(spark.range(5))


def test_staged_files_from_aborted_write_are_never_committed(spark, tmp_path):
    spark.range(3).write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_202503100100_0001_m_000000")
    )
    ledger = Ledger(spark, str(tmp_path), make_struct(id=LONG), ["id"])
    ledger.append_missing(spark.range(5))
    assert to_multiset(ledger.read()) == to_multiset(spark.range(5))


@settings(max_examples=2)
@given(st.lists(st.text(), min_size=40, max_size=60))
def test_lookup_file_round_trip_preserves_row_order(spark, tmp_path_factory, texts):
    texts = [
        *texts,
        None,
        "",
        " a ",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        "\r\n",
        "\r",
        "a\n\nb",
        "#x",
        "\0",
    ]
    texts += ["\N{ZERO WIDTH NO-BREAK SPACE}a", "x" * 70_000]
    rows = [
        {"row_no": n * 5, "cidr": text, "name": texts[-n]}
        for n, text in enumerate(texts)
    ]
    lookup_df = table(
        spark, make_struct(row_no=LONG, cidr=TEXT, name=TEXT), reversed(rows)
    )
    export = LookupExport(lookup_df, "test", ["cidr", "name"], rows_per_part=5)
    for file_format in FORMATS:
        path = str(tmp_path_factory.mktemp(file_format) / "lookup")
        export.write(path, file_format)
        assert len(list_data_files(path)) == -(-len(rows) // 5)
        loaded_df = read_lookup(spark, path, file_format, ["cidr", "name"]).orderBy(
            "row_pos"
        )
        expected = [
            {"row_pos": n, "cidr": row["cidr"] or "", "name": row["name"] or ""}
            for n, row in enumerate(rows)
        ]
        assert to_dicts(loaded_df) == expected


def test_external_lookup_files_are_read_by_column_name(spark, tmp_path):
    document = {
        "config": {},
        "file": {"columns": ["name", "other", "cidr"], "rows": [["a", 1, "x"], ["b"]]},
    }
    (tmp_path / "one.json").write_text(json.dumps(document, indent=2))
    (tmp_path / "one.csv").write_bytes(b"cidr,name\r\nx,a\r\n,b\r\n")
    expected = {(0, "x", "a"): 1, (1, "", "b"): 1}
    assert (
        to_multiset(
            read_lookup(spark, str(tmp_path / "one.json"), DOCUMENT, ["cidr", "name"])
        )
        == expected
    )
    assert (
        to_multiset(
            read_lookup(
                spark, str(tmp_path / "one.csv"), CSV, ["cidr", "name"], line_end="\r\n"
            )
        )
        == expected
    )
    with pytest.raises(Exception, match="header"):
        read_lookup(
            spark, str(tmp_path / "one.csv"), CSV, ["name", "cidr"], line_end="\r\n"
        )


@pytest.mark.parametrize("form", FORMATS)
def test_missing_lookup_returns_empty_dataframe(spark, tmp_path, form):
    loaded_df = read_lookup(spark, str(tmp_path / "absent"), form, ["cidr"])
    assert loaded_df.columns == ["row_pos", "cidr"] and loaded_df.count() == 0


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in workspace.write_through(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    spark_stub = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark_stub)
