from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from netlens.functions.times import TimeRange
from netlens.jobs.index_maintenance import maintain_index
from netlens.plans import AS_OF
from netlens.plans.indexes import index_maintenance
from netlens.schemas import LONG, TIME, make_struct
from netlens.sources.index import Index
from netlens.sources.manifests import Manifest
from tests.plain import read_utc_rows
from tests.support import ago, to_multiset, table

INDEX_SCHEMA = make_struct(ts=TIME, id=LONG)
RETENTION = timedelta(days=2, hours=1)


def load(index, *hours_ago):
    rows = [
        {"id": hours, "ts": None if hours is None else ago(hours=hours)}
        for hours in hours_ago
    ]
    index.append(table(index.spark, INDEX_SCHEMA, rows).coalesce(1))


def run_maintenance(index):
    reports = maintain_index(index, AS_OF, RETENTION, rows_per_file=4)
    return [
        (
            report.state,
            report.rows_before,
            report.files_before,
            report.rows_after,
            len(report.retired),
        )
        for report in reports
    ]


def read_id_counts(index, time_range=None):
    return Counter(row.id for row in index.read(time_range).collect())


@pytest.fixture
def index(spark, tmp_path):
    index = Index.create(spark, str(tmp_path), INDEX_SCHEMA, "ts")
    for _ in range(3):
        load(index, 0, 2, 20, 49, 50, None)
    return index


def test_daily_partitions_are_expired_compacted_or_left_open(index, tmp_path):
    retained_counts = read_id_counts(index) - Counter({50: 3})
    open_reports = [("open", 3, 3, 3, 0)] * 2
    closed_reports = [
        ("expired", 3, 3, 0, 1),
        ("compacted", 3, 3, 3, 1),
        ("compacted", 6, 3, 6, 1),
    ]
    assert run_maintenance(index) == closed_reports + open_reports
    assert read_id_counts(index) == retained_counts and read_id_counts(
        index, TimeRange(ago(hours=60), ago(hours=10))
    ) == {20: 3, 49: 3}
    timestamps_per_file = [
        pq.read_table(path)["ts"].to_pylist()
        for path in tmp_path.glob("compacted-*/*/part-*")
    ]
    assert len(timestamps_per_file) == 3 and all(
        len(timestamps) <= 4 and timestamps == sorted(timestamps)
        for timestamps in timestamps_per_file
    )

    paths_before = set(tmp_path.rglob("*"))
    run_maintenance(index)
    assert set(tmp_path.rglob("*")) == paths_before

    load(index, 3, 51)
    assert read_id_counts(index) == retained_counts + Counter([3, 51])
    assert [report[-1] for report in run_maintenance(index)] == [1, 0, 2, 0, 0]
    assert read_id_counts(index) == retained_counts + Counter(
        [3]
    ) and paths_before <= set(tmp_path.rglob("*"))


def test_crash_before_or_during_commit_leaves_index_unchanged(
    index, tmp_path, monkeypatch
):
    def crash_during_commit(*_):
        (tmp_path / "_manifests").mkdir()
        (tmp_path / "_manifests" / "manifest-000000001.json").write_text(
            '{"deliberately cut'
        )
        raise KeyboardInterrupt

    counts_before = read_id_counts(index)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Manifest, "commit", crash_during_commit)
        run_maintenance(index)
    assert read_id_counts(index) == counts_before
    run_maintenance(index)
    assert read_id_counts(index) == counts_before - Counter({50: 3})


def test_summary_matches_source_table_counts(spark, any_data):
    partitions = defaultdict(list)
    expected = Counter()
    for table_name, id_column in (("alerts", "alert_id"), ("flows", "flow_id")):
        for row in read_utc_rows(any_data, table_name):
            partitions[table_name, row["ts"].date()].append((row["ts"], row[id_column]))
    for (table_name, day), rows in partitions.items():
        (timestamps, row_ids), age_days = zip(*rows), (AS_OF.date() - day).days
        stats_after = (
            (0, 0, None, None)
            if age_days > 14
            else (len(rows), len(set(row_ids)), min(timestamps), max(timestamps))
        )
        expected[
            table_name,
            day,
            "expired" if age_days > 14 else "compacted" if age_days > 0 else "open",
            len(rows),
            *stats_after,
        ] += 1
    assert to_multiset(index_maintenance(spark, any_data)) == expected
