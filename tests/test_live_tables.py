"""Tests for reading the latest rows of a table maintained by a streaming query."""

from netlens.schemas import LONG, TEXT, TIME, make_struct
from netlens.streaming import running
from netlens.streaming.running import LiveTable, StreamSettings
from tests.support import ago, to_mapping, table

COUNTS_SCHEMA = make_struct(host=TEXT, time=TIME, total=LONG)


def test_read_deduplicates_only_updated_or_replayed_hours(spark, tmp_path, monkeypatch):
    live_table = LiveTable(spark, str(tmp_path / "live"), ["host", "time"])
    settings = StreamSettings(str(tmp_path))
    live_table.prepare(COUNTS_SCHEMA, settings)
    assert live_table.read().collect() == []
    for batch_id, hours in ((0, range(10)), (1, [3, 10]), (2, [11]), (2, [11])):
        rows = (
            {"host": "a", "time": ago(hours=hour), "total": batch_id} for hour in hours
        )
        live_table.store(table(spark, COUNTS_SCHEMA, rows), batch_id, settings)
    dedup_input_counts = []
    original_last_per_key = running.last_per_key

    def spy_last_per_key(df, *args):
        dedup_input_counts.append(df.count())
        return original_last_per_key(df, *args)

    monkeypatch.setattr(running, "last_per_key", spy_last_per_key)
    expected = {
        ago(hours=hour): {3: 1, 10: 1, 11: 2}.get(hour, 0) for hour in range(12)
    }
    assert to_mapping(
        live_table.read(), "time", "total"
    ) == expected and dedup_input_counts == [4]
    live_table.compact(ago(days=-2), unsettled=1)
    assert to_mapping(live_table.read(), "time", "total") == expected
