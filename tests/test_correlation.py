"""Test correlation of intrusion events with flows and alerts close in time. All data is synthetic."""

from netlens.functions.times import to_epoch_ms
from netlens.operators.correlation import correlate_events
from netlens.schemas import LONG, TEXT, make_struct
from netlens.sources.tables import read_table
from tests.support import ago, to_multiset, recorded_plans, table, write_tables

EVENTS_SCHEMA = make_struct(timestamp_ms=LONG, client_ip=TEXT, server_ip=TEXT)
IP_PAIR = {"client_ip": "10.0.0.1", "server_ip": "10.0.0.2"}


def test_computes_counts_and_nearest_matches_with_one_scan_per_source(spark, tmp_path):
    id_offsets = ((9, 5), (4, 5), (4, 5), (None, 5), (6, -5), (1, 60), (2, -61))
    rows = [
        IP_PAIR
        | {
            "flow_id": n,
            "alert_id": n,
            "alert_name": f"rule {n}",
            "ts": ago(minutes=offset),
        }
        for n, offset in id_offsets
    ]
    data_dir = write_tables(tmp_path, flows=rows, alerts=rows[4:])
    events = table(
        spark, EVENTS_SCHEMA, [IP_PAIR | {"timestamp_ms": to_epoch_ms(ago())}]
    )
    with recorded_plans(spark) as plans:
        result = correlate_events(
            events,
            read_table(spark, data_dir, "flows"),
            read_table(spark, data_dir, "alerts"),
        )
        assert to_multiset(result.drop(*EVENTS_SCHEMA.names)) == {
            (5, 4, 2, 6, "rule 6"): 1
        }
    assert [
        "".join(plans).count(f"ReadSchema: struct<{name}")
        for name in ("flow_id", "alert_id")
    ] == [1, 1]
