"""Test metric lookup at alert time when the alerts are too large to broadcast. All data is synthetic."""

import re

from netlens.operators.lookup import BROADCAST_BYTES_SETTING, Lookup
from netlens.operators.metrics import metrics_at_alerts
from tests.support import configured, to_mapping, recorded_plans


def test_avoids_sort_merge_semi_join_and_alert_salting(spark):
    alerts = spark.range(300).selectExpr(
        "id AS alert_id",
        "'a' AS alert_name",
        "timestamp_seconds(id * 600) AS ts",
        "'x' client_ip",
        "'' server_ip",
    )
    samples = spark.range(3000).selectExpr(
        "1L AS hostid",
        "'cpu_load' AS metric",
        "1L AS itemid",
        "id * 60 + 30 AS clock",
        "double(id) AS value",
    )
    host_lookup = Lookup(
        spark.range(1).selectExpr("'x' AS ip", "1L AS hostid", "'h' AS hostname"),
        ["hostid"],
    )
    with configured(spark, {BROADCAST_BYTES_SETTING: "5000"}), recorded_plans(
        spark
    ) as plans:
        result = metrics_at_alerts(alerts, samples, host_lookup)
    assert not re.search(r"SortMergeJoin .*LeftSemi|_entry_salt", "".join(plans))
    assert to_mapping(result, "alert_id", "cpu_load") == {
        alert_id: alert_id * 10 for alert_id in range(300)
    }
