from datetime import timedelta

import pytest

from netlens.jobs.host_poll import poll_hosts, refresh_problems
from netlens.operators import checks
from netlens.operators.scorecard import OVERRIDE_SCHEMA, CheckOptions, Lookbacks
from netlens.plans import AS_OF
from netlens.schemas import ALERTS, FLOWS, LOOKUP_ROWS, TEXT, make_struct
from netlens.sources.index import Index
from netlens.sources.stored_lookups import applications
from netlens.sources.tables import table_path
from tests.support import (
    ago,
    to_multiset,
    list_data_files,
    to_mapping,
    table,
    write_tables,
)

HOST = "10.0.0.5"


@pytest.fixture(scope="module")
def hosts(spark):
    return checks.build_host_lookup(table(spark, make_struct(ip=TEXT), [{"ip": HOST}]))


def make_alert_rows(*groups, side="server_ip"):
    """Build alert rows timestamped ten minutes ago from (name, severity, count) tuples."""
    rows = [
        {"alert_name": name, "severity": severity}
        for name, severity, count in groups
        for _ in range(count)
    ]
    return [
        row | {"alert_id": n, "ts": ago(minutes=10), side: HOST}
        for n, row in enumerate(rows)
    ]


def alerts(spark, *groups, side="server_ip"):
    return table(spark, ALERTS, make_alert_rows(*groups, side=side))


def get_severity_summary(alerts_df, hosts):
    recent_df = checks.filter_to_poll_window(alerts_df, AS_OF, checks.ALERT_LOOKBACK)
    return checks.severity_summary(checks.alert_breakdown(recent_df, hosts)).first()


def test_summary_sorts_severities_by_name_and_groups_by_count(spark, hosts):
    summary = get_severity_summary(
        alerts(spark, ("Rare", "medium", 1), ("Common", "Medium", 7), (None, None, 2)),
        hosts,
    )
    assert (summary.total, summary.severity_medium, summary.severity_high) == (10, 8, 0)
    groups = "Common [Medium]: 7 | Unknown [?]: 2 | Rare [Medium]: 1"
    assert summary.message == f"Total: 10 | Medium: 8, Unknown: 2 | {groups}"


def test_summary_aggregates_two_medium_severity_rules(spark, hosts):
    counts = {"Unauthorized LLMNR/NetBIOS Activity": 1, "Only SYN Client TCP Flag": 7}
    alerts_df = alerts(
        spark, *((name, "Medium", count) for name, count in counts.items())
    )
    groups = "Only SYN Client TCP Flag [Medium]: 7 | Unauthorized LLMNR/NetBIOS Activity [Medium]: 1"
    assert get_severity_summary(alerts_df, hosts)[2:] == (
        8,
        0,
        0,
        8,
        0,
        0,
        f"Total: 8 | Medium: 8 | {groups}",
    )


def test_summary_counts_only_top_100_groups(spark, hosts):
    summary = get_severity_summary(
        alerts(
            spark,
            *((f"rule {n}", "Low", 2) for n in range(100)),
            ("rare", "Critical", 1),
        ),
        hosts,
    )
    assert (summary.total, summary.severity_critical) == (200, 0)


def test_client_side_alerts_can_be_excluded(spark, hosts):
    recent_df = checks.filter_to_poll_window(
        alerts(spark, ("Vertical Scan", "Low", 2), side="client_ip"),
        AS_OF,
        checks.ALERT_LOOKBACK,
    )
    assert checks.count_alerts_by_rule(recent_df, hosts).first().total == 2
    assert (
        checks.count_alerts_by_rule(recent_df, hosts, include_client=False).count() == 0
    )


def test_active_services_are_limited_to_lowest_1000_ports(spark, hosts):
    lookup_row = {"row_no": 0, "lookup_name": "apps", "cells": [HOST, "22", "SSH"]}
    applications_df = applications(table(spark, LOOKUP_ROWS, [lookup_row]))

    def get_services(ports, **options):
        flows_df = table(
            spark, FLOWS, ({"server_ip": HOST, "server_port": port} for port in ports)
        )
        return checks.active_services(
            flows_df, applications_df, hosts, **options
        ).first()

    assert (
        get_services([49152, 49151, 22, 22, None]).message
        == "22 (SSH), 49151 (not defined)"
    )
    assert get_services([49152, 49151, 22], drop_ephemeral=False).services == 3
    truncated = get_services(range(1500, 0, -1))
    assert truncated.services == 1000 and truncated.message.endswith(
        ", 1000 (not defined)"
    )


def test_problems_reflect_alert_counts_on_each_poll(spark, tmp_path):
    def poll_problems(count, *thresholds):
        data_dir = write_tables(
            tmp_path / "data",
            alerts=make_alert_rows(("High Server Network Latency", "Low", count)),
            lookup_rows=[
                {"row_no": 0, "lookup_name": "thresholds", "cells": [HOST, *thresholds]}
            ],
        )
        return to_mapping(
            refresh_problems(
                spark, data_dir, str(tmp_path / "problems"), AS_OF, [HOST]
            ),
            "item",
            "priority",
        )

    assert poll_problems(6) == {
        "alerts": "HIGH",
        "High Server Network Latency": "WARNING",
    }
    assert (
        poll_problems(5)
        == poll_problems(6, "x", "6")
        == {"alerts": "WARNING", "High Server Network Latency": "WARNING"}
    )
    assert poll_problems(1) == {}


def test_repeated_poll_is_idempotent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", alerts=make_alert_rows(("Vertical Scan", "Low", 2))
    )
    path = str(tmp_path / "items")
    first_poll_df = poll_hosts(spark, data_dir, path, AS_OF, [HOST, HOST])
    assert to_mapping(first_poll_df, "item", "value")["alerts"] == 2
    assert to_multiset(poll_hosts(spark, data_dir, path, AS_OF, [HOST])) == to_multiset(
        first_poll_df
    )

    no_alerts_df = poll_hosts(
        spark,
        data_dir,
        path,
        ago(minutes=1),
        [HOST],
        Lookbacks(alerts=timedelta(minutes=5)),
    )
    assert (
        to_mapping(no_alerts_df, "item", "message")["alerts (detail)"]
        == "Total: 0 |  | No alerts"
    )
    assert spark.read.parquet(path).count() == 2 * 33


def test_poll_applies_per_host_lookback_and_option_overrides(
    spark, tmp_path, either_join
):
    ips = ["plain", "patient", "hasty"]
    alert_specs = [
        (10, "server_ip"),
        (10, "client_ip"),
        (60, "server_ip"),
        (61, "server_ip"),
    ]
    flow_specs = [(10, "a", 22), (45, "b", 50_000), (100, "c", 80)]
    data_dir = write_tables(
        tmp_path / "data",
        alerts=[
            {"ts": ago(minutes=age), "alert_name": "Own rule", side: ip}
            for ip in ips
            for age, side in alert_specs
        ],
        flows=[
            {
                "ts": ago(minutes=age),
                "client_ip": client,
                "server_ip": ip,
                "server_port": port,
            }
            for ip in ips
            for age, client, port in flow_specs
        ],
    )
    overrides = [
        {
            "host_ip": "patient",
            "alerts_minutes": 60,
            "profiles_minutes": 100,
            "server_only": False,
        },
        {
            "host_ip": "patient",
            "alerts_minutes": 20,
            "connections_minutes": 45,
            "server_only": True,
        },
        {
            "host_ip": "hasty",
            "alerts_minutes": 5,
            "services_minutes": 50,
            "ephemeral_ports": True,
        },
        {"host_ip": "unlisted", "alerts_minutes": 1},
    ]

    def poll(name, **settings):
        items = poll_hosts(
            spark, data_dir, str(tmp_path / name), AS_OF, ips, **settings
        ).collect()
        values = {(row.host_ip, row.item): row.value for row in items}
        assert len(items) == len(values) == 3 * 23
        selected_items = (
            "Own rule",
            "alerts",
            "services",
            "unmatched_client_public",
            "public_to",
        )
        return [[values[ip, item] for item in selected_items] for ip in ips]

    overridden_values = poll(
        "own",
        options=CheckOptions(["Own rule"] * 2),
        overrides=table(spark, OVERRIDE_SCHEMA, overrides),
    )
    assert overridden_values == [[2, 2, 2, 2, 1], [2, 3, 2, 3, 2], [0, 0, 2, 2, 1]]
    global_options = CheckOptions(["Own rule"], server_only=True, ephemeral_ports=True)
    assert poll("all", options=global_options) == [[1, 2, 3, 2, 1]] * 3


def test_poll_prunes_old_index_partitions(spark, tmp_path):
    index = Index.create(spark, table_path(str(tmp_path), "alerts"), ALERTS, "ts")
    index.append(
        table(
            spark,
            ALERTS,
            [*make_alert_rows(("Any", "High", 1)), {"alert_id": -1, "ts": ago(days=3)}],
        )
    )
    for path in list_data_files(f"{index.path}/period_start=2025-03-07"):
        path.write_text(
            "deliberately corrupted, so that opening it would fail the test"
        )
    table(spark, LOOKUP_ROWS, []).write.parquet(
        table_path(str(tmp_path), "lookup_rows")
    )
    problems_df = refresh_problems(
        spark, str(tmp_path), str(tmp_path / "problems"), AS_OF, [HOST]
    )
    assert to_mapping(problems_df, "item", "priority") == {"severity_high": "HIGH"}
