"""Test that sketches and models stay within their error bounds relative to exact results."""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from ipaddress import ip_network
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from netlens.jobs.alert_triage import triage_alerts
from netlens.jobs.server_summaries import estimate_peers, label_servers
from netlens.plans import alerting, flows, metrics
from netlens.schemas import ALERTS, FLOWS
from netlens.sources.tables import read_table
from tests.support import (
    ago,
    assert_tables_equal,
    configured,
    to_dicts,
    run_reference_query,
    to_mapping,
    read_rows,
    table,
    write_tables,
)


def test_peer_estimates_are_within_tolerance(spark, any_data):
    clients = defaultdict(list)
    for flow in read_rows(any_data, "flows"):
        if flow["client_ip"] and flow["server_ip"]:
            for period in ("all", flow["ts"].date().isoformat()):
                clients[flow["server_ip"], period].append(flow["client_ip"])
    rows = to_dicts(flows.approx_server_peers(spark, any_data))
    assert sorted((row["server_ip"], row["period"]) for row in rows) == sorted(clients)
    for row in rows:
        client_ips = clients[row["server_ip"], row["period"]]
        assert row["flow_rows"] == len(client_ips)
        assert row["client_estimate"] == pytest.approx(
            len(set(client_ips)), rel=0.05, abs=2
        )


def test_sketches_persist_after_source_flows_expire(spark, awkward_data, tmp_path):
    flows_df = read_table(spark, awkward_data, "flows")
    path = str(tmp_path / "sketches")
    estimate_peers(flows_df.where(F.col("ts") < ago(hours=1)), path)
    recent_flows = flows_df.where(F.col("ts") >= ago(hours=25))
    assert_tables_equal(
        estimate_peers(recent_flows, path),
        flows.approx_server_peers(spark, awkward_data),
    )


def test_late_flows_update_stored_daily_sketch(spark, tmp_path):
    def estimate_range(start, end):
        rows = (
            {"ts": ago(hours=5), "client_ip": f"c{n}", "server_ip": "s"}
            for n in range(start, end)
        )
        estimates = estimate_peers(
            table(spark, FLOWS, rows), str(tmp_path / "sketches")
        )
        return {
            (row["flow_rows"], row["client_estimate"]) for row in to_dicts(estimates)
        }

    assert [
        estimate_range(0, 10),
        estimate_range(0, 100),
        estimate_range(0, 100),
        estimate_range(60, 100),
    ] == [{(10, 10)}] + [{(100, 100)}] * 3


def test_finds_heavy_hitters_when_services_exceed_sketch_capacity(
    spark, sample_data, tmp_path
):
    noise = [
        {"flow_id": -n, "ts": ago(), "server_ip": f"scan {n % 900}", "server_port": n}
        for n in range(60_000)
    ]
    data_dir = write_tables(tmp_path, flows=read_rows(sample_data, "flows") + noise)
    services = (
        (flow["server_ip"], flow["server_port"])
        for flow in read_rows(data_dir, "flows")
    )
    counts = Counter((ip, port) for ip, port in services if ip and port is not None)
    sparse_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "9",
    }
    with configured(spark, sparse_partition_conf):
        total = counts.total()
        rows = to_dicts(flows.approx_heavy_services(spark, data_dir))
    estimates = {
        (row["server_ip"], row["server_port"]): row["flow_estimate"] for row in rows
    }
    assert len(estimates) == len(rows) and {row["total_rows"] for row in rows} == {
        total
    }
    assert {
        service for service, count in counts.items() if count >= 0.002 * total
    } <= set(estimates)
    assert all(
        counts[s] >= 0.001 * total >= abs(estimate - counts[s])
        for s, estimate in estimates.items()
    )


def test_percentile_rank_error_is_within_tolerance(spark, any_data):
    groups_by_host = {
        host["hostid"]: {group["name"] for group in host["hostgroups"] or () if group}
        - {None}
        for host in read_rows(any_data, "mon_hosts")
    }
    values = defaultdict(list)
    for sample in to_dicts(run_reference_query("metric_samples_clean", any_data)):
        if sample["value"] is not None:
            for group in groups_by_host.get(sample["hostid"], ()):
                values[group, sample["metric"]].append(sample["value"])
    rows = to_dicts(metrics.approx_metric_percentiles(spark, any_data))
    assert sorted((row["host_group"], row["metric"]) for row in rows) == sorted(values)
    for row in rows:
        sorted_values = sorted(values[row["host_group"], row["metric"]])
        assert (
            row["samples"] == len(sorted_values)
            and row["p50"] <= row["p95"] <= row["p99"]
        )
        for name, quantile in metrics.QUANTILES.items():
            min_rank = bisect_left(sorted_values, row[name]) + 1
            max_rank = bisect_right(sorted_values, row[name])
            tolerance = 0.005 * len(sorted_values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_values)
                <= max_rank + tolerance
            )


def kmeans_cost(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def reference_kmeans_cost(points, seed):
    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while (
        len(centroids) < 8
        and (min_sq_distances := squared_distances(centroids).min(axis=1)).any()
    ):
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
    for _ in range(50):
        labels = squared_distances(centroids).argmin(axis=1)
        centroids = [points[labels == label].mean(axis=0) for label in set(labels)]
    return kmeans_cost(points, labels)


def assert_role_cost_within_tolerance(spark, data_dir):
    service_flows = pd.DataFrame(read_rows(data_dir, "flows")).query(
        "server_ip != '' and server_port < 49152"
    )
    counts = (
        service_flows.groupby(["server_ip", "server_port"])
        .size()
        .unstack(fill_value=0)
        .sort_index(axis=1)
    )
    top_ports = counts.sum().sort_values(ascending=False, kind="stable").index[:20]
    features = (
        counts[top_ports]
        .assign(other=counts.drop(columns=top_ports).sum(axis=1))
        .div(counts.sum(axis=1), axis=0)
    )

    result = (
        pd.DataFrame(to_dicts(flows.server_role_clusters(spark, data_dir)))
        .set_index("server_ip")
        .sort_index()
    )
    assert list(result.index) == list(counts.index) and set(result.role) <= set(
        range(8)
    )
    assert list(result.flow_rows) == list(counts.sum(axis=1)) and list(
        result.top_port
    ) == list(counts.idxmax(axis=1))
    assert len(features.assign(role=result.role).drop_duplicates()) == len(
        features.drop_duplicates()
    )
    best_cost = min(
        reference_kmeans_cost(features.to_numpy(), seed) for seed in range(10)
    )
    assert (
        kmeans_cost(features.to_numpy(), result.role.to_numpy())
        <= 1.2 * best_cost + 1e-9
    )


def test_role_clustering_cost_is_close_to_reference_kmeans(spark, any_data):
    assert_role_cost_within_tolerance(spark, any_data)


def test_role_clustering_cost_is_bounded_with_many_port_distributions(spark, tmp_path):
    rng = np.random.default_rng(1)
    port_probs = rng.dirichlet(np.full(24, 0.3), size=10)
    server_ports = [
        rng.choice(24, size=12, p=port_probs[server % 10]) for server in range(3000)
    ]
    assert len({tuple(sorted(ports)) for ports in server_ports}) > 2500
    rows = [
        {"server_ip": f"s{server}", "server_port": port}
        for server, ports in enumerate(server_ports)
        for port in ports
    ]
    assert_role_cost_within_tolerance(spark, write_tables(tmp_path, flows=rows))


def test_saved_model_assigns_same_roles_to_new_servers_with_identical_traffic(
    spark, sample_data, tmp_path
):
    flows_df = read_table(spark, sample_data, "flows")
    model_path = str(tmp_path / "roles.json")
    original_roles = to_mapping(
        label_servers(flows_df, model_path), "server_ip", "role"
    )
    cloned_flows = flows_df.where("server_ip LIKE '10.2.1.%'").withColumn(
        "server_ip", F.concat(F.lit("twin "), "server_ip")
    )
    new_roles = to_mapping(label_servers(cloned_flows, model_path), "server_ip", "role")
    assert new_roles == {
        f"twin {ip}": role
        for ip, role in original_roles.items()
        if ip.startswith("10.2.1.")
    }


def area_under_roc(scores, labels):
    ranks = scores.rank()
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    return (ranks[labels].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def test_scores_outperform_per_rule_baseline_on_held_out_alerts(spark, sample_data):
    alerts = (
        pd.DataFrame(read_rows(sample_data, "alerts"))
        .drop_duplicates("alert_id")
        .set_index("alert_id")
    )
    alerts = alerts.assign(
        mark=alerts.false_positive.str.lower(), is_new=alerts.ts >= ago(hours=1)
    )
    labelled = alerts[alerts.mark.isin(["true", "false"])].assign(
        label=lambda df: df.mark == "true"
    )
    train = labelled[~labelled.is_new]
    holdout = labelled[labelled.is_new]
    baseline_scores = holdout.alert_name.map(
        train.groupby("alert_name").label.mean()
    ).fillna(train.label.mean())

    scores = pd.Series(
        to_mapping(
            alerting.alert_false_positive_scores(spark, sample_data),
            "alert_id",
            "score",
        )
    )
    assert (
        set(scores.index) == set(alerts.index[alerts.is_new])
        and scores.between(0, 1).all()
    )
    assert area_under_roc(scores[holdout.index], holdout.label) > area_under_roc(
        baseline_scores, holdout.label
    )


def test_scores_have_no_label_leakage(spark, sample_data, tmp_path):
    alerts = read_table(spark, sample_data, "alerts")
    since = ago(hours=1)
    label = F.lower("false_positive")
    flipped_label = (
        F.when(F.col("ts") < since, label)
        .when(label == "true", "false")
        .when(label == "false", "true")
    )
    report = triage_alerts(alerts, str(tmp_path / "one"), since)
    relabelled_alerts = alerts.withColumns(
        {"false_positive": flipped_label, "seen": F.lit("x")}
    )
    flipped_report = triage_alerts(relabelled_alerts, str(tmp_path / "two"), since)
    assert to_mapping(flipped_report.scores, "alert_id", "score") == to_mapping(
        report.scores, "alert_id", "score"
    )
    assert (
        flipped_report.area_under_roc == pytest.approx(1 - report.area_under_roc)
        and report.area_under_roc > 0.7
    )
    assert (
        json.loads((tmp_path / "one" / "quality.json").read_text())["area_under_roc"]
        == report.area_under_roc
    )


@pytest.mark.parametrize("marks", [[], ["false"] * 20])
def test_scores_alerts_with_empty_or_single_class_training_data(spark, tmp_path, marks):
    train_rows = [
        {"alert_id": n, "ts": ago(days=1), "false_positive": label}
        for n, label in enumerate(marks)
    ]
    alerts = table(spark, ALERTS, [*train_rows, {"alert_id": -1, "ts": ago()}])
    report = triage_alerts(alerts, str(tmp_path / "model"), ago(hours=1))
    assert 0 < report.scores.first().score <= 0.5 and report.area_under_roc is None


def test_suggestions_include_recurring_traffic_and_exclude_port_scans(spark, tmp_path):
    def make_daily_flows(days, client, server, port):
        return [
            {
                "ts": ago(days=day),
                "client_ip": client,
                "server_ip": server,
                "server_port": port,
                "protocol": "TCP",
            }
            for day in range(days)
        ]

    recurring_flows = make_daily_flows(
        4, "10.1.0.1", "10.2.0.9", 8080
    ) + make_daily_flows(3, "10.1.0.6", "10.2.0.9", 8081)
    recurring_flows += make_daily_flows(3, "10.1.1.1", "10.2.0.9", 8080)
    scan_flows = [
        flow
        for port in range(8000, 8200)
        for flow in make_daily_flows(2, "10.1.0.200", "10.2.0.9", port)
    ]
    data_dir = write_tables(
        tmp_path,
        flows=recurring_flows
        + scan_flows
        + make_daily_flows(5, "10.1.0.1", "10.2.0.9", 443)
        + make_daily_flows(5, "::1", "10.2.0.9", 22),
        lookup_rows=[
            {
                "row_no": 0,
                "lookup_name": "profiles",
                "cells": ["web", "", "", "443", "443"],
            }
        ],
        subnet_lookup=[
            {"row_no": 0, "cidr": "10.0.0.0/8"},
            {"row_no": 1, "cidr": "10.1.0.0/24", "privacy": "Private"},
            {"row_no": 2, "cidr": "10.1.0.0/30"},
        ],
    )
    rules = (
        flows.traffic_profile_suggestions(spark, data_dir)
        .orderBy("position")
        .drop("name", "position")
    )
    assert [tuple(rule) for rule in rules.collect()] == [
        ("10.1.0.0/29", "10.2.0.9/32", 8080, 8081, "TCP", False, 8, 2, 7, 0.7),
        ("10.1.1.1/32", "10.2.0.9/32", 8080, 8080, "TCP", True, 1, 1, 3, 0.3),
    ]


def test_sparse_traffic_is_split_into_narrow_non_overlapping_rules(spark, sample_data):
    def parse_networks(rule):
        return [ip_network(rule[col]) for col in ("client_cidr", "server_cidr")]

    rules = to_dicts(flows.traffic_profile_suggestions(spark, sample_data))
    assert len(rules) == 25 and any(rule["conversations"] > 1 for rule in rules)
    for rule in rules:
        assert rule["address_pairs"] == math.prod(
            network.num_addresses for network in parse_networks(rule)
        )
        assert rule["address_pairs"] <= 256 * rule["flow_rows"]
    for rule_a, rule_b in combinations(rules, 2):
        ports_overlap = max(rule_a["port_from"], rule_b["port_from"]) <= min(
            rule_a["port_to"], rule_b["port_to"]
        )
        if rule_a["protocol"] == rule_b["protocol"] and ports_overlap:
            assert not all(
                net_a.overlaps(net_b)
                for net_a, net_b in zip(parse_networks(rule_a), parse_networks(rule_b))
            )
