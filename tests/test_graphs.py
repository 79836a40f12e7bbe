from collections import defaultdict
from itertools import pairwise

from netlens.plans import alerting
from tests.support import ago, to_multiset, read_rows, write_tables


def search(adjacency, sources):
    """Run a multi-source BFS, mapping each reachable vertex to (hops, nearest source); the smallest source breaks ties."""
    visited, frontier, hops = {}, {source: source for source in sources}, 0
    while frontier:
        visited |= {vertex: (hops, source) for vertex, source in frontier.items()}
        candidates = [
            (target, source)
            for vertex, source in frontier.items()
            for target in adjacency[vertex]
        ]
        frontier = {
            target: source
            for target, source in sorted(candidates, reverse=True)
            if target not in visited
        }
        hops += 1
    return visited


def assert_clusters_match_reference(spark, data_dir):
    adjacency = defaultdict(set)
    alert_ids = defaultdict(set)
    for alert in read_rows(data_dir, "alerts"):
        client = alert["client_ip"]
        server = alert["server_ip"]
        if client and server and (alert["false_positive"] or "").lower() != "true":
            adjacency[client].add(server)
            adjacency[server].add(client)
            alert_ids[client].add(alert["alert_id"])
    expected = {}
    for min_ip in sorted(adjacency):
        if min_ip not in expected:
            component = search(adjacency, [min_ip])
            expected |= dict.fromkeys(
                component,
                (min_ip, len(component), sum(len(alert_ids[ip]) for ip in component)),
            )
    assert to_multiset(alerting.alert_endpoint_clusters(spark, data_dir)) == {
        (ip, *values): 1 for ip, values in expected.items()
    }


def assert_hops_match_reference(spark, data_dir):
    adjacency = defaultdict(set)
    for flow in read_rows(data_dir, "flows"):
        if flow["client_ip"] and flow["server_ip"]:
            adjacency[flow["client_ip"]].add(flow["server_ip"])
    scans = (
        alert
        for alert in read_rows(data_dir, "alerts")
        if alert["alert_name"] == "Horizontal Scan"
    )
    scanners = {scan["client_ip"] for scan in scans if scan["client_ip"]}
    expected = {(ip, *values): 1 for ip, values in search(adjacency, scanners).items()}
    assert to_multiset(alerting.alert_reach_hops(spark, data_dir)) == expected


def test_clusters_match_reference_bfs(spark, any_data):
    assert_clusters_match_reference(spark, any_data)


def test_hops_match_reference_bfs(spark, any_data):
    assert_hops_match_reference(spark, any_data)


def make_edge_rows(id_column, edges):
    return [
        {id_column: n, "ts": ago(), "client_ip": src, "server_ip": dst}
        for n, (src, dst) in enumerate(edges)
    ]


def test_clusters_handle_chains_hubs_and_self_loops(spark, tmp_path):
    edges = [
        *pairwise(f"chain{n}" for n in range(400)),
        *((f"spoke{n}", "hub") for n in range(200)),
        ("self", "self"),
    ]
    assert_clusters_match_reference(
        spark, write_tables(tmp_path, alerts=make_edge_rows("alert_id", edges))
    )


def test_hops_handle_long_cycle_with_ties(spark, tmp_path):
    edges = [
        *pairwise(f"n{n % 25}" for n in range(26)),
        ("b", "n0"),
        ("a", "n0"),
        ("upstream", "a"),
    ]
    scan = {"alert_id": 0, "ts": ago(), "alert_name": "Horizontal Scan"}
    scans = [scan | {"client_ip": client} for client in ("a", "b", "alone")]
    assert_hops_match_reference(
        spark,
        write_tables(tmp_path, flows=make_edge_rows("flow_id", edges), alerts=scans),
    )
