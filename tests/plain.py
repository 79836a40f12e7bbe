"""Row-by-row reference implementations of selected queries in pure Python, without Spark or SQL."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache, cached_property
from ipaddress import IPv4Address, IPv4Network
from itertools import groupby, product

from tests.support import to_dicts, run_reference_query, read_rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
IP_COLUMNS = ("client_ip", "server_ip")


def read_utc_rows(data_dir, name):
    return [
        {
            key: value.replace(tzinfo=UTC) if isinstance(value, datetime) else value
            for key, value in row.items()
        }
        for row in read_rows(data_dir, name)
    ]


def floor_time(ts, minutes):
    return ts - (ts - EPOCH) % (minutes * MINUTE)


def number(text):
    return int(text) if re.fullmatch("[0-9]{1,9}", text or "") else None


@cache
def network(text):
    try:
        return (
            IPv4Network(text, strict=False)
            if re.fullmatch(r"[0-9.]+/(0|[1-9][0-9]?)", text or "")
            else None
        )
    except ValueError:
        return None


@cache
def networks_around(ip):
    """Return all 33 networks (/0 to /32) containing an IPv4 address, or an empty set if it is invalid."""
    try:
        return frozenset(
            IPv4Network((IPv4Address(ip), prefix_len), strict=False)
            for prefix_len in range(33)
        )
    except ValueError:
        return frozenset()


def runs(values, step):
    """Sort values and group them into consecutive runs, splitting at gaps larger than ``step``."""
    grouped = groupby(enumerate(sorted(values)), lambda item: item[1] - item[0] * step)
    return [[value for _, value in run] for _, run in grouped]


class ReferenceQueries:
    """Reference implementations: each method named after a query yields that query's expected rows."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.flows = read_utc_rows(data_dir, "flows")
        self.alerts = read_utc_rows(data_dir, "alerts")
        interfaces = [
            iface
            for host in read_rows(data_dir, "mon_hosts")
            for iface in host["interfaces"] or ()
            if iface
        ]
        self.hosts = {
            iface["ip"] for iface in interfaces if iface["main"] == "1" and iface["ip"]
        }
        entries = sorted(
            read_rows(data_dir, "subnet_lookup"), key=lambda entry: entry["row_no"]
        )
        self.networks = {network(entry["cidr"]) for entry in entries} - {None}
        self.privacy = {
            network(entry["cidr"]): entry["privacy"]
            for entry in entries
            if entry["privacy"]
        }

    def lookup(self, name, n_columns):
        rows = (
            row
            for row in read_rows(self.data_dir, "lookup_rows")
            if row["lookup_name"] == name
        )
        return dict(
            sorted(
                (row["row_no"], (row["cells"] + [None] * n_columns)[:n_columns])
                for row in rows
            )
        )

    def is_private(self, ip):
        matching_nets = [net for net in networks_around(ip) if net in self.privacy]
        return (
            bool(matching_nets)
            and self.privacy[max(matching_nets, key=lambda net: net.prefixlen)]
            == "Private"
        )

    @cached_property
    def profiles(self):
        return {
            row_no: cells
            for row_no, cells in self.lookup("profiles", 6).items()
            if cells[0]
        }

    @cached_property
    def matched_flows(self):
        """Return each flow paired with the row numbers of its matching profiles."""

        def matches_profile(
            flow, client_cidr, server_cidr, min_port, max_port, protocol
        ):
            port = flow["server_port"]
            return (
                (not protocol or protocol == flow["protocol"])
                and (
                    not min_port
                    or None not in (port, number(min_port))
                    and port >= number(min_port)
                )
                and (
                    not max_port
                    or None not in (port, number(max_port))
                    and port <= number(max_port)
                )
                and (
                    not client_cidr
                    or network(client_cidr) in networks_around(flow["client_ip"])
                )
                and (
                    not server_cidr
                    or network(server_cidr) in networks_around(flow["server_ip"])
                )
            )

        return [
            (
                flow,
                [
                    row_no
                    for row_no, cells in self.profiles.items()
                    if matches_profile(flow, *cells[1:])
                ],
            )
            for flow in self.flows
        ]

    def flow_profile_match(self):
        for flow, rules in self.matched_flows:
            names = {self.profiles[rule][0] for rule in rules}
            strict_names = {
                self.profiles[rule][0] for rule in rules if all(self.profiles[rule])
            }
            yield flow["flow_id"], tuple(sorted(names)), tuple(sorted(strict_names))

    def traffic_profile_audit(self):
        for row_no, (name, *conditions, _) in self.profiles.items():
            flows = [flow for flow, rules in self.matched_flows if row_no in rules]
            n_exclusive = sum(rules == [row_no] for _, rules in self.matched_flows)
            parsers = network, network, number, number
            malformed = any(
                text and parse(text) is None for parse, text in zip(parsers, conditions)
            )
            status = (
                "unreadable"
                if malformed
                else "needed" if n_exclusive else "redundant" if flows else "unused"
            )
            ip_counts = (
                len({flow[ip_col] for flow in flows} - {None, ""})
                for ip_col in IP_COLUMNS
            )
            yield row_no, name, len(flows), n_exclusive, *ip_counts, max(
                (flow["ts"] for flow in flows), default=None
            ), status

    def flow_fanout(self):
        targets_by_client = defaultdict(lambda: (defaultdict(set), defaultdict(set)))
        for flow in self.flows:
            if (
                flow["client_ip"]
                and flow["server_ip"]
                and flow["server_port"] is not None
            ):
                servers, ports = targets_by_client[flow["client_ip"]]
                servers[floor_time(flow["ts"], 5), flow["server_port"]].add(
                    flow["server_ip"]
                )
                ports[floor_time(flow["ts"], 5), flow["server_ip"]].add(
                    flow["server_port"]
                )
        for client, fanouts in targets_by_client.items():
            peaks = [
                min((-len(targets), start) for (start, _), targets in fanout.items())
                for fanout in fanouts
            ]
            yield client, *(
                value for neg_count, start in peaks for value in (-neg_count, start)
            )

    def subnet_traffic_rollup(self):
        counts, active_ips = Counter(), defaultdict(set)
        find_subnets = cache(lambda ip: networks_around(ip) & self.networks)
        for flow in self.flows:
            client_nets, server_nets = (
                find_subnets(flow[ip_col]) for ip_col in IP_COLUMNS
            )
            counts.update(
                (net, net in client_nets, net in server_nets)
                for net in client_nets | server_nets
            )
            for ip_col in IP_COLUMNS:
                for net in find_subnets(flow[ip_col]):
                    active_ips[net].add(flow[ip_col])
        for net in self.networks:
            if net.prefixlen < 32:
                flow_counts = (
                    counts[net, True, True],
                    counts[net, False, True],
                    counts[net, True, False],
                )
                yield str(net), *flow_counts, len(active_ips[net])

    def subnet_hierarchy(self):
        ancestors_by_net = {
            net: sorted(
                other for other in self.networks - {net} if net.subnet_of(other)
            )
            for net in self.networks
        }
        for net, ancestors in ancestors_by_net.items():
            n_children = sum(path[-1:] == [net] for path in ancestors_by_net.values())
            n_descendants = sum(net in path for path in ancestors_by_net.values())
            yield str(net), str(ancestors[-1]) if ancestors else None, len(
                ancestors
            ), n_children, n_descendants

    def host_profile_peer_counts(self):
        peers_by_window = defaultdict(set)
        for flow, rules in self.matched_flows:
            if flow["server_ip"] in self.hosts:
                peers_by_window[
                    flow["server_ip"], floor_time(flow["ts"], 60) + 60 * MINUTE
                ].add((flow["client_ip"], bool(rules)))
        for (host, window_end), peers in peers_by_window.items():
            counts = []
            for match_status in (True, False):
                clients = {
                    client for client, matched in peers if matched == match_status
                }
                for ips, private in product(
                    (clients - {None, ""}, {host} if clients else ()), (False, True)
                ):
                    counts.append(sum(self.is_private(ip) == private for ip in ips))
            yield host, window_end, *counts

    def host_connection_counts(self):
        peers_by_window = defaultdict(lambda: {ip_col: set() for ip_col in IP_COLUMNS})
        for flow, (host_col, peer_col) in product(
            self.flows, (IP_COLUMNS, IP_COLUMNS[::-1])
        ):
            if flow[host_col] in self.hosts:
                peers_by_window[
                    flow[host_col], floor_time(flow["ts"], 30) + 30 * MINUTE
                ][host_col].add(flow[peer_col])
        for window, peers in peers_by_window.items():
            categories = product(IP_COLUMNS, (True, False))
            yield *window, *(
                sum(self.is_private(ip) == private for ip in peers[ip_col] if ip)
                for ip_col, private in categories
            )

    def host_external_peers(self):
        clients_by_poll = defaultdict(set)
        for flow in self.flows:
            if (
                flow["server_ip"] in self.hosts
                and flow["client_ip"]
                and not self.is_private(flow["client_ip"])
            ):
                for poll in range(1, 13):
                    clients_by_poll[
                        flow["server_ip"], floor_time(flow["ts"], 5) + poll * 5 * MINUTE
                    ].add(flow["client_ip"])
        return ((*poll, len(clients)) for poll, clients in clients_by_poll.items())

    def host_problem_episodes(self):
        alert_counts = defaultdict(Counter)
        for alert in self.alerts:
            for host in self.hosts.intersection(map(alert.get, IP_COLUMNS)):
                alert_counts[host].update(
                    floor_time(alert["ts"], 5) + poll * 5 * MINUTE for poll in (1, 2, 3)
                )
        for host, counts in alert_counts.items():
            for run in runs(
                (poll for poll, count in counts.items() if count > 1), 5 * MINUTE
            ):
                peak = max(map(counts.get, run))
                yield host, run[0], run[-1] + 5 * MINUTE, len(run), peak, (
                    "HIGH" if peak > 5 else "WARNING"
                )

    @cached_property
    def judged_lines(self):
        """Return each non-blank log row with its parsed event, timestamp and status (kept, skipped or invalid)."""

        def reject_constant(constant):
            raise ValueError(constant)

        def parse_line(line):
            try:
                event = json.loads(line, parse_constant=reject_constant)
            except ValueError:
                return None, None, "skipped"
            if not isinstance(event, dict):
                return None, None, "invalid"
            event_type = event.get("event_type")
            raw_ts = event.get("timestamp")
            if event_type in (None, "") or raw_ts in (None, ""):
                return event, None, "skipped"
            try:
                ts_match = re.fullmatch(
                    r"(?a)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:?\d\d)?",
                    str(raw_ts),
                )
                ts = datetime.fromisoformat(
                    f"{raw_ts}{'' if ts_match[2] else 'Z'}" if ts_match else ""
                )
            except ValueError:
                return event, None, "invalid"
            if ts <= EPOCH or self.rule_key(event) is None:
                return event, ts, "skipped"
            ports_valid = all(
                type(event.get(port)) in (int, type(None))
                for port in ("src_port", "dest_port")
            )
            return event, ts, "kept" if ports_valid else "invalid"

        return [
            (row, *parse_line(row["line"]))
            for row in read_rows(self.data_dir, "ids_log")
            if row["line"].strip(" \t\r\n")
        ]

    @staticmethod
    def rule_key(event):
        for event_type, field, key_type in (
            ("alert", "signature_id", int),
            ("anomaly", "event", str),
        ):
            details = event.get(event_type)
            if (
                event["event_type"] == event_type
                and isinstance(details, dict)
                and type(details.get(field)) is key_type
            ):
                return str(event[event_type][field])
        return None

    def ids_run_counters(self):
        lines_by_file = {
            (row["sensor"], row["log_file"]): []
            for row in read_rows(self.data_dir, "ids_log")
        }
        for row, _, ts, status in self.judged_lines:
            lines_by_file[row["sensor"], row["log_file"]].append((ts, status))
        watermarks = defaultdict(lambda: EPOCH)
        for (sensor, log_file), lines in sorted(lines_by_file.items()):
            prev_watermark = watermarks[sensor]
            watermarks[sensor] = max([prev_watermark, *(ts for ts, _ in lines if ts)])
            counts = Counter(
                "late" if status == "kept" and ts <= prev_watermark else status
                for ts, status in lines
            )
            totals = (
                counts["kept"],
                counts["skipped"] + counts["late"],
                counts["invalid"],
                counts["late"],
            )
            yield sensor, log_file, *totals, prev_watermark, watermarks[sensor]

    def ids_allow_deny(self):
        rule_lists = defaultdict(set)
        for sensor, list_name, value in self.lookup("ids_lists", 3).values():
            rule_lists[sensor, list_name] |= {value} - {None}
        for row, event, _, status in self.judged_lines:
            if status == "kept":
                event_type, key = event["event_type"], self.rule_key(event)
                allowlist, denylist = (
                    rule_lists[row["sensor"], f"{event_type}_{action}"]
                    for action in ("allow", "deny")
                )
                if key in allowlist if allowlist else key not in denylist:
                    yield row["line_no"], row["sensor"], event_type, key

    def ids_event_correlation(self):
        rows_by_ip = {"flow_id": defaultdict(dict), "alert_id": defaultdict(dict)}
        for rows, id_col in ((self.flows, "flow_id"), (self.alerts, "alert_id")):
            for row, ip_col in product(rows, IP_COLUMNS):
                rows_by_ip[id_col][row[ip_col]][row[id_col]] = (
                    row["ts"] - EPOCH
                ) // timedelta(milliseconds=1), row

        def find_candidates(event, id_col):
            ip_matches = (
                item
                for ip_col in IP_COLUMNS
                if event[ip_col]
                for item in rows_by_ip[id_col][event[ip_col]].items()
            )
            rows_by_delta = {
                (abs(ts_ms - event["timestamp_ms"]), row_id): row
                for row_id, (ts_ms, row) in ip_matches
            }
            return [
                row
                for (delta_ms, _), row in sorted(rows_by_delta.items())
                if delta_ms <= 3_600_000
            ]

        for event in to_dicts(run_reference_query("ids_ingest", self.data_dir)):
            endpoints = [event[ip_col] for ip_col in IP_COLUMNS]
            flows = [
                flow
                for flow in find_candidates(event, "flow_id")
                if all(endpoints) and set(map(flow.get, IP_COLUMNS)) == set(endpoints)
            ]
            alerts = find_candidates(event, "alert_id")
            flow, alert = (rows[0] if rows else {} for rows in (flows, alerts))
            match_summary = (
                len(flows),
                flow.get("flow_id"),
                len(alerts),
                alert.get("alert_id"),
                alert.get("alert_name"),
            )
            yield event["line_no"], event["timestamp_ms"], *endpoints, *match_summary

    def metric_coverage_gaps(self):
        series = defaultdict(set)
        for sample in to_dicts(
            run_reference_query("metric_samples_clean", self.data_dir)
        ):
            if sample["value"] is not None:
                series[sample["hostid"], sample["metric"]].add(sample["clock"])
        for key, timestamps in series.items():
            slots = range(
                min(timestamps) + (30 - min(timestamps)) % 60, max(timestamps), 60
            )
            for run in runs(
                (
                    slot
                    for slot in slots
                    if all(abs(slot - ts) > 59 for ts in timestamps)
                ),
                60,
            ):
                yield *key, datetime.fromtimestamp(run[0], UTC), datetime.fromtimestamp(
                    run[-1], UTC
                ), len(run)

    def check_result_triggers(self):
        payloads = [
            payload
            for payload in read_utc_rows(self.data_dir, "saved_payloads")
            if payload["kind"] == "check_alerts"
        ]
        payloads.sort(
            key=lambda payload: (payload["received_at"], payload["payload_id"])
        )
        latest_by_host = {payload["origin"]: payload for payload in payloads}
        thresholds = {ip: cells for ip, *cells in self.lookup("thresholds", 3).values()}
        for host, payload in latest_by_host.items():
            try:
                items = {
                    name: item
                    for name, item in json.loads(payload["body"]).items()
                    if type(item) in (int, float)
                }
            except (ValueError, AttributeError):
                continue
            overrides = map(number, thresholds.get(host, ("", "")))
            warn_threshold, high_threshold = (
                default if value is None else value
                for value, default in zip(overrides, (1, 5))
            )
            total = items.get("value", -1)
            priorities = {
                "value": (
                    "HIGH"
                    if total > high_threshold
                    else total > warn_threshold and "WARNING"
                ),
                "severity_critical": items.get("severity_critical", -1) >= 1
                and "DISASTER",
                "severity_high": items.get("severity_high", -1) >= 1 and "HIGH",
            }
            for item in filter(priorities.get, priorities):
                yield host, item, priorities[item], items[item], payload["received_at"]
