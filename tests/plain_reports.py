"""Row-by-row reference implementations of the dashboards and the inventory, address and flow reports.

Reports that depend on another query, such as the event index or the inventory, assume its output is correct.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import UTC, datetime
from functools import cached_property

from netlens.functions.times import to_epoch_ms
from tests.plain import (
    EPOCH,
    MINUTE,
    IP_COLUMNS,
    ReferenceQueries,
    floor_time,
    network,
    networks_around,
)
from tests.support import ago, to_dicts, run_reference_query, read_rows


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def distinct_non_empty(rows, name):
    return {row[name] for row in rows} - {None, ""}


def fields(row, names):
    return tuple(map(row.get, names.split()))


class ReferenceReports(ReferenceQueries):
    def table(self, name):
        return read_rows(self.data_dir, name)

    def objects(self, kind):
        """Return the saved payloads of the given kind that parse as JSON objects, keyed by payload ID."""
        bodies = {}
        for payload in self.table("saved_payloads"):
            with suppress(ValueError):
                if payload["kind"] == kind and isinstance(
                    body := json.loads(payload["body"]), dict
                ):
                    bodies[payload["payload_id"]] = body
        return bodies

    @cached_property
    def events(self):
        return to_dicts(run_reference_query("ids_ingest", self.data_dir))

    @cached_property
    def last_day(self):
        return [
            row
            for row in self.events
            if to_epoch_ms(ago(days=1)) <= row["timestamp_ms"] < to_epoch_ms(ago())
        ]

    @cached_property
    def inventory(self):
        hosts = sorted(
            to_dicts(run_reference_query("inventory_sync", self.data_dir)),
            key=lambda host: -host["hostid"],
        )
        return defaultdict(dict, {host["ip"]: host for host in hosts if host["ip"]})

    @cached_property
    def entries(self):
        rows = to_dicts(run_reference_query("ipam_export_read", self.data_dir))
        return sorted(rows, key=lambda row: fields(row, "payload_id entry_pos"))

    @cached_property
    def applications(self):
        return {
            (ip, port): name for ip, port, name in self.lookup("apps", 3).values() if ip
        }

    def ids_events_over_time(self):
        counts = Counter(
            (row["timestamp_ms"] // 1_800_000, row["event_type"])
            for row in self.last_day
        )
        for position, (bucket, event_type) in enumerate(
            sorted(counts, key=lambda key: (-key[0], key[1])), start=1
        ):
            yield EPOCH + 30 * bucket * MINUTE, event_type, counts[
                bucket, event_type
            ], position

    def top_addresses(self, ip_col, limit):
        counts = {
            ip: len(rows) if ip else 0
            for ip, rows in group_by(self.last_day, lambda row: row[ip_col]).items()
        }
        ranked = sorted(counts, key=lambda ip: (-counts[ip], ip))[:limit]
        return [
            (position, ip, counts[ip]) for position, ip in enumerate(ranked, start=1)
        ]

    def ids_top_source_ips(self):
        return self.top_addresses("src_ip", 50)

    def ids_top_destination_ips(self):
        return self.top_addresses("dest_ip", 100)

    def ids_keep_top_categories(self):
        counts = Counter(
            row["event_category"]
            for row in self.events
            if row["event_category"] is not None
        )
        ranks = {None: None} | dict(
            zip(sorted(counts, key=lambda name: (-counts[name], name)), range(1, 11))
        )
        projected = (
            fields(row, "line_no event_type event_category") for row in self.events
        )
        return [(*row, ranks[row[-1]]) for row in projected if row[-1] in ranks]

    def ids_subnet_exposure(self):
        subnets = {
            network(row["cidr"]): row
            for row in sorted(self.table("subnet_lookup"), key=lambda r: r["row_no"])
        }

        def match_subnet(event):
            matches = [
                net
                for net in networks_around(event["server_ip"]) & subnets.keys()
                if net.prefixlen < 32
            ]
            return fields(
                subnets[max(matches, key=lambda net: net.prefixlen)] if matches else {},
                "cidr name",
            )

        for key, rows in group_by(self.events, match_subnet).items():
            alert_count = sum(row["event_type"] == "alert" for row in rows)
            distinct_counts = (
                len({row[name] for row in rows} - {None})
                for name in ("event_signature", "client_ip")
            )
            yield *key, len(rows), alert_count, *distinct_counts, max(
                row["timestamp_ms"] for row in rows
            )

    def inventory_snapshot_diff(self):
        def build_snapshot(hosts):
            for host in hosts:
                ips = {
                    iface["type"]: iface["ip"]
                    for iface in reversed(host["interfaces"] or ())
                    if iface
                }
                if iface_type := max(ips.keys() & {"1", "2"}, default=None):
                    details = host["inventory"] or {}
                    name = details.get("name") or (
                        host["name"]
                        if details.get("hostname") is None
                        else details["hostname"]
                    )
                    groups = [
                        (group or {}).get("name") for group in host["hostgroups"] or ()
                    ]
                    groups = ", ".join(
                        "Unknown" if group is None else group
                        for group in groups or ["N/A"]
                    )
                    attributes = (
                        value or "" for value in fields(details, "os serialno_a notes")
                    )
                    status = {"0": "Enabled", "1": "Disabled"}.get(
                        host["status"], "Unknown"
                    )
                    yield ips[iface_type], name, {"1": "ICMP", "2": "SNMP"}[
                        iface_type
                    ], groups, *attributes, status

        pages = (body.get("result") for body in self.objects("host_response").values())
        old = Counter(
            build_snapshot(
                host
                for page in pages
                if isinstance(page, list)
                for host in page
                if host
            )
        )
        new = Counter(build_snapshot(self.table("mon_hosts")))
        return [(*row, old[row], new[row]) for row in old | new if old[row] != new[row]]

    def device_saved_fields(self):
        attributes = (
            "hostname host_type host_group icmp_url graph_url os serial_no notes status"
        )
        for payload_id, body in self.objects("device").items():
            ip = body.get("ip")
            saved_fields = fields(body.get("additional") or {}, "Hostname Status")
            yield payload_id, ip, ip, ip, *saved_fields, *fields(
                self.inventory[ip], attributes
            )

    def flow_endpoint_groups(self):
        for flow in self.flows:
            labels = (
                label
                for col in IP_COLUMNS
                for label in fields(self.inventory[flow[col]], "hostname host_group")
            )
            yield *fields(flow, "flow_id client_ip server_ip"), *labels

    def group_traffic_matrix(self):
        def get_group_key(flow):
            return flow["ts"].date(), *(
                self.inventory[flow[col]].get("host_group") for col in IP_COLUMNS
            )

        for key, rows in group_by(self.flows, get_group_key).items():
            yield *key, len(rows), *(
                len(distinct_non_empty(rows, name))
                for name in (*IP_COLUMNS, "server_port")
            )

    def ipam_address_records(self):
        sorted_subnets = sorted(self.table("ipam_subnets"), key=lambda row: -row["pos"])
        subnets = {
            fields(row, "source_rank id"): row for row in sorted_subnets if row["id"]
        }
        labels = {
            fields(row, "kind source_rank entry_id"): row["label"]
            for row in self.entries
            if row["entry_id"]
        }
        for row in self.table("ipam_addresses"):
            if row["state"] == "0" or not (
                subnet := subnets.get(fields(row, "source_rank subnet_id"))
            ):
                continue
            ids = (
                *fields(subnet, "section_id vlan_id"),
                *fields(row, "device_id tag_id"),
            )
            kinds = ("sections", "vlans", "devices", "tags")
            section, vlan, device, tag = (
                labels.get((kind, row["source_rank"], key))
                for kind, key in zip(kinds, ids)
            )
            state = {None: "Active", "1": "Active", "2": "Reserved", "3": "DHCP"}.get(
                row["state"], "Unknown"
            )
            last_seen_ms = None
            with suppress(ValueError):
                if re.fullmatch(
                    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", row["last_seen"] or ""
                ):
                    last_seen_ms = to_epoch_ms(
                        datetime.fromisoformat(row["last_seen"]).replace(tzinfo=UTC)
                    )
            address_fields = (
                row["pos"],
                to_epoch_ms(ago()),
                *fields(row, "ip hostname description mac owner"),
            )
            cidr = "/".join(part or "" for part in fields(subnet, "subnet mask"))
            label_fields = section or "", vlan, device or "", state, tag or ""
            yield *address_fields, cidr, subnet["description"], *label_fields, row[
                "note"
            ], last_seen_ms

    def ipam_source_conflicts(self):
        sorted_addresses = sorted(
            self.table("ipam_addresses"), key=lambda row: -row["pos"]
        )
        for ip, rows in group_by(sorted_addresses, lambda row: row["ip"]).items():
            by_rank = {
                row["source_rank"]: (row["hostname"] or "", row["description"] or "")
                for row in rows
            }
            if ip and len(set(by_rank.values())) > 1:
                yield ip, len(by_rank), min(by_rank), by_rank[min(by_rank)][0], tuple(
                    sorted({name for name, _ in by_rank.values()})
                )

    def ipam_bulk_search(self):
        addresses = self.table("ipam_addresses")
        subnets = self.table("ipam_subnets")

        def search(name, keys):
            return [(row, row[name]) for row in addresses if row[name] in keys]

        matches = {
            "ip": search(
                "ip",
                distinct_non_empty(self.alerts, IP_COLUMNS[0])
                | distinct_non_empty(self.alerts, IP_COLUMNS[1]),
            )
        }
        matches["hostname"] = search(
            "hostname", distinct_non_empty(self.table("mon_hosts"), "host")
        )
        matches["mac"] = search(
            "mac", distinct_non_empty((row for row, _ in matches["ip"]), "mac")
        )
        matches["tag"] = search("tag_id", {"3"})
        cidrs = [
            (row, "/".join(parts))
            for row in subnets
            if None not in (parts := fields(row, "subnet mask"))
        ]
        matches["cidr"] = [
            (row, cidr)
            for row, cidr in cidrs
            if cidr in distinct_non_empty(self.table("subnet_lookup"), "cidr")
        ]
        subnet_keys = {
            fields(row, "source_rank subnet_id") for row, _ in matches["hostname"]
        }
        matches["id"] = [
            (row, row["id"])
            for row in subnets
            if row["id"] and fields(row, "source_rank id") in subnet_keys
        ]
        return [
            (field, row["pos"], row["source_rank"], key)
            for field, hits in matches.items()
            for row, key in hits
        ]

    def ipam_children(self):
        records = group_by(
            (row | {"id": row["entry_id"]} for row in self.entries),
            lambda row: row["kind"],
        )
        records |= {
            "subnets": self.table("ipam_subnets"),
            "addresses": self.table("ipam_addresses"),
        }
        relationships = [
            ("subnets", f"{parent}_id", f"{parent}s")
            for parent in ("section", "vlan", "vrf", "device")
        ]
        relationships += [
            ("addresses", f"{parent}_id", f"{parent}s")
            for parent in ("subnet", "device")
        ]
        for child, foreign_key, parent in [
            *relationships,
            ("vlans", "domain_id", "l2domains"),
        ]:
            parent_keys = {fields(row, "source_rank id") for row in records[parent]}
            for rank, parent_id, child_id in {
                fields(row, f"source_rank {foreign_key} id") for row in records[child]
            }:
                if (
                    rank is not None
                    and parent_id
                    and child_id
                    and (rank, parent_id) in parent_keys
                ):
                    yield rank, parent, parent_id, child, child_id

    def address_reconciliation(self):
        source_counts = Counter(
            ip
            for ip, _ in {
                fields(row, "ip source_rank") for row in self.table("ipam_addresses")
            }
        )
        host_ips = (
            {iface["ip"] for iface in host["interfaces"] or () if iface}
            for host in self.table("mon_hosts")
        )
        host_counts = Counter(ip for ips in host_ips for ip in ips)
        for ip in filter(
            networks_around,
            {
                *source_counts,
                *host_counts,
                *(flow[col] for flow in self.flows for col in IP_COLUMNS),
            },
        ):
            timestamps = [
                flow["ts"] for flow in self.flows if ip in map(flow.get, IP_COLUMNS)
            ]
            yield ip, source_counts[ip], host_counts[ip], len(timestamps), max(
                timestamps, default=None
            )

    def flow_applications(self):
        for flow_id, ip, port in (
            fields(flow, "flow_id server_ip server_port") for flow in self.flows
        ):
            yield flow_id, ip, port, self.applications.get((ip, str(port)))

    def flow_unmatched_services(self):
        matched_ids = {
            flow_id for flow_id, names, _ in self.flow_profile_match() if names
        }
        unmatched = (
            flow
            for flow in self.flows
            if flow["server_ip"] and flow["flow_id"] not in matched_ids
        )
        for key, rows in group_by(
            unmatched, lambda flow: fields(flow, "server_ip server_port protocol")
        ).items():
            clients, app_name = distinct_non_empty(
                rows, "client_ip"
            ), self.applications.get((key[0], str(key[1])))
            public_count = sum(not self.is_private(client) for client in clients)
            yield *key, app_name, len(rows), len(clients), public_count, max(
                row["ts"] for row in rows
            )

    def flow_new_services(self):
        past_flows = (
            flow
            for flow in self.flows
            if flow["ts"] < ago() and flow["server_port"] is not None
        )
        for (ip, port), rows in group_by(
            past_flows, lambda flow: fields(flow, "server_ip server_port")
        ).items():
            if (
                ip
                and port < 49152
                and (first_seen := min(row["ts"] for row in rows)) >= ago(days=1)
            ):
                app_name = self.applications.get((ip, str(port))) or "not defined"
                yield ip, port, first_seen, len(rows), len(
                    distinct_non_empty(rows, "client_ip")
                ), app_name

    def host_inbound_by_first_client(self):
        inbound = (
            flow
            for flow in self.flows
            if flow["client_ip"] and flow["server_ip"] in self.hosts
        )
        windows = group_by(
            inbound,
            lambda flow: (flow["server_ip"], floor_time(flow["ts"], 30) + 30 * MINUTE),
        )
        for key, rows in windows.items():
            first_client = min(fields(row, "ts flow_id client_ip") for row in rows)[2]
            client_count = len(distinct_non_empty(rows, "client_ip"))
            yield *key, first_client, *(
                (client_count, 0)
                if self.is_private(first_client)
                else (0, client_count)
            )

    def alert_flow_evidence(self):
        for alert in {
            row["alert_id"]: row for row in self.alerts if any(map(row.get, IP_COLUMNS))
        }.values():
            matches = (
                flow
                for flow in self.flows
                if all(flow[col] == alert[col] for col in IP_COLUMNS if alert[col])
            )
            start = alert["ts"] - 60 * MINUTE
            ts_by_flow_id = {
                flow["flow_id"]: flow["ts"]
                for flow in matches
                if start <= flow["ts"] < alert["ts"]
            }
            yield alert["alert_id"], len(ts_by_flow_id), max(
                ts_by_flow_id.values(), default=None
            )
