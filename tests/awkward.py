"""Generate small synthetic test tables from boundary values and malformed data.

Low cardinality makes key collisions, timestamp ties and nested ranges far more common than in realistic data.
"""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from netlens.functions.times import to_epoch_ms
from netlens.plans import AS_OF

VALID_IPS = [
    "10.0.0.0",
    "10.0.0.1",
    "10.0.0.2",
    "10.0.0.3",
    "10.0.1.1",
    "10.1.0.1",
    "200.0.0.9",
    "255.255.255.255",
]
IPS = VALID_IPS * 2 + [
    None,
    "",
    "-",
    "::1",
    "10.0.0.01",
    "10.0.0.1\n",
    " 10.0.0.1",
    "256.0.0.1",
    "0.0.0.0",
]
CIDRS = [
    "0.0.0.0/0",
    "10.9.9.9/8",
    "10.0.0.0/15",
    "10.0.0.0/16",
    "10.0.0.0/17",
    "10.0.0.0/23",
    "10.0.0.0/24",
]
CIDRS += [
    "10.0.0.1/30",
    "10.0.0.0/30",
    "10.0.0.2/31",
    "10.0.0.1/32",
    "128.0.0.0/1",
    "255.255.255.255/32",
]
INVALID_CIDRS = [
    "10.0.0.0/33",
    "10.0.0.0/08",
    "10.0.0.0",
    "::/0",
    " 10.0.0.0/8",
    "10.0.0.0/8\n",
    "",
]
TEXTS = [
    None,
    "",
    "a",
    "A",
    " a ",
    'say "hi", \\ ok',
    "two\r\nlines\n",
    "żółć 夜 😀",
    chr(0xFFFF),
    "[x]",
    "50% *~+",
]
ALERT_NAMES = ["Horizontal Scan"] * 3 + [
    "High Client Network Latency",
    "Alert",
    "",
    None,
    'a "b"\n\\ 😀*~',
]
SEVERITIES = [
    "Critical",
    "HIGH",
    "high",
    "Medium",
    "low",
    "Info",
    " High",
    "very HIGH",
    "unknown",
    "",
    None,
]
LEVELS = ["Critical", "Major", "minor", "Odd", "", None]
FLAG_VALUES = ["true", "TRUE", "false", "False", "1", " true", None]
IDS = ["1", "2", "3", "0", "", None]

_BOUNDARY_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 5, 10, 15, 30, 60, 65, 24 * 60, 7 * 24 * 60, 30 * 24 * 60)
]
_JITTER_OFFSETS = [
    timedelta(microseconds=count) for count in (0, 0, 1, -1, 9_999_999, -10_000_000)
]


class _RandomDataGenerator(Random):
    def moment(self):
        return AS_OF - self.choice(_BOUNDARY_OFFSETS) + self.choice(_JITTER_OFFSETS)

    def row(self, **choices: list) -> dict:
        return {name: self.choice(values) for name, values in choices.items()}

    def sparse(self, **choices: list) -> dict:
        return {
            name: value
            for name, value in self.row(**choices).items()
            if self.random() < 0.9
        }

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def text_of(self, value: object) -> str:
        """Serialize to JSON, occasionally returning padded, truncated, concatenated or non-object text instead."""
        text = json.dumps(value, ensure_ascii=self.random() < 0.5)
        corrupted = [
            f" {text}\r\n",
            text[: len(text) // 2],
            text + text,
            f"{text},{text}",
            f"{text}]",
            "[]",
            "null",
            "7",
        ]
        return (
            self.choice([*corrupted, "{'a': 1}", "", " \t"])
            if self.random() < 0.15
            else text
        )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    flows = [
        {"flow_id": index, "ts": rng.moment()}
        | rng.row(
            client_ip=IPS, server_ip=IPS, protocol=["TCP", "TCP", "tcp", "UDP", None]
        )
        | rng.row(server_port=[-1, 0, 22, 80, 80, 81, 49151, 49152, None])
        for index in range(900)
    ]
    alerts = [
        {"alert_id": index, "ts": rng.moment()}
        | rng.row(
            alert_name=ALERT_NAMES,
            rule_type=TEXTS,
            severity=SEVERITIES,
            threshold_level=LEVELS,
        )
        | rng.row(
            client_ip=IPS[4:20],
            server_ip=IPS[12:20],
            seen=FLAG_VALUES,
            false_positive=FLAG_VALUES,
        )
        | rng.row(mitre_tactic=TEXTS, mitre_technique=TEXTS, mitre_id=TEXTS)
        for index in range(500)
    ]
    return {
        "flows": flows + rng.sample(flows, 60),
        "alerts": alerts + rng.sample(alerts, 40),
        "incidents": [_make_incident(rng, index) for index in range(60)],
        "ids_log": [_make_log_line(rng, index) for index in range(1500)],
        "mon_hosts": [_make_host(rng, index) for index in range(30)],
        "mon_items": [_make_item(rng, index) for index in range(300)],
        "mon_history": [_make_sample(rng) for _ in range(9000)],
        "ipam_subnets": [_make_subnet(rng, index) for index in range(50)],
        "ipam_addresses": [_make_address(rng, index) for index in range(250)],
        "subnet_lookup": [
            {"row_no": index * 3}
            | rng.row(
                cidr=CIDRS * 2 + INVALID_CIDRS,
                name=TEXTS,
                description=TEXTS,
                site=TEXTS,
            )
            | rng.row(
                privacy=[
                    "Private",
                    "Private",
                    "Public",
                    "private",
                    "Private ",
                    "",
                    None,
                ]
            )
            for index in range(40)
        ],
        "lookup_rows": [_make_lookup_row(rng, index) for index in range(300)],
        "saved_payloads": [_make_payload(rng, index) for index in range(700)],
    }


def _make_incident(rng: _RandomDataGenerator, index: int) -> dict:
    return (
        {"issue_key": f"IT-{index}", "status": "any", "created": rng.moment()}
        | rng.row(
            project=["IT", "IT", "OPS"], summary=[name or "" for name in ALERT_NAMES]
        )
        | rng.row(
            status_category=["To Do", "Done", "Done"],
            closed_at=[rng.moment(), rng.moment(), None],
        )
        | rng.row(client_ip=IPS[4:20], server_ip=IPS[12:20])
    )


def _make_log_line(rng: _RandomDataGenerator, index: int) -> dict:
    timestamps = [
        rng.moment().strftime("%Y-%m-%dT%H:%M:%S.%f") + zone
        for zone in ("", "Z", "+0000", "+02:00", "-0330")
    ]
    edge_timestamps = [
        "2025-02-30T00:00:00",
        "2025-03-09 10:00:00",
        "2025-03-09T24:00:00",
        "2025-03-09T10:00:00.1234567",
    ]
    edge_timestamps += [
        "1970-01-01T00:00:00Z",
        "1970-01-01T01:00:00+0200",
        "2025-03-09T02:30:00",
        "2025",
        "",
        None,
    ]
    ports = [80, 80, 443, 50000, 0, None] * 3 + ["80", 80.0, True, [80]]
    event = rng.sparse(
        timestamp=timestamps * 8 + edge_timestamps,
        event_type=["alert"] * 6 + ["anomaly"] * 4 + ["Alert", "dns", "", None],
        flow_id=[0, 2**53 + 1, "7", 1.5],
        src_ip=IPS,
        dest_ip=IPS,
        src_port=ports,
        dest_port=ports,
        proto=TEXTS,
        alert=[
            rng.sparse(
                signature_id=[0, 1, 2, 3, "1"],
                signature=TEXTS,
                category=TEXTS,
                rev=[0, "x", 2**40],
            )
        ]
        * 9
        + [{"signature_id": 1, "action": "blocked", "category": "rare"}, [], "alert"],
        anomaly=[rng.sparse(event=TEXTS, type=[*TEXTS, "stream"])],
    )
    files = ["ids-20250309-10.json", "ids-20250309-11.json", "ids-20250309-12.json"]
    if index < 2:
        return {
            "line_no": index,
            "sensor": ("s1", "idle")[index],
            "log_file": "ids-20250309-13.json",
            "line": " ",
        }
    return {"line_no": index, "line": rng.text_of(event)} | rng.row(
        sensor=["s1", "s2", "s3"], log_file=files
    )


def _make_host(rng: _RandomDataGenerator, index: int) -> dict:
    interfaces = rng.some(
        lambda: rng.row(type=["1", "2", "3", None], ip=IPS, main=["1", "1", "0", None]),
        3,
    )
    groups = rng.some(lambda: rng.row(name=TEXTS[:4]), 3)
    inventory = rng.row(
        name=TEXTS[:4], hostname=TEXTS[:4], os=TEXTS, serialno_a=TEXTS, notes=TEXTS
    )
    return {"hostid": index, "host": rng.choice(TEXTS[1:])} | rng.row(
        name=TEXTS,
        status=["0", "1", "5", None],
        interfaces=[interfaces] * 4 + [[None, *interfaces], None],
        inventory=[inventory, inventory, None],
        hostgroups=[groups] * 4 + [[None, *groups], None],
    )


def _make_item(rng: _RandomDataGenerator, index: int) -> dict:
    keys = [
        "system.cpu.load[all]",
        "system.cpu.util",
        "vm.memory.util[a[b]]",
        "icmppingloss",
        "icmppingsec[]",
    ]
    return {"itemid": index, "hostid": index // 12} | rng.row(
        name=[
            "ICMP response time",
            "Max ICMP response time",
            "ICMP loss",
            "icmp",
            "Load",
        ],
        key_=keys * 4 + ["icmppingsec2", "ICMPPINGSEC", ""],
    )


def _make_sample(rng: _RandomDataGenerator) -> dict:
    valid_values = ["0", "100", "0.25", "0.35", "6.25", " 1e1 ", "+.5", "7.", "12.345"]
    invalid_values = [
        "-1",
        "100.01",
        "nan",
        "Infinity",
        "1d",
        "0x10",
        "1e999",
        "",
        None,
    ]
    minute = int(AS_OF.timestamp()) - 60 * rng.choice([1, 2, 6, 21, 22, 30, 31, 50])
    clock = minute + rng.choice([0, 29, 30, 31, 45, 46])
    return {
        "itemid": rng.randrange(130),
        "clock": clock,
        "value": rng.choice(valid_values * 6 + invalid_values),
    }


def _make_subnet(rng: _RandomDataGenerator, index: int) -> dict:
    network, _, mask = rng.choice(CIDRS * 2 + INVALID_CIDRS).partition("/")
    return {"pos": index} | rng.row(
        source_rank=[0, 1, 2],
        id=IDS,
        subnet=[network] * 9 + [None],
        mask=[mask] * 9 + [None],
        description=TEXTS[:4] + ["DHCP range", "temp net", "Temp"],
        section_id=IDS,
        vlan_id=IDS,
        vrf_id=IDS,
        device_id=IDS,
    )


def _make_address(rng: _RandomDataGenerator, index: int) -> dict:
    return {"pos": index} | rng.row(
        source_rank=[0, 1, 2],
        id=IDS,
        subnet_id=[*IDS, "404"],
        ip=IPS + VALID_IPS[:4] * 3,
        hostname=TEXTS[:4],
        description=TEXTS[:4] + ["DHCP range", "retired box"],
        mac=TEXTS,
        state=["0", "1", "2", "3", "9", "", None],
        device_id=IDS,
        tag_id=IDS,
        last_seen=[
            "2025-03-09 02:30:00",
            "0000-00-00 00:00:00",
            "2025-3-9 2:30:00",
            "2025-02-29 00:00:00",
            None,
        ],
    )


def _make_lookup_row(rng: _RandomDataGenerator, index: int) -> dict:
    port_bounds = ["", None, "22", "80", "080", "81", "x"]
    networks = CIDRS[3:] + ["", None, "10.0.0/8"]
    list_names = ["alert_allow", "alert_deny", "anomaly_allow", "anomaly_deny", "other"]
    rare_lookups = [
        (
            "profiles",
            [
                TEXTS,
                networks,
                networks,
                port_bounds,
                port_bounds,
                ["TCP", "UDP", "", None],
            ],
        ),
        (
            "profiles",
            [TEXTS, CIDRS[:4], CIDRS[:4], ["0", "80"], ["80", "49151"], ["TCP"]],
        ),
        ("ids_lists", [["s1", "s2"], list_names, ["1", "2", "01", "a", "", None]]),
    ]
    common_lookups = [
        ("apps", [IPS, ["22", "80", "080", " 80", "-1", None], TEXTS]),
        ("routes", [ALERT_NAMES, ["chat", "card", "ticket", "pager"], LEVELS, LEVELS]),
        (
            "thresholds",
            [IPS, ["0", "3", "-1", "x", None], ["0", "2", "1234567890", ""]],
        ),
    ]
    name, columns = rng.choice(rare_lookups + common_lookups * 4)
    length = rng.choice([6] * 8 + ([0, 4, 5] if name == "profiles" else [0, 1, 2, 3]))
    return {
        "row_no": index,
        "lookup_name": name,
        "cells": [rng.choice(values) for values in columns[:length]],
    }


def _make_payload(rng: _RandomDataGenerator, index: int) -> dict:
    def make_ipam_entry() -> dict | None:
        fields = rng.sparse(
            id=IDS,
            vlanId=IDS,
            domainId=IDS,
            name=TEXTS,
            hostname=TEXTS,
            type=TEXTS,
            number=TEXTS,
        )
        return rng.choice([fields] * 8 + [None, 5])

    def make_host_entry() -> dict | None:
        record = _make_host(rng, rng.randrange(5))
        exported_record = record | {
            "hostid": str(record["hostid"]),
            "inventory": record["inventory"] or [],
        }
        return rng.choice([exported_record] * 8 + [None])

    def make_history_entry() -> dict:
        clocks = ["1741500000", "9" * 11, "1" * 12, ""]
        return rng.sparse(
            itemid=["1", "007", "-1", "9" * 19], clock=clocks, value=TEXTS
        )

    def make_metric_row(columns: list[str]) -> list:
        timestamps = [
            to_epoch_ms(AS_OF) - 60_000 * minutes + 715 for minutes in (1, 2, 21)
        ] * 2 + ["1", 1.0, None]
        pools = {"timestamp": timestamps, "ip": IPS, "hostname": TEXTS}
        values = [
            rng.choice(pools.get(name, [0, 0.1, 1e-7, 12, "0.5", True, None]))
            for name in columns
        ]
        return rng.choice([values] * 8 + [values[:3], [*values, 1], "row", None])

    metric_columns = [
        "timestamp",
        "ip",
        "hostname",
        "response_time",
        "cpu_load",
        "memory_usage",
        "packet_loss",
    ]
    shuffled_columns = rng.sample([*metric_columns, "ip", "IP"], 7)
    counts = [0, 1, 2, 5, 6, 0.5, 5.5, "9", "NaN", True, None]
    addresses = [{"addressString": rng.choice(IPS)}, {}, None, "10.0.0.1"]
    ipam_body = rng.sparse(
        success=[True] * 6 + [False, "true", 1],
        data=[rng.some(make_ipam_entry, 4)] * 6 + [{}, None],
    )
    bodies = dict.fromkeys(
        ["sections", "vlans", "vrfs", "l2domains", "devices", "tags"], ipam_body
    ) | {
        "host_response": rng.sparse(
            result=[rng.some(make_host_entry, 3)] * 8 + [{"hostid": "1"}]
        ),
        "history_response": rng.sparse(result=[rng.some(make_history_entry, 3)]),
        "metric_rows": rng.some(lambda: make_metric_row(metric_columns), 5),
        "metric_batch": rng.sparse(
            columns=[shuffled_columns],
            rows=[rng.some(lambda: make_metric_row(shuffled_columns), 5)],
        ),
        "device": rng.sparse(
            ip=IPS,
            additional=[
                rng.sparse(Hostname=TEXTS, status=TEXTS, Status=TEXTS),
                [],
                None,
            ],
        ),
        "alert_message": rng.sparse(
            id=TEXTS, name=TEXTS, Name=TEXTS, severity=SEVERITIES, timestamp=TEXTS[:3]
        )
        | rng.sparse(
            unixTimestamp=[17, "17", None], clientIp=addresses, serverIp=addresses
        )
        | rng.sparse(alertFlagThresholdLevel=LEVELS),
        "check_alerts": rng.sparse(
            value=counts, severity_critical=counts, severity_high=counts, message=TEXTS
        ),
        "check_services": rng.sparse(value=counts, Value=counts, message=TEXTS),
        "check_connections": rng.sparse(Public_Connections_To_Node=counts),
    }
    kind = rng.choice(list(bodies))
    origins = (
        VALID_IPS
        if kind.startswith("check")
        else ["0", "1", "2", "01", "x", "1234567890"]
    )
    return {
        "payload_id": index,
        "received_at": rng.moment(),
        "kind": kind,
        "origin": rng.choice(origins),
        "body": rng.text_of(bodies[kind]),
    }
