import ipaddress
from random import Random

import pytest

from netlens.operators.ipam_capacity import first_free_address, subnet_usage
from netlens.operators.subnets import PrivacyClassifier, lookup_cidr, outermost_networks
from netlens.schemas import (
    IPAM_ADDRESSES,
    IPAM_SUBNETS,
    SUBNET_LOOKUP,
    TEXT,
    make_struct,
)
from tests.support import to_dicts, to_mapping, physical_plan, table


def addresses(spark, texts):
    return table(spark, make_struct(ip=TEXT), ({"ip": ip} for ip in texts))


def lookup(spark, *entries):
    rows = (
        {"row_no": n, "cidr": cidr, "name": str(n), "privacy": label}
        for n, (cidr, label) in enumerate(entries)
    )
    return table(spark, SUBNET_LOOKUP, rows)


@pytest.mark.parametrize("shortest", [0, 14])
def test_longest_prefix_match_agrees_with_brute_force(spark, either_join, shortest):
    rng = Random(shortest)

    def random_address():
        base_ip = rng.choice([0, 0x0A020304, 0x7FFFFFFF, 0xFFFFFFFF])
        return ipaddress.IPv4Address(
            base_ip ^ rng.getrandbits(rng.choice([2, 8, 10, 16, 20, 32]))
        )

    cidrs = [f"{random_address()}/{rng.randint(shortest, 32)}" for _ in range(300)]
    networks = [ipaddress.ip_network(cidr, strict=False) for cidr in cidrs]
    ips = {random_address() for _ in range(500)} | {
        ip for network in networks for ip in (network[0], network[-1])
    }

    def find_longest_prefix_match(address):
        matches = [
            (network.prefixlen, row_no)
            for row_no, network in enumerate(networks)
            if address in network
        ]
        return str(max(matches)[1]) if matches else None

    matched_df = lookup_cidr(
        addresses(spark, map(str, ips)),
        "ip",
        lookup(spark, *((c, "") for c in cidrs)),
        ["name"],
    )
    assert to_mapping(matched_df, "ip", "name") == {
        str(address): find_longest_prefix_match(address) for address in ips
    }


def test_cidr_lookup_avoids_shuffle(spark):
    matched_df = lookup_cidr(
        addresses(spark, ["10.0.0.1"]),
        "ip",
        lookup(spark, ("10.0.0.0/8", "")),
        ["name"],
    )
    assert "Exchange hashpartitioning" not in physical_plan(matched_df)


def test_privacy_classifier_uses_only_explicit_labels(spark):
    entries = [
        ("10.0.0.0/8", "Private"),
        ("10.0.0.1/32", ""),
        ("10.1.0.0/16", "private"),
        ("10.2.0.0/16", "Public"),
    ]
    ips_df = addresses(
        spark, ["10.0.0.1", "10.1.0.1", "10.2.0.1", "192.168.0.1", "::1"]
    )
    flags = to_mapping(
        PrivacyClassifier(lookup(spark, *entries)).flag(ips_df, "ip"), "ip", "private"
    )
    assert [address for address, is_private in flags.items() if is_private] == [
        "10.0.0.1"
    ]


def test_outermost_networks_have_no_parent(spark):
    cidrs = [
        "10.0.0.0/16",
        "10.0.0.0/24",
        "10.0.7.0/24",
        "10.1.0.9/24",
        "10.1.0.0/24",
        "nonsense",
    ]
    outermost_df = outermost_networks(lookup(spark, *((cidr, "") for cidr in cidrs)))
    assert sorted(row["cidr"] for row in to_dicts(outermost_df)) == [
        "10.0.0.0/16",
        "10.1.0.0/24",
    ]


def test_subnet_capacity_edge_cases(spark):
    cases = [
        (
            "0.0.0.0/0",
            ["0.0.0.1", "0.0.0.2", "0.0.0.2", "0.0.0.4"],
            2**32 - 2,
            3,
            "0.0.0.3",
        ),
        ("10.0.0.0/30", ["10.0.0.0", "10.0.0.1", "10.0.0.2", "10.0.0.3"], 2, 2, None),
        ("10.0.0.1/31", ["10.0.0.0"], 2, 1, "10.0.0.1"),
        ("255.255.255.255/32", ["255.255.255.255"], 1, 1, None),
        ("10.0.0.0/24", ["10.0.0.2", "10.9.9.9"], 254, 1, "10.0.0.1"),
    ]
    subnet_rows, address_rows = [], []
    for pos, (cidr, used_ips, *_) in enumerate(cases):
        network, mask = cidr.split("/")
        subnet_rows.append(
            {
                "pos": pos,
                "source_rank": 0,
                "id": str(pos),
                "subnet": network,
                "mask": mask,
            }
        )
        address_rows += [
            {"source_rank": 0, "subnet_id": str(pos), "ip": address}
            for address in used_ips
        ]
    tables = table(spark, IPAM_SUBNETS, subnet_rows), table(
        spark, IPAM_ADDRESSES, address_rows
    )
    actual = to_dicts(
        subnet_usage(*tables)
        .join(first_free_address(*tables), ["pos", "cidr"])
        .orderBy("pos")
    )
    assert [(row["capacity"], row["used"], row["first_free"]) for row in actual] == [
        case[2:] for case in cases
    ]
