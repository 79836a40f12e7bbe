"""Tests for looking up traffic profiles by a hashed join key, using synthetic profiles and flows."""

import re

import pytest
from pyspark.sql import functions as F

from netlens.operators.profiles import ProfileMatcher
from netlens.schemas import FLOWS, make_struct, string_fields
from tests.support import to_mapping, physical_plan, table

PROFILES_SCHEMA = make_struct(
    **string_fields(
        "name", "client_cidr", "server_cidr", "port_from", "port_to", "protocol"
    )
)


@pytest.mark.parametrize("hashes", [2**62, 1])
def test_profiles_join_on_single_hash_key_and_collisions_cause_no_false_matches(
    spark, monkeypatch, hashes
):
    original_xxhash64 = F.xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda *keys: original_xxhash64(*keys) % hashes)
    rule = {
        "name": "web",
        "server_cidr": "10.0.0.0/24",
        "port_from": "80",
        "port_to": "80",
    }
    services = [
        ("10.0.0.1", 80),
        ("10.0.1.1", 80),
        ("10.0.0.1", -(2**31)),
        (None, 80),
        ("10.0.0.1", None),
    ]
    flows = [
        {"flow_id": n, "server_ip": ip, "server_port": port}
        for n, (ip, port) in enumerate(services)
    ]
    flagged_df = ProfileMatcher(table(spark, PROFILES_SCHEMA, [rule])).flag_allowed(
        table(spark, FLOWS, flows)
    )
    assert re.search(
        r"BroadcastHashJoin .*\], \[_lookup_key_0#\d+L\]", physical_plan(flagged_df)
    )
    assert to_mapping(flagged_df, "flow_id", "allowed") == {
        n: n == 0 for n in range(len(services))
    }
