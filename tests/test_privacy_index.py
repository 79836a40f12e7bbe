"""Tests for the size of the privacy classifier's index, using a synthetic subnet lookup."""

from netlens.operators.lookup import BROADCAST_BYTES_SETTING
from netlens.operators.subnets import PrivacyClassifier
from netlens.schemas import SUBNET_LOOKUP, TEXT, make_struct
from tests.support import configured, to_mapping, physical_plan, table


def test_lookup_with_many_host_entries_does_not_shuffle_input(spark):
    privacy_by_ip = {
        f"10.0.{n // 256}.{n % 256}": ("Private", "Public", None)[n % 3]
        for n in range(1024)
    }
    entries = [
        {"row_no": 0, "cidr": f"{ip}/32", "privacy": privacy}
        for ip, privacy in privacy_by_ip.items()
    ]
    entries.append({"row_no": 1, "cidr": "10.0.0.0/8", "privacy": "Private"})
    expected = {ip: privacy != "Public" for ip, privacy in privacy_by_ip.items()}
    expected |= {"10.255.0.1": True, "11.0.0.1": False, "::1": False, None: False}
    ips_df = table(spark, make_struct(ip=TEXT), ({"ip": ip} for ip in expected))
    with configured(spark, {BROADCAST_BYTES_SETTING: "2000"}):
        flagged_df = PrivacyClassifier(table(spark, SUBNET_LOOKUP, entries)).flag(
            ips_df, "ip"
        )
    assert (
        "hashpartitioning" not in physical_plan(flagged_df)
        and to_mapping(flagged_df, "ip", "private") == expected
    )
