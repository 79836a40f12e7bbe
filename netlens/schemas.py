"""Explicit schemas for the telemetry tables. Input schemas are never inferred."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampType()

_ADDRESS_METADATA = {"logical": "ip4"}
_ADDRESS_FIELD_PATTERN = re.compile(r"(\w+)\s+ip4(?=\s*(?:,|$))")


def make_struct(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def string_fields(*names: str) -> dict[str, DataType]:
    """Map each name to the string type, for unpacking into ``make_struct``."""
    return dict.fromkeys(names, TEXT)


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    return StructType(schema.fields + make_struct(**fields).fields)


def mark_address_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema with the named fields tagged as IPv4 addresses, which are strings validated at ingest."""
    address_fields = {
        name: StructField(name, TEXT, metadata=_ADDRESS_METADATA) for name in names
    }
    return StructType([address_fields.get(field.name, field) for field in schema])


def get_address_fields(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.metadata == _ADDRESS_METADATA]


def parse_fields(ddl: str) -> StructType:
    """Parse a DDL string such as ``ts timestamp, peer ip4``, accepting Spark's types plus ``ip4``."""
    schema = StructType.fromDDL(_ADDRESS_FIELD_PATTERN.sub(r"\1 string", ddl))
    return mark_address_fields(schema, *_ADDRESS_FIELD_PATTERN.findall(ddl))


FLOWS = make_struct(
    flow_id=LONG,
    ts=TIME,
    client_ip=TEXT,
    server_ip=TEXT,
    server_port=INT,
    protocol=TEXT,
)

ALERTS = make_struct(
    alert_id=LONG,
    ts=TIME,
    **string_fields(
        "alert_name",
        "rule_type",
        "severity",
        "threshold_level",
        "client_ip",
        "server_ip",
    ),
    **string_fields(
        "seen", "false_positive", "mitre_tactic", "mitre_technique", "mitre_id"
    ),
)

INCIDENTS = make_struct(
    **string_fields(
        "issue_key", "project", "summary", "assignee", "status", "status_category"
    ),
    created=TIME,
    closed_at=TIME,
    **string_fields("client_ip", "server_ip"),
)

LOG_LINES = make_struct(line_no=LONG, sensor=TEXT, log_file=TEXT, line=TEXT)

HOST_FIELDS = {
    **string_fields("host", "name", "status", "available"),
    "interfaces": ArrayType(make_struct(**string_fields("type", "ip", "main"))),
    "inventory": make_struct(
        **string_fields("name", "hostname", "os", "serialno_a", "notes")
    ),
    "hostgroups": ArrayType(make_struct(name=TEXT)),
}
HOSTS = make_struct(hostid=LONG, **HOST_FIELDS)
ITEMS = make_struct(itemid=LONG, hostid=LONG, name=TEXT, key_=TEXT)
HISTORY = make_struct(itemid=LONG, clock=LONG, value=TEXT)

IPAM_SUBNETS = make_struct(
    pos=LONG,
    source_rank=INT,
    **string_fields(
        "id",
        "subnet",
        "mask",
        "description",
        "section_id",
        "vlan_id",
        "vrf_id",
        "device_id",
    ),
)
IPAM_ADDRESSES = make_struct(
    pos=LONG,
    source_rank=INT,
    **string_fields(
        "id", "subnet_id", "ip", "hostname", "description", "mac", "owner", "state"
    ),
    **string_fields("device_id", "tag_id", "note", "last_seen"),
)

SUBNET_LOOKUP = make_struct(
    row_no=LONG, **string_fields("cidr", "name", "description", "privacy", "site")
)
LOOKUP_ROWS = make_struct(row_no=LONG, lookup_name=TEXT, cells=ArrayType(TEXT))
PAYLOADS = make_struct(
    payload_id=LONG, received_at=TIME, kind=TEXT, origin=TEXT, body=TEXT
)
