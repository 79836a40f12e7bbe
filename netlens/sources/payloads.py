"""Parse saved API responses and messages, stored as rows of ``(payload_id, received_at, kind, origin, body)``.

Each body is parsed against a declared schema. Malformed ones never fail a read; ``count_payload_outcomes`` counts them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from netlens.functions.columns import fill_null, recode
from netlens.functions.json_values import (
    STRICT_JSON_OPTIONS,
    STRING_ARRAY,
    mark_strings,
    unless_string,
)
from netlens.functions.numbers import parse_digits
from netlens.operators.parsing import add_columns_with_pushdown_barrier, parse_objects
from netlens.operators.ranking import number_rows
from netlens.schemas import BOOLEAN, HOST_FIELDS, TEXT, make_struct, string_fields
from netlens.sources.files import source_name

log = logging.getLogger(__name__)

# The monitoring API returns {result: [...]}; the IPAM APIs return {success, data: [...]}.
MONITORING_KINDS = HOST_RESPONSE, ITEM_RESPONSE, HISTORY_RESPONSE = (
    "host_response",
    "item_response",
    "history_response",
)
SUBNET_RESPONSE = "subnets"
ADDRESS_RESPONSE = "addresses"
IPAM_KINDS = ("sections", "vlans", "vrfs", "l2domains", "devices", "tags")
RESPONSE_KINDS = (*MONITORING_KINDS, SUBNET_RESPONSE, ADDRESS_RESPONSE, *IPAM_KINDS)

# Elements are parsed individually after exploding, so a malformed one cannot affect the rest of the array.
_RESPONSE_SCHEMA = make_struct(result=STRING_ARRAY, success=BOOLEAN, data=STRING_ARRAY)
_HOST_SCHEMA = make_struct(hostid=TEXT, **HOST_FIELDS)
_SAMPLE_SCHEMA = make_struct(**string_fields("itemid", "clock", "value"))
_IPAM_ENTRY_SCHEMA = make_struct(
    **string_fields("id", "name", "hostname", "type", "vlanId", "number", "domainId")
)
_DEVICE_SCHEMA = make_struct(ip=TEXT, additional=MapType(TEXT, TEXT))
_MAX_CLOCK = 10**11 - 1


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file ``<folder>/<kind>/<origin>/<name>`` as one payload, assigning IDs in path order."""
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        "_metadata.file_path",
        F.col("_metadata.file_modification_time").alias("received_at"),
        source_name(levels_up=2).alias("kind"),
        source_name(levels_up=1).alias("origin"),
        F.col("value").alias("body"),
    )
    return (
        number_rows(files_df, ["file_path"])
        .withColumnRenamed("row_pos", "payload_id")
        .drop("file_path")
    )


def parse_payloads(
    payloads_df: DataFrame, kinds: Sequence[str], schema: StructType
) -> DataFrame:
    """Filter payloads to ``kinds`` and parse their bodies; see ``parse_objects`` for the added columns."""
    return parse_objects(payloads_df.filter(F.col("kind").isin(*kinds)), "body", schema)


def _extract_elements(response: Column) -> Column:
    is_monitoring = F.col("kind").isin(*MONITORING_KINDS)
    return F.when(is_monitoring, response["result"]).when(
        response["success"], response["data"]
    )


def _parse_responses(payloads_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Parse responses and add ``elements``, an array of unparsed elements that is null unless the request succeeded."""
    return parse_payloads(payloads_df, kinds, _RESPONSE_SCHEMA).withColumn(
        "elements", _extract_elements(F.col("parsed"))
    )


def read_elements(
    payloads_df: DataFrame, kinds: Sequence[str], schema: StructType
) -> DataFrame:
    """Explode the successful responses of the given kinds into one row per ``element``, parsed with ``schema``.

    ``place`` is the element's zero-based index. A field of the wrong type is null; duplicate keys keep the last value.
    """
    responses_df = add_columns_with_pushdown_barrier(
        _parse_responses(payloads_df, kinds),
        marks=mark_strings("body", _RESPONSE_SCHEMA),
    )
    exploded = F.posexplode(
        F.zip_with("elements", _extract_elements(F.col("marks")), unless_string)
    ).alias("place", "raw")
    # A variant cast nulls only the innermost mismatched field. Variants may reject duplicate keys; from_json does not.
    element = F.coalesce(
        F.try_parse_json("raw").try_cast(schema),
        F.from_json("raw", schema, STRICT_JSON_OPTIONS),
    )
    return add_columns_with_pushdown_barrier(
        responses_df.select("payload_id", "kind", "origin", exploded), element=element
    ).drop("raw")


def count_payload_outcomes(
    payloads_df: DataFrame, kinds: Sequence[str] = RESPONSE_KINDS
) -> DataFrame:
    """Count responses per kind as ``succeeded``, ``failed`` (an error response) or ``broken`` (not a JSON object)."""
    is_malformed = F.col("defect").isNotNull()
    is_success = F.col("elements").isNotNull()
    return (
        _parse_responses(payloads_df, kinds)
        .groupBy("kind")
        .agg(
            F.count_if(is_success).alias("succeeded"),
            F.count_if(~is_success & ~is_malformed).alias("failed"),
            F.count_if(is_malformed).alias("broken"),
            F.sum(fill_null(F.array_size("elements"), 0)).alias("entries"),
        )
    )


def log_outcomes(payloads_df: DataFrame, kinds: Sequence[str]) -> set[str]:
    """Log the response outcome counts per kind and return the kinds with at least one successful response."""
    outcomes = count_payload_outcomes(payloads_df, kinds).collect()
    for outcome in outcomes:
        log.info(
            "%(kind)s: %(succeeded)d succeeded, %(failed)d failed, %(broken)d broken",
            outcome.asDict(),
        )
    return {outcome.kind for outcome in outcomes if outcome.succeeded}


def read_host_export(payloads_df: DataFrame) -> DataFrame:
    """Extract host records from saved responses, nested like the host table but with ``hostid`` as a string."""
    hosts_df = read_elements(payloads_df, [HOST_RESPONSE], _HOST_SCHEMA)
    return hosts_df.select("payload_id", F.col("place").alias("host_pos"), "element.*")


def read_history_export(payloads_df: DataFrame) -> DataFrame:
    """Extract samples from saved responses. IDs and clocks that are not all digits are null; values remain strings."""
    samples_df = read_elements(payloads_df, [HISTORY_RESPONSE], _SAMPLE_SCHEMA).select(
        "payload_id",
        F.col("place").alias("sample_pos"),
        parse_digits("element.itemid", max_digits=18).alias("itemid"),
        parse_digits("element.clock", max_digits=18).alias("clock"),
        "element.value",
    )
    timestamp = F.timestamp_seconds(
        F.when(F.col("clock") <= _MAX_CLOCK, F.col("clock"))
    )
    return samples_df.select(
        "payload_id", "sample_pos", "itemid", "clock", timestamp.alias("ts"), "value"
    )


def read_ipam_export(payloads_df: DataFrame) -> DataFrame:
    """Normalize sections, VLANs, VRFs, layer-2 domains, devices and tags from all IPAM sources to a common schema."""

    def get_field(name: str) -> Column:
        return F.col("element")[name]

    label_by_kind = {
        "vlans": get_field("number"),
        "devices": get_field("hostname"),
        "tags": get_field("type"),
    }
    return read_elements(payloads_df, IPAM_KINDS, _IPAM_ENTRY_SCHEMA).select(
        "payload_id",
        F.col("place").alias("entry_pos"),
        "kind",
        parse_digits("origin").cast("int").alias("source_rank"),
        recode("kind", {"vlans": get_field("vlanId")}, default=get_field("id")).alias(
            "entry_id"
        ),
        recode("kind", label_by_kind, default=get_field("name")).alias("label"),
        recode("kind", {"vlans": get_field("domainId")}).alias("domain_id"),
    )


def read_devices(payloads_df: DataFrame) -> DataFrame:
    """Extract device observations: ``payload_id``, ``received_at``, ``ip`` and the attribute map ``additional``."""
    devices_df = parse_payloads(payloads_df, ["device"], _DEVICE_SCHEMA).filter(
        F.col("defect").isNull()
    )
    return devices_df.select(
        "payload_id", "received_at", "parsed.ip", "parsed.additional"
    )
