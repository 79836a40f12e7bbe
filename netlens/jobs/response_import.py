"""Build the telemetry tables from saved API response files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.numbers import parse_digits
from netlens.operators.ranking import last_per_key
from netlens.schemas import make_struct, string_fields
from netlens.sources import payloads
from netlens.sources.snapshots import SnapshotTable
from netlens.sources.tables import TABLES, read_table, table_path

log = logging.getLogger(__name__)

# Maps each table to the response kind it is built from.
SOURCE_KINDS = {
    "mon_hosts": payloads.HOST_RESPONSE,
    "mon_items": payloads.ITEM_RESPONSE,
    "mon_history": payloads.HISTORY_RESPONSE,
    "ipam_subnets": payloads.SUBNET_RESPONSE,
    "ipam_addresses": payloads.ADDRESS_RESPONSE,
}
# Maps column names to IPAM API field names where the two differ.
IPAM_FIELD_NAMES = {
    "ipam_subnets": {
        "section_id": "sectionId",
        "vlan_id": "vlanId",
        "vrf_id": "vrfId",
        "device_id": "device",
    },
    "ipam_addresses": {
        "subnet_id": "subnetId",
        "device_id": "switch",
        "tag_id": "tag",
        "last_seen": "lastSeen",
    },
}


def import_responses(
    spark: SparkSession, responses_dir: str, data_dir: str
) -> list[str]:
    """Overwrite the tables in ``data_dir`` from the response files and return the names of the tables written.

    Tables with no successful response are left unchanged, so an API outage does not empty them.
    """

    def overwrite_table(table: str, df: DataFrame) -> None:
        SnapshotTable(spark, table_path(data_dir, table)).replace(
            df.select(*TABLES[table].names)
        )

    overwrite_table(
        "saved_payloads", payloads.read_response_files(spark, responses_dir)
    )
    saved = read_table(spark, data_dir, "saved_payloads")
    successful_kinds = payloads.log_outcomes(saved, list(SOURCE_KINDS.values()))
    tables = [table for table, kind in SOURCE_KINDS.items() if kind in successful_kinds]
    for table in tables:
        overwrite_table(
            table,
            (
                _parse_ipam_rows(saved, table)
                if table in IPAM_FIELD_NAMES
                else _MONITORING_PARSERS[table](saved)
            ),
        )
    log.info("imported %s from %s", tables, responses_dir)
    return ["saved_payloads", *tables]


def _latest_by_id(
    records: DataFrame, position_column: str, *id_columns: str
) -> DataFrame:
    """Drop records with invalid ids and deduplicate on the first id column, keeping the most recently fetched."""
    valid_records = records.withColumns(
        {name: parse_digits(name, max_digits=18) for name in id_columns}
    ).dropna(subset=list(id_columns))
    return last_per_key(valid_records, id_columns[:1], ["payload_id", position_column])


def _parse_hosts(saved: DataFrame) -> DataFrame:
    return _latest_by_id(payloads.read_host_export(saved), "host_pos", "hostid")


def _items(saved: DataFrame) -> DataFrame:
    elements = payloads.read_elements(
        saved,
        [payloads.ITEM_RESPONSE],
        make_struct(**string_fields(*TABLES["mon_items"].names)),
    )
    return _latest_by_id(
        elements.select("payload_id", "place", "element.*"), "place", "itemid", "hostid"
    ).fillna("")


def _parse_history(saved: DataFrame) -> DataFrame:
    return payloads.read_history_export(saved).dropna(subset=["itemid", "clock"])


_MONITORING_PARSERS = {
    "mon_hosts": _parse_hosts,
    "mon_items": _items,
    "mon_history": _parse_history,
}


def _parse_ipam_rows(saved: DataFrame, table: str) -> DataFrame:
    fetch_order = F.shiftleft("payload_id", 32) + F.col("place")
    derived_columns = {
        "pos": fetch_order,
        "source_rank": parse_digits("origin").cast("int"),
    }
    api_fields = {
        name: IPAM_FIELD_NAMES[table].get(name, name)
        for name in TABLES[table].names
        if name not in derived_columns
    }
    elements = payloads.read_elements(
        saved, [SOURCE_KINDS[table]], make_struct(**string_fields(*api_fields.values()))
    )
    rows = elements.withColumns(
        derived_columns
        | {name: F.col("element")[field] for name, field in api_fields.items()}
    )
    return rows.dropna(subset=["source_rank"])
