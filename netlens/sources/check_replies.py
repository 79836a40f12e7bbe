"""Parse another appliance's saved JSON replies to host checks into one value per item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null, recode
from netlens.operators.ranking import last_per_key
from netlens.schemas import DOUBLE, TEXT, make_struct
from netlens.sources.payloads import parse_payloads

ALERT_CHECK, MESSAGE = "check_alerts", "message"

# Expected fields for each kind of reply.
REPLY_ITEMS = {
    ALERT_CHECK: (
        "value",
        "severity_critical",
        "severity_high",
        "severity_medium",
        "severity_low",
        "severity_info",
        MESSAGE,
    ),
    "check_services": ("value", MESSAGE),
    "check_connections": (
        "Private_Connections_From_Node",
        "Public_Connections_From_Node",
        "Private_Connections_To_Node",
        "Public_Connections_To_Node",
    ),
}
# Sentinel values for the numeric and text items of a failed check.
NO_NUMBER, NO_TEXT = -1.0, "error"

_REPLY_SCHEMA = make_struct(
    **{
        item: TEXT if item == MESSAGE else DOUBLE
        for items in REPLY_ITEMS.values()
        for item in items
    }
)


def get_latest_replies(payloads_df: DataFrame, kind: str) -> DataFrame:
    """Return each host's latest reply of the given kind, even if the check failed."""
    return last_per_key(
        payloads_df.filter(F.col("kind") == kind),
        ["origin"],
        ["received_at", "payload_id"],
    )


def extract_check_values(payloads_df: DataFrame) -> DataFrame:
    """Explode each reply into one row per expected item. Failed or malformed replies get sentinel values."""

    def build_item_struct(item: str) -> Column:
        field = F.col("parsed")[item]
        number = F.lit(None) if item == MESSAGE else fill_null(field, NO_NUMBER)
        text = fill_null(field, NO_TEXT) if item == MESSAGE else F.lit(None)
        return F.struct(
            F.lit(item).alias("item"),
            number.cast(DOUBLE).alias("number_value"),
            text.cast(TEXT).alias("text_value"),
        )

    readings = recode(
        "kind",
        {
            kind: F.array(*map(build_item_struct, items))
            for kind, items in REPLY_ITEMS.items()
        },
    )
    values_df = parse_payloads(payloads_df, list(REPLY_ITEMS), _REPLY_SCHEMA).select(
        "payload_id",
        "kind",
        F.col("origin").alias("host_ip"),
        "received_at",
        F.inline(readings),
    )
    return values_df.select(
        "payload_id",
        "item",
        "kind",
        "host_ip",
        "received_at",
        "number_value",
        "text_value",
    )
