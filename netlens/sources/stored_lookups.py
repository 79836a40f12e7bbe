"""Typed views of lookup tables stored as positional rows ``(row_no, lookup_name, cells)``.

Missing trailing values are read as null. Keyed lookups are deduplicated, keeping the last row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.functions.numbers import parse_digits
from netlens.functions.text import is_filled
from netlens.operators.ranking import last_per_key


def _select_lookup_columns(
    lookups_df: DataFrame, lookup_name: str, *columns: str
) -> DataFrame:
    value_cols = (F.get("cells", pos).alias(name) for pos, name in enumerate(columns))
    return lookups_df.filter(F.col("lookup_name") == lookup_name).select(
        "row_no", "cells", *value_cols
    )


def applications(lookups_df: DataFrame) -> DataFrame:
    """Return ``(server_ip, server_port, app_name)``. Ports must be in canonical decimal form, so ``080`` is dropped."""
    port = F.col("port").try_cast("int")
    apps_df = (
        _select_lookup_columns(lookups_df, "apps", "server_ip", "port", "app_name")
        .filter(is_filled("server_ip") & (port.cast("string") == F.col("port")))
        .select("server_ip", port.alias("server_port"), "app_name", "row_no")
    )
    return last_per_key(apps_df, ["server_ip", "server_port"], ["row_no"]).drop(
        "row_no"
    )


def parse_traffic_profiles(lookups_df: DataFrame) -> DataFrame:
    """Return raw ``(row_no, name, client_cidr, server_cidr, port_from, port_to, protocol)``; empty is a wildcard."""
    columns = ("name", "client_cidr", "server_cidr", "port_from", "port_to", "protocol")
    return _select_lookup_columns(lookups_df, "profiles", *columns).select(
        "row_no", *columns
    )


def parse_alert_routes(lookups_df: DataFrame) -> DataFrame:
    """Return ``(alert_name, destination, threshold_level)``, with one row per route and level."""
    levels = F.slice("cells", 3, F.size("cells"))
    routes_df = _select_lookup_columns(
        lookups_df, "routes", "alert_name", "destination"
    )
    return routes_df.select(
        "alert_name", "destination", F.explode(levels).alias("threshold_level")
    )


def parse_host_thresholds(lookups_df: DataFrame) -> DataFrame:
    """Return ``(host_ip, warn, high)``. A threshold that is not a whole number is null, so the default applies."""
    thresholds_df = _select_lookup_columns(
        lookups_df, "thresholds", "host_ip", "warn", "high"
    ).select(
        "host_ip",
        parse_digits("warn").alias("warn"),
        parse_digits("high").alias("high"),
        "row_no",
    )
    return last_per_key(thresholds_df, ["host_ip"], ["row_no"]).drop("row_no")


def parse_sensor_lists(lookups_df: DataFrame) -> DataFrame:
    """Return each IDS sensor's allowlist and denylist entries as ``(sensor, list_name, rule_key)``."""
    columns = ("sensor", "list_name", "rule_key")
    return _select_lookup_columns(lookups_df, "ids_lists", *columns).select(*columns)
