"""Join keys for matching endpoint pairs, where an empty address on an alert is a wildcard.

An "equal or empty" join condition would force Spark to compare every pair of rows with the same name. Instead, the
alert uses ``''`` as its join key and the other side is exploded into every key that could match it, which allows
an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.functions.text import is_filled

ENDPOINTS = ("client_ip", "server_ip")
ANY_ADDRESS = ""


def to_endpoint_pattern(alerts: DataFrame) -> DataFrame:
    """Prepare the alert side of the join by replacing null addresses with the wildcard."""
    return alerts.withColumns(
        {ip_col: fill_null(ip_col, ANY_ADDRESS) for ip_col in ENDPOINTS}
    )


def explode_endpoint_patterns(df: DataFrame) -> DataFrame:
    """Prepare the lookup side of the join by exploding each row into its matching patterns (up to four)."""
    for ip_col in ENDPOINTS:
        join_keys = F.when(
            is_filled(ip_col), F.array(ip_col, F.lit(ANY_ADDRESS))
        ).otherwise(F.lit([ANY_ADDRESS]))
        df = df.withColumn(ip_col, F.explode(join_keys))
    return df
