"""Approximate flow statistics using mergeable sketches whose size is independent of traffic volume."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.functions.text import concat_parts, is_filled
from netlens.functions.times import utc_date

ALL_DAYS = "all"

# The error bound of a frequent-items sketch is this factor * total count / number of tracked items.
_FREQUENCY_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 256


def daily_peer_sketches(flows: DataFrame, precision: int = 13) -> DataFrame:
    """Compute the ``flow_rows`` count and a HyperLogLog sketch of ``clients`` per server and UTC day.

    At the default precision a sketch takes at most about 8 KB and has a relative error of about 1.2%.
    """
    return (
        flows.filter(is_filled("client_ip") & is_filled("server_ip"))
        .groupBy("server_ip", utc_date("ts").alias("flow_day"))
        .agg(
            F.count("*").alias("flow_rows"),
            F.hll_sketch_agg("client_ip", precision).alias("clients"),
        )
    )


def peer_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per server for each day and across ``all`` days, using only the daily sketches."""
    merged = sketches.groupingSets(
        [["server_ip", "flow_day"], ["server_ip"]], "server_ip", "flow_day"
    ).agg(
        F.sum("flow_rows").alias("flow_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("client_estimate"),
    )
    period = F.coalesce(F.col("flow_day").cast("string"), F.lit(ALL_DAYS))
    return merged.select(
        "server_ip", period.alias("period"), "flow_rows", "client_estimate"
    )


def find_heavy_hitter_services(
    flows: DataFrame, sure_share: float = 0.002, least_share: float = 0.001
) -> DataFrame:
    """Return every service with at least ``sure_share`` of all flows, and none with less than ``least_share``.

    Runs in a single pass and shuffles only sketches: each task builds a frequent-items sketch, and the sketches are
    merged in two stages so that no single task has to merge them all.
    """
    if not 0 < least_share < sure_share <= 1:
        raise ValueError("shares must satisfy 0 < least_share < sure_share <= 1")
    error_margin = (sure_share - least_share) / 2
    top_k = math.ceil(1 / least_share)
    max_items_tracked = max(
        top_k, math.ceil(_FREQUENCY_ERROR_FACTOR / min(error_margin, least_share))
    )

    services = flows.filter(
        is_filled("server_ip") & F.col("server_port").isNotNull()
    ).select(
        concat_parts(F.col("server_port"), " ", F.col("server_ip")).alias("service"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    partial_sketches = services.groupBy("merge_group").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("service"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.count("*").alias("total_rows"),
    )
    merge_expr = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    # Group by a constant: in an ungrouped aggregation, empty tasks emit an empty merge that Spark cannot serialise.
    global_group = partial_sketches.groupBy(F.lit(True).alias("everything"))
    global_sketch = global_group.agg(
        merge_expr.alias("sketch"), F.sum("total_rows").alias("total_rows")
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    key_parts = F.split("item", " ", 2)
    return (
        global_sketch.select("total_rows", F.inline(estimates))
        .filter(F.col("count") >= (least_share + error_margin) * F.col("total_rows"))
        .select(
            key_parts[1].alias("server_ip"),
            key_parts[0].cast("int").alias("server_port"),
            F.col("count").alias("flow_estimate"),
            "total_rows",
        )
    )
