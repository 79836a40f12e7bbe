"""Aggregations over the event index for the intrusion dashboard charts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.ip import ADDRESS_BITS, cidr_prefix_length
from netlens.functions.times import bucket_start
from netlens.operators.ranking import top_rows
from netlens.operators.subnets import lookup_cidr
from netlens.workspace import checkpoint

LOOKBACK = timedelta(hours=24)
BUCKET = timedelta(minutes=30)


def top_values(
    events: DataFrame, name: str, limit: int, *extra_aggs: Column
) -> DataFrame:
    """Return a column's most frequent values, breaking ties by value. Nulls form a group with an event count of 0."""
    counts = events.groupBy(name).agg(*extra_aggs, F.count(name).alias("events"))
    return top_rows(counts, [F.desc("events"), F.asc(name)], limit)


def top_signatures(events: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most frequent signatures, each with the type of its earliest event."""
    first_type = F.min(F.struct("timestamp_ms", "line_no", "event_type"))[
        "event_type"
    ].alias("event_type")
    return top_values(events, "event_signature", limit, first_type)


def top_source_ips(events: DataFrame, limit: int = 50) -> DataFrame:
    return top_values(events, "src_ip", limit)


def top_destination_ips(events: DataFrame, limit: int = 100) -> DataFrame:
    return top_values(events, "dest_ip", limit)


def keep_top_categories(
    df: DataFrame, name: str, limit: int = 10, weight: str | None = None
) -> DataFrame:
    """Keep the rows whose category is null or among the most frequent, adding its ``category_rank``.

    For pre-aggregated input, ``weight`` names the count column. ``df`` is scanned twice.
    """
    category_counts = (
        df.filter(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.sum(weight or F.lit(1)).alias("size"))
    )
    top_categories = top_rows(category_counts, [F.desc("size"), F.asc(name)], limit)
    ranks = top_categories.select(name, F.col("position").alias("category_rank"))
    ranked = df.join(
        F.broadcast(ranks), name, "left"
    )  # Safe to broadcast: at most ``limit`` rows
    return ranked.filter(
        F.col(name).isNull() | F.col("category_rank").isNotNull()
    ).select(*df.columns, "category_rank")


def events_over_time(
    events: DataFrame,
    by: str = "event_type",
    interval: timedelta = BUCKET,
    series: int = 10,
    limit: int = 100,
) -> DataFrame:
    """Count events per time bucket for the most frequent values of ``by``, newest bucket first."""
    bucket_col = bucket_start(F.timestamp_millis("timestamp_ms"), interval).alias(
        "bucket_start"
    )
    bucket_counts = checkpoint(
        events.groupBy(bucket_col, by).agg(F.count("*").alias("events"))
    )
    top_series = keep_top_categories(bucket_counts, by, series, weight="events")
    newest_first = [F.desc("bucket_start"), F.asc_nulls_last(by)]
    return top_rows(top_series, newest_first, limit).select(
        *bucket_counts.columns, "position"
    )


def subnet_exposure(events: DataFrame, subnet_lookup: DataFrame) -> DataFrame:
    """Count events, signatures and clients per target subnet. Unmatched servers are grouped under a null subnet."""
    subnets = subnet_lookup.filter(cidr_prefix_length("cidr") < ADDRESS_BITS)
    projected = events.select(
        "server_ip", "client_ip", "event_type", "event_signature", "timestamp_ms"
    )
    return (
        lookup_cidr(projected, "server_ip", subnets, ["cidr", "name"])
        .groupBy("cidr", "name")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("event_type") == "alert").alias("alert_events"),
            F.count_distinct("event_signature").alias("signatures"),
            F.count_distinct("client_ip").alias("client_count"),
            F.max("timestamp_ms").alias("last_ms"),
        )
    )
