"""Listing the alerts related to each seed: those with the same rule and endpoints within the seed's time range."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.functions.times import TimeRange, to_micros, shift_timestamp
from netlens.operators.endpoints import (
    ENDPOINTS,
    to_endpoint_pattern,
    explode_endpoint_patterns,
)
from netlens.operators.lookup import HotKeyLookup, KeyBloomFilter
from netlens.operators.ranking import number_rows
from netlens.workspace import observe_metrics, get_shuffle_partitions, write_through

LOOKBACK = timedelta(days=30)
LISTING_COLUMNS = ("ts", "severity", *ENDPOINTS)

_DAY = timedelta(days=1)
_MATCH_KEY = ("alert_name", *ENDPOINTS)


def incident_seeds(
    incidents: DataFrame,
    alerts: DataFrame,
    now: datetime,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Build one seed per opened incident, matching what its link shows at ``now``.

    The lookback is widened to whole UTC days. The name and addresses come from the opening alert, since the incident
    uses placeholders for missing values.
    """
    span = TimeRange.before(now, lookback).widened(_DAY)
    opening_alerts = incidents.select("issue_key", F.col("opened_by").alias("alert_id"))
    seeds = opening_alerts.join(
        alerts.select("alert_id", *_MATCH_KEY).distinct(), "alert_id"
    )
    return seeds.select(
        "issue_key",
        *_MATCH_KEY,
        F.lit(span.start).alias("since"),
        F.lit(span.end).alias("until"),
    )


def alert_seeds(alerts: DataFrame, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Build one seed per alert, keyed by ``seed_id``, with a lookback window ending at the alert's timestamp."""
    bounds = shift_timestamp("ts", -lookback).alias("since"), F.col("ts").alias("until")
    return alerts.select(F.col("alert_id").alias("seed_id"), *_MATCH_KEY, *bounds)


def list_related_alerts(
    seeds: DataFrame,
    alerts: DataFrame,
    key: str,
    columns: Sequence[str] = LISTING_COLUMNS,
    bucket: timedelta = _DAY,
) -> DataFrame:
    """Return each seed's ``key`` with every related ``alert_id``, its ``list_pos`` and its ``columns``.

    A seed has an ``alert_name``, ``client_ip`` and ``server_ip``, and a time range ``[since, until)``. An empty
    address is a wildcard, a null bound leaves the range open, and a null name matches nothing. Keys must be unique,
    but duplicate seed or alert rows count once. ``list_pos`` is 0-based, newest first, and lists are never truncated.

    This is an equi-join on the match key and a time ``bucket``, so a seed joins only to the buckets in its range and
    a high-volume rule is split across tasks; buckets that are still skewed are salted. The output can be far larger
    than the input, so positions are computed before the join and joined rows are never shuffled, sorted or stored.
    """

    def to_bucket(time_col: str) -> Column:
        return F.floor(F.unix_micros(time_col) / to_micros(bucket))

    queries = to_endpoint_pattern(
        seeds.select(F.col(key).alias("seed"), *_MATCH_KEY, "since", "until")
    )
    queries = write_through(queries.dropna(subset="alert_name").distinct())
    alert_struct = F.struct(
        *dict.fromkeys(["alert_id", "ts", *ENDPOINTS, *columns])
    ).alias("alert")
    candidates = explode_endpoint_patterns(
        alerts.dropna(subset=["alert_name", "ts"]).select(*_MATCH_KEY, alert_struct)
    )
    candidates = KeyBloomFilter(queries, _MATCH_KEY).sift(candidates).distinct()
    alert_bucket = to_bucket("alert.ts")
    candidates, bounds = observe_metrics(
        candidates,
        first=fill_null(F.min(alert_bucket), 0),
        last=fill_null(F.max(alert_bucket), 0),
    )
    queries, candidates = _rank_seeds_and_alerts(queries, write_through(candidates))

    first = F.greatest(to_bucket("since"), F.lit(bounds.get["first"]))
    last = F.least(to_bucket("until"), F.lit(bounds.get["last"]))
    queries = queries.filter(first <= last).withColumn(
        "bucket", F.explode(F.sequence(first, last))
    )
    candidates = candidates.withColumn("bucket", alert_bucket).repartition(
        get_shuffle_partitions(alerts.sparkSession)
    )
    alert_ts = F.col("alert.ts")
    in_range = fill_null(alert_ts >= F.col("since"), True) & fill_null(
        alert_ts < F.col("until"), True
    )
    pairs = HotKeyLookup(queries, [*_MATCH_KEY, "bucket"]).attach(
        candidates, how="inner", provided=in_range
    )
    list_pos = (F.col("rank") - F.col("too_new")).alias("list_pos")
    return pairs.select(
        F.col("seed").alias(key),
        "alert.alert_id",
        list_pos,
        *(f"alert.{name}" for name in columns),
    )


def _rank_seeds_and_alerts(
    seeds: DataFrame, alerts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return seeds with ``too_new``, the count of matching alerts at or after ``until``, and alerts with ``rank``.

    Alerts are ranked from 0 per match key, newest first, so each list is a contiguous range of ranks from ``too_new``.
    """
    combined = seeds.withColumns(
        {"time": F.col("until"), "is_seed": F.lit(True)}
    ).unionByName(
        alerts.withColumns({"time": F.col("alert.ts"), "is_seed": F.lit(False)}),
        allowMissingColumns=True,
    )
    ranked = number_rows(
        combined,
        [F.desc_nulls_first("time"), "is_seed", "alert.alert_id"],
        within=_MATCH_KEY,
    )
    ranked_by_type = number_rows(
        ranked.withColumnRenamed("row_pos", "place"),
        ["place"],
        within=[*_MATCH_KEY, "is_seed"],
    )
    rank_offset = (F.col("place") - F.col("row_pos")).alias("too_new")
    return (
        ranked_by_type.filter("is_seed").select(
            "seed", *_MATCH_KEY, "since", "until", rank_offset
        ),
        ranked_by_type.filter(~F.col("is_seed")).select(
            *_MATCH_KEY, "alert", F.col("row_pos").alias("rank")
        ),
    )
