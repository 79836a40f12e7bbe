"""Correlate intrusion events with flows and alerts that are close in time, without a pairwise range join."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.text import empty_to_null
from netlens.functions.times import shift_timestamp
from netlens.operators.trailing import add_trailing_counts
from netlens.workspace import write_through

_CORRELATION_KEY = ("kind", "one", "other")
_LABELS = ("lacks_id", "id", "name")
_FLOW_BETWEEN, _ALERT_ON, _ALERT_BETWEEN = range(3)


def correlate_events(
    events: DataFrame,
    flows: DataFrame,
    alerts: DataFrame,
    tolerance: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Enrich each event with the number of flows and alerts within ``tolerance``, and the nearest of each.

    Timestamps are compared at millisecond precision. A flow must match both of the event's IPs, in either direction,
    and an alert must match at least one. Ties for nearest are broken by lowest ID. Alerts are counted by
    inclusion-exclusion (the counts for each IP, minus alerts between the two), so all counts use equality keys.
    One time-ordered pass over the flows and one over the alerts produce both the counts and the nearest matches.
    """
    events = write_through(events.withColumn("_event", F.monotonically_increasing_id()))
    flow_matches = _find_nearby_matches(
        events, flows, "flow_id", F.lit(None), tolerance, _FLOW_BETWEEN
    )
    alert_matches = _find_nearby_matches(
        events,
        alerts,
        "alert_id",
        F.col("alert_name"),
        tolerance,
        _ALERT_ON,
        _ALERT_BETWEEN,
    )
    enriched = events.join(
        _aggregate_per_event(flow_matches.union(alert_matches)), "_event", "left"
    ).drop("_event")
    return enriched.fillna(0, ["flow_count", "alert_count"])


def _find_nearby_matches(
    events: DataFrame,
    df: DataFrame,
    id_col: str,
    name: Column,
    tolerance: timedelta,
    *kinds: int,
) -> DataFrame:
    """Per event and correlation key, return the match count and nearest row both before and at or after the event."""
    # Trailing windows are half-open, so one probe ends just before the event and the other just past the tolerance.
    event_time = F.timestamp_millis("timestamp_ms")
    lookback = tolerance + timedelta.resolution
    probes = events.select("_event", "timestamp_ms", _explode_correlation_keys(*kinds))
    probes = probes.select(
        "*",
        F.posexplode(F.array(event_time, shift_timestamp(event_time, lookback))).alias(
            "onwards", "ts"
        ),
    )
    with_counts = add_trailing_counts(
        probes,
        _to_observations(df, id_col, name, *kinds),
        _CORRELATION_KEY,
        lookback,
        _LABELS,
    )
    nearest_cols = (
        F.when(F.col("onwards") == 1, F.col(f"first_{field}"))
        .otherwise(F.col(f"last_{field}"))
        .alias(alias)
        for field, alias in (("event", "ts"), ("id", "id"), ("name", "name"))
    )
    return with_counts.filter("events > 0").select(
        "_event", "timestamp_ms", "kind", "events", *nearest_cols
    )


def _explode_correlation_keys(*kinds: int) -> Column:
    """Explode a row into ``(kind, one, other)`` keys: its sorted IP pair or each individual IP, depending on the kind."""
    client = empty_to_null("client_ip")
    server = empty_to_null("server_ip")
    min_ip = F.least(client, server)
    max_ip = F.greatest(client, server)
    key_specs = (
        (_FLOW_BETWEEN, min_ip, max_ip, client.isNotNull() & server.isNotNull()),
        (_ALERT_ON, min_ip, min_ip, min_ip.isNotNull()),
        (_ALERT_ON, max_ip, max_ip, min_ip != max_ip),
        (_ALERT_BETWEEN, min_ip, max_ip, min_ip != max_ip),
    )
    key_arrays = (
        F.when(
            condition,
            F.array(
                F.struct(
                    F.lit(kind).alias("kind"),
                    first_ip.alias("one"),
                    second_ip.alias("other"),
                )
            ),
        )
        for kind, first_ip, second_ip, condition in key_specs
        if kind in kinds
    )
    return F.inline(
        F.concat(*(key_array.otherwise(F.array()) for key_array in key_arrays))
    )


def _to_observations(
    df: DataFrame, id_col: str, name: Column, *kinds: int
) -> DataFrame:
    truncated_ts = F.timestamp_millis(F.unix_millis("ts")).alias("ts")
    labels = (
        F.isnull(id_col),
        F.col(id_col),
        F.when(F.isnotnull(id_col), name.cast("string")),
    )
    return df.select(
        _explode_correlation_keys(*kinds),
        truncated_ts,
        *(label.alias(alias) for label, alias in zip(labels, _LABELS)),
    )


def _aggregate_per_event(matches: DataFrame) -> DataFrame:
    kind, count = F.col("kind"), F.col("events")
    candidate = F.struct(
        F.abs(F.unix_millis("ts") - F.col("timestamp_ms")), "id", "name"
    )
    nearest_flow, nearest_alert = (
        F.min(F.when(kind == target_kind, candidate))
        for target_kind in (_FLOW_BETWEEN, _ALERT_ON)
    )
    return matches.groupBy("_event").agg(
        F.sum(F.when(kind == _FLOW_BETWEEN, count)).alias("flow_count"),
        nearest_flow["id"].alias("nearest_flow_id"),
        F.sum(
            F.when(kind == _ALERT_ON, count).when(kind == _ALERT_BETWEEN, -count)
        ).alias("alert_count"),
        nearest_alert["id"].alias("nearest_alert_id"),
        nearest_alert["name"].alias("alert_name"),
    )
