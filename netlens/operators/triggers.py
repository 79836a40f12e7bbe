"""Trigger rules that evaluate check item values and report problems with a priority."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.functions.times import to_micros, shift_timestamp
from netlens.operators import checks
from netlens.operators.lookup import Lookup

DISASTER = "DISASTER"
HIGH = "HIGH"
WARNING = "WARNING"
OK = "OK"
# Default thresholds, which can be overridden per host.
DEFAULT_LIMITS = {"warn": 1, "high": 5}


@dataclass(frozen=True)
class Trigger:
    """A rule that fires when one of ``items`` exceeds the host threshold named by ``limit``, or is at least 1 if unset."""

    items: tuple[str, ...]
    priority: str
    limit: str | None = None


def build_alert_triggers(total_item: str = "alerts") -> tuple[Trigger, ...]:
    """Build the standard triggers, highest priority first. ``total_item`` is the item that counts all of a host's alerts."""
    tiered_items = (total_item, *checks.THREAT_ALERTS)
    return (
        Trigger(("severity_critical",), DISASTER),
        Trigger(("severity_high",), HIGH),
        Trigger(tiered_items, HIGH, limit="high"),
        Trigger((*tiered_items, *checks.LATENCY_ALERTS), WARNING, limit="warn"),
    )


def evaluate_triggers(
    items: DataFrame, value_col: str, triggers: Sequence[Trigger], thresholds: DataFrame
) -> DataFrame:
    """Return the ``(host_ip, item, <value_col>)`` rows that fire a trigger, with the first matching trigger's ``priority``.

    ``thresholds`` must have at most one row per host.
    """

    def is_triggered(trigger: Trigger) -> Column:
        if trigger.limit is None:
            return F.col(value_col) >= 1
        return F.col(value_col) > fill_null(
            trigger.limit, DEFAULT_LIMITS[trigger.limit]
        )

    priorities = (
        F.when(F.col("item").isin(*rule.items) & is_triggered(rule), rule.priority)
        for rule in triggers
    )
    evaluated = items.join(thresholds, "host_ip", "left").select(
        *items.columns, F.coalesce(*priorities).alias("priority")
    )
    return evaluated.filter(F.col("priority").isNotNull())


def _priority_of_total(total: Column) -> Column:
    return (
        F.when(total > DEFAULT_LIMITS["high"], HIGH)
        .when(total > DEFAULT_LIMITS["warn"], WARNING)
        .otherwise(OK)
    )


def compute_alert_levels(alerts: DataFrame, hosts: Lookup) -> DataFrame:
    """Count ``total``, ``critical`` and ``high`` alerts per host and window, and add the highest matching ``priority``."""
    severity_counts = (
        F.count_if(F.lower("severity") == name).alias(name)
        for name in ("critical", "high")
    )
    counts = checks.aggregate_per_host(
        alerts, hosts, [F.count("*").alias("total"), *severity_counts]
    )
    severity_priority = F.when(F.col("critical") >= 1, DISASTER).when(
        F.col("high") >= 1, HIGH
    )
    return counts.withColumn(
        "priority", severity_priority.otherwise(_priority_of_total(F.col("total")))
    )


def find_problem_episodes(
    counts: DataFrame, poll_interval: timedelta = checks.POLL_INTERVAL
) -> DataFrame:
    """Find runs of consecutive polls in which a host's ``alert_count`` exceeds the warning threshold.

    ``counts`` has one row per host and poll, so a host's window partition is bounded by the time range, regardless
    of alert volume.
    """
    breaches = counts.filter(F.col("alert_count") > DEFAULT_LIMITS["warn"])
    row_number = (
        F.row_number()
        .over(Window.partitionBy("host_ip").orderBy("window_end"))
        .cast("long")
    )
    runs = breaches.withColumn(
        "run", F.unix_micros("window_end") - row_number * to_micros(poll_interval)
    )
    episodes = runs.groupBy("host_ip", "run").agg(
        F.min("window_end").alias("started_at"),
        shift_timestamp(F.max("window_end"), poll_interval).alias("cleared_at"),
        F.count("*").alias("polls"),
        F.max("alert_count").alias("peak"),
    )
    return episodes.drop("run").withColumn(
        "priority", _priority_of_total(F.col("peak"))
    )
