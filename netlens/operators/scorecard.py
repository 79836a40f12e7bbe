"""Compute all check items for every host at one poll, as rows of ``(host_ip, item, value, message)``.

Numeric items populate ``value`` and detail items ``message``. Every host gets every item, even with no activity.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.functions.text import concat_parts
from netlens.functions.times import to_micros
from netlens.operators import checks, traffic
from netlens.operators.lookup import Lookup
from netlens.operators.profiles import ProfileMatcher
from netlens.operators.sets import union_relaxed
from netlens.operators.subnets import PrivacyClassifier
from netlens.schemas import BOOLEAN, INT, TEXT, make_struct

ALL_ALERTS, SERVICES = "alerts", "services"


@dataclass(frozen=True)
class Lookbacks:
    """Lookback duration for each check family, measured from the poll time."""

    alerts: timedelta = checks.ALERT_LOOKBACK
    services: timedelta = checks.SERVICE_LOOKBACK
    profiles: timedelta = checks.PROFILE_LOOKBACK
    connections: timedelta = checks.CONNECTION_LOOKBACK


@dataclass(frozen=True)
class CheckOptions:
    """Which alert rules get their own items, whether those count only servers, and whether to list ephemeral ports."""

    alert_names: Sequence[str] = checks.WATCHED_ALERTS
    server_only: bool = False
    ephemeral_ports: bool = False


FAMILIES = tuple(vars(Lookbacks()))
BOOLEAN_OPTIONS = ("server_only", "ephemeral_ports")
# Per-host overrides. Null falls back to the default.
OVERRIDE_SCHEMA = make_struct(
    host_ip=TEXT,
    **{f"{name}_minutes": INT for name in FAMILIES},
    **dict.fromkeys(BOOLEAN_OPTIONS, BOOLEAN),
)


@dataclass(frozen=True)
class _CheckResult:
    """The items a check produced (``found``) and the defaults for hosts without results (``quiet``)."""

    found: DataFrame
    quiet: list[Column]


class Poll:
    """Evaluates the checks for ``hosts`` at time ``now``.

    ``overrides`` has ``host_ip`` and any other columns of ``OVERRIDE_SCHEMA``. Multiple rows for a host are merged by
    taking the longest lookback and the logical OR of each flag. Each check still scans once for all hosts, over its
    longest lookback (``reach``), and a row counts for a host only if it falls within that host's own lookback.
    """

    def __init__(
        self,
        hosts: Lookup,
        now: datetime,
        lookbacks: Lookbacks = Lookbacks(),
        options: CheckOptions = CheckOptions(),
        overrides: DataFrame | None = None,
    ) -> None:
        self.hosts = hosts
        self.now = now
        self.lookbacks = lookbacks
        self.options = options
        self.reach = lookbacks
        override_fields = [
            field
            for field in OVERRIDE_SCHEMA[1:]
            if overrides is not None and field.name in overrides.columns
        ]
        self._overridden = {field.name for field in override_fields}
        if override_fields:
            max_exprs = [
                F.max(F.col(field.name).cast(field.dataType)).alias(field.name)
                for field in override_fields
            ]
            host_overrides = overrides.groupBy("host_ip").agg(*max_exprs)
            self.hosts = Lookup(
                hosts.entries.join(host_overrides, "host_ip", "left"), hosts.keys
            )
            max_values = self.hosts.entries.agg(*max_exprs).first().asDict()
            max_lookbacks = (
                timedelta(minutes=max_values.get(f"{family}_minutes") or 0)
                for family in FAMILIES
            )
            self.reach = Lookbacks(*map(max, vars(lookbacks).values(), max_lookbacks))

    def may_look_back_less_than(self, family: str, duration: timedelta) -> bool:
        return (
            f"{family}_minutes" in self._overridden
            or getattr(self.lookbacks, family) < duration
        )

    def alert_items(self, alerts: DataFrame) -> DataFrame:
        """Return count and detail items per named rule and overall, plus five severity counts (19 items by default)."""
        return self._complete(self._alert_checks(alerts))

    def all_items(
        self,
        alerts: DataFrame,
        flows: DataFrame,
        applications: DataFrame,
        profiles: ProfileMatcher,
        privacy: PrivacyClassifier,
        service_flows: DataFrame | None = None,
    ) -> DataFrame:
        """Return the alert items plus 14 more: service count and detail, eight profile and four connection counts.

        The service check has the longest lookback, so it accepts separate ``service_flows``, such as summarised flows.
        """
        profile_flows, hosts = self._seen(flows, "profiles")
        peer_counts = checks.profile_peer_counts(
            profile_flows, profiles, privacy, hosts
        )
        connection_flows, hosts = self._seen(flows, "connections")
        counts = peer_counts, checks.connection_counts(connection_flows, privacy, hosts)
        return self.items_with(
            counts,
            alerts,
            flows if service_flows is None else service_flows,
            applications,
        )

    def items_with(
        self,
        counts: Iterable[DataFrame],
        alerts: DataFrame,
        service_flows: DataFrame,
        applications: DataFrame,
    ) -> DataFrame:
        """Return the alert and service items, plus one item per count column in ``counts``.

        Each DataFrame in ``counts`` must have at most one row per host.
        """
        recent_flows, hosts = self._seen(service_flows, "services")
        recent_flows, hosts = self._unless(
            recent_flows, hosts, "ephemeral_ports", traffic.is_service()
        )
        services = checks.service_lists(recent_flows, applications, hosts)
        service_result = _CheckResult(
            _explode_items(
                services,
                _build_count_and_detail_items(
                    F.lit(SERVICES), F.col(SERVICES), F.col("message")
                ),
            ),
            _build_count_and_detail_items(
                F.lit(SERVICES), F.lit(0), F.lit(checks.NO_SERVICES)
            ),
        )
        return self._complete(
            [
                *self._alert_checks(alerts),
                service_result,
                *map(_counts_to_check_result, counts),
            ]
        )

    def _alert_checks(self, alerts: DataFrame) -> list[_CheckResult]:
        recent_alerts, hosts = self._seen(alerts, "alerts")
        total = F.col("total")
        message = F.col("message")
        zero = F.lit(0)
        summary = checks.severity_summary(checks.alert_breakdown(recent_alerts, hosts))
        overall_result = _CheckResult(
            _explode_items(
                summary,
                _build_count_and_detail_items(F.lit(ALL_ALERTS), total, message)
                + _counts(checks.SEVERITY_COUNTS),
            ),
            _build_count_and_detail_items(
                F.lit(ALL_ALERTS), zero, checks.severity_message(zero)
            )
            + _build_zero_items(checks.SEVERITY_COUNTS),
        )

        names = list(dict.fromkeys(self.options.alert_names))
        server_only = self.options.server_only
        if "server_only" in self._overridden:
            is_server = F.col(checks.SERVER) == F.col("host_ip")
            hosts = hosts.requiring(is_server | ~fill_null("server_only", server_only))
            server_only = False
        rule_counts = checks.count_alerts_by_rule(
            recent_alerts, hosts, names, include_client=not server_only
        )
        no_alerts_message = checks.alert_count_message(zero, zero, zero)
        defaults = [
            item
            for name in names
            for item in _build_count_and_detail_items(
                F.lit(name), zero, no_alerts_message
            )
        ]
        return [
            _CheckResult(
                _explode_items(
                    rule_counts,
                    _build_count_and_detail_items(F.col("alert_name"), total, message),
                ),
                defaults,
            ),
            overall_result,
        ]

    def _seen(self, df: DataFrame, family: str) -> tuple[DataFrame, Lookup]:
        """Return the rows within the family's longest lookback, and a host lookup that applies per-host lookbacks."""
        df = checks.filter_to_poll_window(df, self.now, getattr(self.reach, family))
        minutes_col = f"{family}_minutes"
        if minutes_col not in self._overridden:
            return df, self.hosts
        host_lookback_us = F.col(minutes_col).cast("long") * to_micros(
            timedelta(minutes=1)
        )
        age_us = F.unix_micros("window_end") - F.unix_micros("ts")
        return df, self.hosts.requiring(
            age_us
            <= fill_null(host_lookback_us, to_micros(getattr(self.lookbacks, family)))
        )

    def _unless(
        self, df: DataFrame, hosts: Lookup, option_name: str, condition: Column
    ) -> tuple[DataFrame, Lookup]:
        """Apply the ``condition`` filter only for hosts that have ``option_name`` disabled."""
        default = getattr(self.options, option_name)
        if option_name in self._overridden:
            return df, hosts.requiring(condition | fill_null(option_name, default))
        return df if default else df.filter(condition), hosts

    def _complete(self, results: Sequence[_CheckResult]) -> DataFrame:
        default_items = _explode_items(
            self.hosts.entries, [item for result in results for item in result.quiet]
        )
        found_items = union_relaxed(result.found for result in results)
        found_items = found_items.withColumnsRenamed(
            {"value": "found_value", "message": "found_message"}
        )
        return default_items.join(found_items, ["host_ip", "item"], "left").select(
            "host_ip",
            "item",
            *(
                F.coalesce(f"found_{name}", name).alias(name)
                for name in ("value", "message")
            ),
        )


def _build_item(name: Column, value: Column, message: Column) -> Column:
    return F.struct(
        name.alias("item"),
        value.cast("long").alias("value"),
        message.cast("string").alias("message"),
    )


def _counts(columns: Iterable[str]) -> list[Column]:
    return [_build_item(F.lit(name), F.col(name), F.lit(None)) for name in columns]


def _build_zero_items(names: Iterable[str]) -> list[Column]:
    return [_build_item(F.lit(name), F.lit(0), F.lit(None)) for name in names]


def _build_count_and_detail_items(
    name: Column, count: Column, message: Column
) -> list[Column]:
    return [
        _build_item(name, count, F.lit(None)),
        _build_item(concat_parts(name, " (detail)"), F.lit(None), message),
    ]


def _counts_to_check_result(counts: DataFrame) -> _CheckResult:
    count_cols = [name for name in counts.columns if name not in checks.HOST_WINDOW]
    return _CheckResult(
        _explode_items(counts, _counts(count_cols)), _build_zero_items(count_cols)
    )


def _explode_items(df: DataFrame, items: list[Column]) -> DataFrame:
    return df.select("host_ip", F.inline(F.array(*items)))
