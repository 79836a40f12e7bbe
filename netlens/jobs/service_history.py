"""Pre-aggregated server port summaries, used to build service lists without scanning a week of flows."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.times import TimeRange
from netlens.jobs.index_maintenance import PeriodReport, maintain_index
from netlens.operators import services
from netlens.operators.checks import POLL_INTERVAL, SERVICE_LOOKBACK
from netlens.operators.lookup import Lookup
from netlens.operators.services import SUMMARY_PERIOD
from netlens.sources.index import Index


@dataclass(frozen=True)
class ServiceHistory:
    """An index of port summaries partitioned by day. It covers all servers, so newly monitored hosts have history.

    Adding flows appends their summaries without reading existing data. Late-arriving flows go to the partition for
    their event date, and adding the same flows twice does not affect query results.
    """

    index: Index

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> ServiceHistory:
        return cls(Index.create(spark, path, services.SUMMARY_SCHEMA, "first_seen"))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ServiceHistory:
        return cls(Index.open(spark, path))

    def add(self, flows: DataFrame, label: str | None = None) -> int:
        """Append summaries of ``flows`` and return the row count. Skip the batch if ``label`` was already written."""
        summaries = services.summarise_flows(flows)
        return (
            self.index.append(summaries)
            if label is None
            else self.index.append_once(summaries, label)
        )

    def flows(self, time_range: TimeRange) -> DataFrame:
        """Return representative flows for ``time_range``, reading only the partitions it overlaps.

        The flows cover every service in the range, provided the range is at least one day long.
        """
        return services.summaries_to_flows(
            self.index.read(time_range.widened(SUMMARY_PERIOD))
        ).filter(time_range.contains("ts"))

    def lists(
        self, hosts: Lookup, poll_time: datetime, lookback: timedelta = SERVICE_LOOKBACK
    ) -> DataFrame:
        """Return each host's service ports as of ``poll_time``, which can be current or historical."""
        services.validate_lookback(lookback)
        return services.port_lists(
            self.flows(TimeRange.before(poll_time, lookback)), hosts
        )

    def changes(
        self,
        hosts: Lookup,
        until: datetime,
        since: datetime | None = None,
        lookback: timedelta = SERVICE_LOOKBACK,
        poll_interval: timedelta = POLL_INTERVAL,
    ) -> DataFrame:
        """Return the ports added and removed per host at each poll from ``since``, if given, through ``until``."""
        if since is None:
            return services.service_changes(
                self.index.read(), hosts, until, lookback, poll_interval
            )
        scan_range = TimeRange(
            TimeRange.before(since, lookback + poll_interval).start, until
        ).widened(SUMMARY_PERIOD)
        changes = services.service_changes(
            self.index.read(scan_range), hosts, until, lookback, poll_interval
        )
        return changes.filter(F.col("poll_time") >= since)

    def compact(
        self, now: datetime, retention: timedelta | None = None
    ) -> list[PeriodReport]:
        """Compact the index to one summary per port and day, including today, and drop expired partitions."""
        adjusted_retention = None if retention is None else retention + SUMMARY_PERIOD
        return maintain_index(
            self.index,
            now + SUMMARY_PERIOD,
            adjusted_retention,
            condense=services.merge_summaries,
        )
