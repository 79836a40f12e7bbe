"""Point-in-time join to the subnet lookup: each row is matched against the version valid at its timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions import ip
from netlens.operators.subnets import PRIVATE, PUBLIC, PrivacyClassifier, SubnetMatcher

VERSION = "lookup_version"


class SubnetHistory:
    """A versioned subnet lookup that starts at ``first_version`` and increments at each timestamp in ``starts_us``.

    The ``entries`` of all versions share one index, with the version as part of the join key. Matching therefore takes
    a single pass and a fixed number of equi-joins, regardless of how many versions the rows span.
    """

    def __init__(
        self, entries: DataFrame, first_version: int, starts_us: Sequence[int]
    ) -> None:
        self._entries = entries
        self._first_version = first_version
        self.starts_us = starts_us

    def with_version(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add ``lookup_version`` using a binary search over the version start times."""
        time_us = F.unix_micros(time_col)

        def find_version(low: int, high: int) -> Column:
            if low == high:
                return F.lit(self._first_version + low)
            mid = (low + high) // 2
            return F.when(
                time_us >= self.starts_us[mid], find_version(mid + 1, high)
            ).otherwise(find_version(low, mid))

        return df.withColumn(VERSION, find_version(0, len(self.starts_us)))

    def flag(
        self, df: DataFrame, address_col: str, time_col: str = "window_end"
    ) -> DataFrame:
        """Add ``private`` as of ``time_col``. Mirrors ``PrivacyClassifier.flag`` so host checks can accept either."""
        return self._privacy.flag(self.with_version(df, time_col), address_col).drop(
            VERSION
        )

    def label_flows(self, flows: DataFrame) -> DataFrame:
        """Add ``lookup_version`` and, from that version only, the subnet name and privacy of the client and server."""
        labelled = self.with_version(flows, "ts")
        for side in ("client", "server"):
            parsed = labelled.withColumn("_number", ip.ip_to_long(f"{side}_ip"))
            ip_long = F.col("_number")
            flagged = self._privacy.flag_by_number(
                self._names.attach_by_number(parsed, ip_long, f"{side}_"), ip_long
            )
            privacy = F.when(F.col("private"), PRIVATE).otherwise(PUBLIC)
            labelled = flagged.withColumn(f"{side}_privacy", privacy).drop(
                "private", "_number"
            )
        return labelled

    @cached_property
    def _names(self) -> SubnetMatcher:
        return SubnetMatcher(self._entries, ["name"], within=[VERSION])

    @cached_property
    def _privacy(self) -> PrivacyClassifier:
        return PrivacyClassifier(self._entries, within=[VERSION])
