"""Effective-dated versions of the subnet lookup, for streaming jobs that keep running across lookup syncs."""

from __future__ import annotations

import uuid
from bisect import bisect_left, bisect_right
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.times import EPOCH, TimeRange, to_micros
from netlens.operators.subnet_history import VERSION, SubnetHistory
from netlens.operators.subnets import PrivacyClassifier
from netlens.schemas import INT, SUBNET_LOOKUP, extend_schema
from netlens.sources.manifests import Manifest


class Version(NamedTuple):
    """A published lookup version. The first has no start time, so it also covers all earlier timestamps."""

    number: int
    valid_from_us: int | None
    folder: str


class SubnetVersions:
    """Subnet lookup versions stored under ``path``, with a single writer and any number of readers.

    Data is written before the manifest is committed, so readers never see a partial version. Versions are immutable,
    so a row gets the same labels whenever it is processed, provided each version is published before it takes effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._manifest = Manifest(spark, f"{path}/_versions")
        self._loaded: tuple[list[Version], SubnetHistory] | None = None

    def published(self) -> list[Version]:
        return [
            Version(*fields)
            for fields in (self._manifest.read() or {"versions": []})["versions"]
        ]

    def publish(
        self, subnets_df: DataFrame, valid_from: datetime | None = None
    ) -> Version:
        """Publish a full snapshot as the next version. After the first, ``valid_from`` is required and must increase."""
        versions = self.published()
        start_us = (
            None
            if valid_from is None or not versions
            else to_micros(valid_from - EPOCH)
        )
        if versions and (
            start_us is None
            or len(versions) > 1
            and start_us <= versions[-1].valid_from_us
        ):
            raise ValueError(
                f"version {len(versions) + 1} needs a start after that of the version before it"
            )
        version = Version(len(versions) + 1, start_us, f"entries-{uuid.uuid4().hex}")
        versioned_df = subnets_df.to(SUBNET_LOOKUP).withColumn(
            VERSION, F.lit(version.number)
        )
        versioned_df.write.parquet(f"{self._path}/{version.folder}")
        self._manifest.commit({"versions": [*versions, version]})
        return version

    def during(self, time_range: TimeRange) -> SubnetHistory:
        """Return the versions that overlap ``time_range``. The index is cached until that set of versions changes."""
        versions = self.published()
        if not versions:
            raise LookupError(
                f"no version of the subnet lookup has been published in {self._path}"
            )
        starts_us = [version.valid_from_us for version in versions[1:]]
        first = bisect_right(starts_us, to_micros(time_range.start - EPOCH))
        active = versions[
            first : bisect_left(starts_us, to_micros(time_range.end - EPOCH), first) + 1
        ]
        if self._loaded is None or self._loaded[0] != active:
            folders = (f"{self._path}/{version.folder}" for version in active)
            subnets_df = self._spark.read.schema(
                extend_schema(SUBNET_LOOKUP, **{VERSION: INT})
            ).parquet(*folders)
            self._loaded = active, SubnetHistory(
                subnets_df, active[0].number, starts_us[first : first + len(active) - 1]
            )
        return self._loaded[1]


def resolve_privacy_lookup(
    privacy: PrivacyClassifier | SubnetVersions, time_range: TimeRange
) -> PrivacyClassifier | SubnetHistory:
    """Return the private/public IP classifier for windows ending in ``time_range``, from a static or versioned lookup."""
    return (
        privacy.during(time_range) if isinstance(privacy, SubnetVersions) else privacy
    )
