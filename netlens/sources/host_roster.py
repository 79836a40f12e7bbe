"""History of monitored addresses, for streams that keep running while the host list changes."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.text import is_filled
from netlens.functions.times import EPOCH, to_micros
from netlens.operators.lookup import Lookup
from netlens.schemas import LONG, TEXT, make_struct
from netlens.sources.manifests import Manifest
from netlens.sources.snapshots import empty_table

MEMBERSHIP_INTERVAL_SCHEMA = make_struct(host_ip=TEXT, since_us=LONG, until_us=LONG)
# Sentinels for the unbounded start of the first list's intervals and the unbounded end of open intervals.
EVER, FOR_GOOD = -(2**63), 2**63 - 1


class HostRoster:
    """A versioned host list stored under ``path``, with a single writer and any number of readers.

    Membership is stored as validity intervals per address (SCD Type 2), so the table grows with the number of changes
    rather than the number of lists. Publishing a list never alters history before its start time. Late or replayed
    flows therefore match the same hosts, provided that each list is published before it takes effect.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._manifest = Manifest(spark, f"{path}/_lists")
        self._loaded: tuple[dict, Lookup] | None = None

    def publish(self, ips_df: DataFrame, valid_from: datetime | None = None) -> None:
        """Publish the non-empty ``ip`` values as the complete host list, effective from ``valid_from``.

        The first list also applies to all earlier times. Each later list needs a ``valid_from`` after the previous one.
        """
        state = self._manifest.read()
        start_us = to_micros(valid_from - EPOCH) if state and valid_from else EVER
        if state and start_us <= state["valid_from_us"]:
            raise ValueError(
                "a host list needs a start after that of the list before it"
            )
        hosts_df = (
            ips_df.filter(is_filled("ip"))
            .select(F.col("ip").alias("host_ip"), F.lit(True).alias("listed"))
            .distinct()
        )
        history_df = self._spells(state)
        is_open = F.col("until_us") == FOR_GOOD
        joined_df = history_df.filter(is_open).join(hosts_df, "host_ip", "full")
        until_us = F.when(F.col("listed"), FOR_GOOD).otherwise(start_us)
        intervals_df = history_df.filter(~is_open).union(
            joined_df.select(
                "host_ip", F.coalesce("since_us", F.lit(start_us)), until_us
            )
        )
        folder = f"spells-{uuid.uuid4().hex}"
        intervals_df.write.parquet(f"{self._path}/{folder}")
        self._manifest.commit({"folder": folder, "valid_from_us": start_us})

    def hosts(self) -> Lookup:
        """Return a host lookup in which an address only matches rows whose ``ts`` is within its validity intervals."""
        state = self._manifest.read()
        if state is None:
            raise LookupError(f"no host list has been published in {self._path}")
        if self._loaded is None or self._loaded[0] != state:
            time_us = F.unix_micros("ts")
            is_listed = (time_us >= F.col("since_us")) & (time_us < F.col("until_us"))
            self._loaded = state, Lookup(self._spells(state), ["host_ip"]).requiring(
                is_listed
            )
        return self._loaded[1]

    def _spells(self, state: dict | None) -> DataFrame:
        if state is None:
            return empty_table(self._spark, MEMBERSHIP_INTERVAL_SCHEMA)
        return self._spark.read.schema(MEMBERSHIP_INTERVAL_SCHEMA).parquet(
            f"{self._path}/{state['folder']}"
        )


def get_current_hosts(hosts: Lookup | HostRoster) -> Lookup:
    """Return the hosts to check in the next batch, from either a static lookup or a roster."""
    return hosts.hosts() if isinstance(hosts, HostRoster) else hosts
