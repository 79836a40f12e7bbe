"""Append-only tables with one row per key, such as outboxes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netlens.sources import files
from netlens.sources.snapshots import empty_table


@dataclass(frozen=True)
class Ledger:
    """A single-writer Parquet table whose primary key is the non-null columns ``keys``."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    folders_by: Sequence[str] = ()

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist yet."""
        if not self.exists():
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def append(self, df: DataFrame) -> int:
        """Append rows that are known to be new and return the number written."""
        return files.append_parquet(
            df.select(*self.schema.names), self.path, self.folders_by
        )

    def id_range(self, df: DataFrame) -> Column | None:
        """Build a ``scan_filter`` on the first key's min/max range in ``df``, or ``None`` if the table does not exist.

        When ids increase over time, Parquet statistics let this filter skip most data from earlier runs.
        """
        key = self.keys[0]
        return (
            F.col(key).between(*df.agg(F.min(key), F.max(key)).first())
            if self.exists()
            else None
        )

    def missing(self, df: DataFrame, scan_filter: Column | None = None) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table.

        ``scan_filter`` limits how much of the table is read and must hold for every row of ``df``.
        """
        existing_df = (
            self.read() if scan_filter is None else self.read().filter(scan_filter)
        )
        return df.join(existing_df.select(*self.keys), list(self.keys), "left_anti")

    def append_missing(self, df: DataFrame, scan_filter: Column | None = None) -> int:
        """Append only rows with new keys, which makes it safe to retry an interrupted write."""
        return self.append(self.missing(df, scan_filter))
