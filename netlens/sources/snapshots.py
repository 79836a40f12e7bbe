"""Snapshot tables that are fully replaced on each write, such as lookups and high-water marks."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netlens.operators.sets import snapshot_diff
from netlens.sources import files

_VERSION_FOLDER_PATTERN = re.compile(r"version-([0-9]+)")


class EmptySnapshot(ValueError):
    """Raised when an empty snapshot would replace a table, which usually means the upstream fetch failed."""


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


@dataclass(frozen=True)
class SnapshotTable:
    """A single-writer table stored as numbered version directories. The latest complete version is current.

    Each version is written to its own directory, so it can be derived from the previous one and a partial write
    does not affect readers. Old versions are never deleted.
    """

    spark: SparkSession
    path: str

    def current_folder(self) -> str | None:
        """Return the current snapshot's path, if any. An unversioned Parquet table is treated as the first version."""
        if version_path := self.newest_version():
            return version_path
        unversioned_files = files.glob_names(self.spark, f"{self.path}/*.parquet")
        return (
            self.path
            if any(unversioned_files) or files.is_file(self.spark, self.path)
            else None
        )

    def newest_version(self) -> str | None:
        """Return the directory of the latest version with a ``_SUCCESS`` marker, if any."""
        folders = (
            self._folder(version) for version in sorted(self._versions(), reverse=True)
        )
        return next(
            (
                folder
                for folder in folders
                if files.exists(self.spark, f"{folder}/_SUCCESS")
            ),
            None,
        )

    def read(self, schema_if_absent: StructType | None = None) -> DataFrame:
        """Read the current snapshot with its stored schema. Given ``schema_if_absent``, a missing table is empty."""
        if folder := self.current_folder():
            return self.spark.read.parquet(folder)
        if schema_if_absent is None:
            raise FileNotFoundError(f"no complete version is stored in {self.path}")
        return empty_table(self.spark, schema_if_absent)

    def replace(self, rows: DataFrame, compression: str | None = None) -> None:
        """Write ``rows`` as the next version. ``compression`` defaults to the session's codec."""
        folder = self._folder(max(self._versions(), default=0) + 1)
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder, compression=compression)

    def replace_if_changed(self, rows: DataFrame, allow_empty: bool = False) -> str:
        """Write ``rows`` unless the current snapshot has the same schema and rows, ignoring row order.

        Returns ``created``, ``replaced`` or ``unchanged``. ``rows`` may be evaluated more than once.
        """
        if self.current_folder() is None:
            self.replace(rows)
            return "created"
        current_df = self.read()
        if (
            current_df.dtypes == rows.dtypes
            and snapshot_diff(rows, current_df).isEmpty()
        ):
            return "unchanged"
        if not allow_empty and rows.isEmpty():
            raise EmptySnapshot(
                f"refusing to replace {self.path} with an empty snapshot"
            )
        self.replace(rows)
        return "replaced"

    def _versions(self) -> list[int]:
        matches = map(
            _VERSION_FOLDER_PATTERN.fullmatch,
            files.glob_names(self.spark, f"{self.path}/version-*"),
        )
        return [int(match[1]) for match in matches if match]

    def _folder(self, version: int) -> str:
        return f"{self.path}/version-{version:08d}"
