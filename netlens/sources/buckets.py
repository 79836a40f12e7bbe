"""Sorted, hash-bucketed tables that can be joined on their bucket keys without being shuffled."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Bucketing:
    """A bucket spec of ``buckets`` Parquet files hashed by ``keys``. Reads and writes must use the same spec."""

    keys: Sequence[str]
    buckets: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows to match the stored buckets, so joining or writing them needs no further shuffle."""
        return df.repartition(self.buckets, *self.keys)

    def write(self, partitioned_df: DataFrame, path: str) -> None:
        with _temp_table_name(partitioned_df.sparkSession) as table:
            writer = partitioned_df.write.bucketBy(self.buckets, *self.keys).sortBy(
                *self.keys
            )
            writer.saveAsTable(table, format="parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
        keys = ", ".join(self.keys)
        with _temp_table_name(spark) as table:
            bucket_spec = f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets:d} BUCKETS"
            spark.sql(
                f"CREATE TABLE {table} ({schema_ddl}) USING parquet {bucket_spec} LOCATION {{path}}",
                path=path,
            )
            return spark.table(table)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only gets bucket metadata from its catalog. The table is external, so dropping it keeps the files.
    """
    name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
