"""Read telemetry tables from a directory where each is named ``<table>.parquet``.

A table can be a Parquet file, a directory of Parquet files, a snapshot table or an index, so one job's output can be
another's input. Store flows and alerts in indexes so that periodic jobs scan only the latest daily partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netlens import schemas
from netlens.functions.times import TimeRange
from netlens.sources.index import Index
from netlens.sources.snapshots import SnapshotTable

TABLES = {
    "flows": schemas.FLOWS,
    "alerts": schemas.ALERTS,
    "incidents": schemas.INCIDENTS,
    "ids_log": schemas.LOG_LINES,
    "mon_hosts": schemas.HOSTS,
    "mon_items": schemas.ITEMS,
    "mon_history": schemas.HISTORY,
    "ipam_subnets": schemas.IPAM_SUBNETS,
    "ipam_addresses": schemas.IPAM_ADDRESSES,
    "subnet_lookup": schemas.SUBNET_LOOKUP,
    "lookup_rows": schemas.LOOKUP_ROWS,
    "saved_payloads": schemas.PAYLOADS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, within: TimeRange | None = None
) -> DataFrame:
    """Read a table with its declared schema. Flows and alerts can be filtered to a ``ts`` range."""
    path = table_path(data_dir, name)
    schema = TABLES[name]
    if Index.exists(spark, path):
        return Index.open(spark, path).read(within).to(schema)
    df = spark.read.schema(schema).parquet(
        SnapshotTable(spark, path).newest_version() or path
    )
    return df if within is None else df.filter(within.contains("ts"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive work such as JSON parsing.

    A table that already has at least one partition per core is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )
