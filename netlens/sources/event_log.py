"""Read intrusion sensor logs as a batch or streaming DataFrame of ``(line_no, sensor, log_file, line)``.

Two layouts are supported:

* ``raw``: the sensors' own files, with one event per line and one directory per sensor. Spark reads a large file in
  independent splits, so line numbers are null.
* ``shipped``: log shipper output, where a JSON record wraps each line with its line number and origin.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from netlens.functions.json_values import UNLIMITED_STRING_OPTIONS
from netlens.schemas import LOG_LINES, LONG, TEXT, TIME, extend_schema, make_struct
from netlens.sources.files import source_name
from netlens.workspace import new_folder

RAW, SHIPPED = "raw", "shipped"
LAYOUTS = (RAW, SHIPPED)
FILE_LISTING_SCHEMA = make_struct(
    file_path=TEXT, file_size=LONG, file_modification_time=TIME
)

_PATHS_PER_PORTION = 1000


def list_log_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_path``, ``file_size`` and ``file_modification_time`` for each non-empty file without opening it."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files_df.select(*(f"_metadata.{name}" for name in FILE_LISTING_SCHEMA.names))


def read_event_log(
    spark: SparkSession, path: str, layout: str = RAW, only: DataFrame | None = None
) -> DataFrame:
    """Read lines from a log file or directory tree, adding a ``place`` column that orders them within each file.

    If ``only`` is given as a subset of the file listing, no other file is opened. The paths are inlined in the query
    plan, so a backlog of more than a thousand files is staged in the shared directory in chunks.
    """
    records_df = _read_records(spark.read, path, layout)

    def extract_lines(df: DataFrame) -> DataFrame:
        position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        )
        return _records_to_lines(df.withColumn("place", position), layout)

    if only is None:
        return extract_lines(records_df)
    num_chunks = math.ceil(only.count() / _PATHS_PER_PORTION) or 1
    staging_path = new_folder(spark, "backlog")
    for chunk_id in range(num_chunks):
        files = only.filter(
            F.pmod(F.xxhash64("file_path"), F.lit(num_chunks)) == chunk_id
        ).collect()
        lines_df = extract_lines(
            records_df.filter(
                F.col("_metadata.file_path").isin([file.file_path for file in files])
            )
        )
        if num_chunks == 1:
            return lines_df
        lines_df.write.mode("append").parquet(staging_path)
    return spark.read.schema(lines_df.schema).parquet(staging_path)


def stream_event_log(
    spark: SparkSession, path: str, layout: str = RAW, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from files that are complete on arrival. Use ``jobs.log_follow`` to tail growing logs."""
    return _records_to_lines(
        _read_records(
            spark.readStream.option("maxFilesPerTrigger", files_per_batch), path, layout
        ),
        layout,
    )


def ship_event_log(lines: DataFrame, path: str) -> None:
    """Append archived lines to a log directory in the shipped layout."""
    lines.select(*LOG_LINES.names).write.mode("append").json(path)


def _read_records(
    reader: DataFrameReader | DataStreamReader, path: str, layout: str
) -> DataFrame:
    if layout not in LAYOUTS:
        raise ValueError(f"the log layout must be one of {LAYOUTS}, not {layout!r}")
    reader = reader.option("recursiveFileLookup", "true")
    if layout == RAW:
        return reader.text(path)
    reader = reader.schema(extend_schema(LOG_LINES, damaged=TEXT)).options(
        **UNLIMITED_STRING_OPTIONS
    )
    return reader.json(path, columnNameOfCorruptRecord="damaged")


def _records_to_lines(records_df: DataFrame, layout: str) -> DataFrame:
    if layout == SHIPPED:
        # Fall back to the raw text of a corrupt record, so that it is counted and quarantined.
        return records_df.withColumn("line", F.coalesce("line", "damaged")).drop(
            "damaged"
        )
    return records_df.select(
        F.lit(None).cast("long").alias("line_no"),
        source_name(levels_up=1).alias("sensor"),
        source_name().alias("log_file"),
        F.col("value").alias("line"),
        *records_df.columns[1:],
    )
