"""Read sensor logs incrementally into DataFrames: detect the changed files, then read their appended lines."""

from __future__ import annotations

import glob
import math
from collections.abc import Iterable, Iterator
from datetime import timedelta
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from netlens.schemas import INT, LONG, TEXT, make_struct
from netlens.sources import files
from netlens.sources.log_folder import COPY_TIME, LogFile, LogFolder
from netlens.workspace import get_shuffle_partitions

LOG_FILE_SCHEMA = make_struct(
    sensor=TEXT,
    file_no=INT,
    name=TEXT,
    size=LONG,
    modified_ns=LONG,
    fingerprint=TEXT,
    start=LONG,
    end=LONG,
    packed_size=LONG,
    damaged_ns=LONG,
)
SPLIT_BYTES = 16 * 2**20

_RAW_LINE_SCHEMA = make_struct(
    sensor=TEXT, file_no=INT, log_file=TEXT, byte_offset=LONG, raw=BinaryType()
)
_SPLITS_PER_TASK = 8


def locate_logs(
    spark: SparkSession,
    path: str,
    pattern: str | None = None,
    copy_time: timedelta = COPY_TIME,
) -> LogFolder:
    """Return a ``LogFolder`` for ``path``: a directory of per-sensor subdirectories, or one sensor's active log file.

    For a single file, ``pattern`` defaults to matching sibling files that start with its stem, to include rotated logs.
    """
    uri = files.resolve_uri(spark, path)
    if not files.is_file(spark, path):
        return LogFolder(uri, pattern or "*", copy_time=copy_time)
    root, sensor, name = uri.rsplit("/", 2)
    rotation_pattern = f"{glob.escape(unquote(name).partition('.')[0])}*"
    return LogFolder(
        f"{root}/", pattern or rotation_pattern, unquote(sensor), copy_time
    )


def find_changed_files(folder: LogFolder, known_df: DataFrame) -> DataFrame:
    """Return a ``LOG_FILE_SCHEMA`` row for each file whose state differs from ``known_df``.

    Sensor directories are listed in parallel, without collecting paths to the driver. The result depends on when it is
    evaluated, so materialize it before use. A sensor whose directory is missing reports no changes.
    """
    spark = known_df.sparkSession
    arrow_schema = to_arrow_schema(LOG_FILE_SCHEMA)

    def list_sensors(_: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"sensor": pa.array(folder.sensors(), pa.string())})

    def detect_changes(sensor_table: pa.Table, known_table: pa.Table) -> pa.Table:
        known_files = [LogFile(**row) for row in known_table.to_pylist()]
        changes = (
            file
            for sensor in sensor_table["sensor"].to_pylist()
            for file in folder.changes(sensor, known_files)
        )
        return pa.Table.from_pylist([file._asdict() for file in changes], arrow_schema)

    sensors_df = spark.range(1, numPartitions=1).mapInArrow(
        list_sensors, make_struct(sensor=TEXT)
    )
    # Fix the partition count, or this small input would be coalesced into one task that lists every directory.
    inputs = (
        df.repartition(get_shuffle_partitions(spark), "sensor")
        for df in (sensors_df, known_df.select(LOG_FILE_SCHEMA.names))
    )
    sensor_groups, known_groups = (df.groupBy("sensor") for df in inputs)
    return sensor_groups.cogroup(known_groups).applyInArrow(
        detect_changes, LOG_FILE_SCHEMA
    )


def read_new_lines(
    folder: LogFolder,
    changed_df: DataFrame,
    new_bytes: int,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the lines from ``start`` to ``end`` of each file in ``changed_df``. ``new_bytes`` is their total size.

    Each line comes with its ``sensor``, ``file_no``, ``log_file``, ``byte_offset`` and raw size ``line_bytes``. Files
    are read in splits of ``split_bytes``, so a single large log can use the whole cluster; a line belongs to the split
    it starts in. Archives are not splittable, so one task reads each sequentially. Invalid UTF-8 is replaced with
    U+FFFD.
    """
    arrow_schema = to_arrow_schema(_RAW_LINE_SCHEMA)

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            split_start = split.pop("first")
            file = LogFile(**split)
            split_end = (
                file.end
                if file.packed_size
                else min(split_start + split_bytes, file.end)
            )
            for offsets, lines in folder.lines(
                file, split_start, split_end, split_bytes
            ):
                source_cols = (
                    [value] * len(lines)
                    for value in (file.sensor, file.file_no, file.name)
                )
                yield pa.record_batch(
                    [*source_cols, offsets, lines], schema=arrow_schema
                )

    max_split_start = F.when(F.col("packed_size") > 0, F.col("start")).otherwise(
        F.col("end") - 1
    )
    split_starts = F.explode(
        F.sequence("start", max_split_start, F.lit(split_bytes))
    ).alias("first")
    splits_df = changed_df.where(F.col("start") < F.col("end")).select(
        *LOG_FILE_SCHEMA.names, split_starts
    )
    parallelism = changed_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(new_bytes / (SPLIT_BYTES * _SPLITS_PER_TASK)), parallelism
    )
    raw_df = splits_df.repartition(num_partitions).mapInArrow(
        read_splits, _RAW_LINE_SCHEMA
    )
    line_cols = {
        "line": F.make_valid_utf8(F.col("raw").cast("string")),
        "line_bytes": F.length("raw") + 1,
    }
    return raw_df.withColumns(line_cols).drop("raw")
