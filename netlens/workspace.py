"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import atexit
import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK = 250_000

_MIN_ROWS_PER_TASK = 20_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session falls back to a temporary one."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        context.setCheckpointDir(configured_dir or _get_process_temp_folder())
    return configured_dir or context.getCheckpointDir()


def _get_process_temp_folder() -> str:
    folder = tempfile.TemporaryDirectory(prefix="netlens-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder.name


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that bounds the rows per task and uses all cores when there is enough data.

    Adaptive execution sizes tasks by compressed input, a poor estimate when rows are exploded or held in memory.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return max(math.ceil(rows / ROWS_PER_TASK), parallelism, 1)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` and truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_through(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading it back. ``compression`` defaults to the session's codec.

    Prefer this to ``checkpoint`` inside loops. A checkpoint inherits the size estimate of its plan, and
    estimates that are multiplied by joins on every iteration soon take longer to compute than the data.
    """
    path = new_folder(rows.sparkSession, "table")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation so the next action on the returned DataFrame computes ``metrics`` in the same pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        ),
        observation,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
