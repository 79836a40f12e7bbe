"""Directory listing, small text file I/O and table appends on any file system available to the session."""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.workspace import observe_metrics


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def glob_names(spark: SparkSession, pattern: str, parts: int = 1) -> Iterator[str]:
    """Return the last ``parts`` components of each path that matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return ("/".join(path.split("/")[-parts:]) for path in paths)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve an existing path through any mount points to a fully qualified URI, for non-Spark readers."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.resolvePath(hadoop_path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def source_name(levels_up: int = 0) -> Column:
    """Return the URL-decoded name of a row's source file, or of the directory ``levels_up`` levels above it."""
    encoded_name = F.element_at(F.split("_metadata.file_path", "/"), -1 - levels_up)
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


class OwnedPaths:
    """Tracks the files and directories created by one job run for cleanup. Untracked paths are never deleted."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark, self._made = spark, set()

    def note(self, path: str) -> str:
        """Register a path that did not exist until this run wrote it."""
        self._made.add(path)
        return path

    def keep_only(self, retained_paths: set[str]) -> None:
        for path in self._made - retained_paths:
            fs, hadoop_path = _get_fs_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
        self._made &= retained_paths


def append_parquet(
    rows: DataFrame,
    path: str,
    folders_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    layout: Mapping[str, object] | None = None,
) -> int:
    """Append ``rows`` to a Parquet table and return the number of rows written.

    ``folders_by`` names the partition columns, and ``layout`` holds Parquet writer options.
    """
    rows, observation = observe_metrics(rows, rows=F.count("*"))
    if sort_by:
        rows = rows.sortWithinPartitions(*folders_by, *sort_by)
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        # Writes share a staging directory by default. Use a unique one to avoid committing a killed job's leftovers.
        "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31)),
    }
    rows.write.mode("append").partitionBy(*folders_by).options(
        **options, **(layout or {})
    ).parquet(path)
    return observation.get["rows"]
