"""Indexes: append-only Parquet tables with a fixed schema, partitioned by UTC day or week."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from netlens.functions.times import TimeRange, epoch_ms_to_timestamp, utc_date
from netlens.sources import files
from netlens.sources.manifests import Manifest

PERIOD_COLUMN = "period_start"
ROTATIONS = {"daily": timedelta(days=1), "weekly": timedelta(weeks=1)}

_DEFINITION_FILE = "_index.json"
_STREAM_LOG_FOLDER = "_spark_metadata"
_LOADED_MARK, _REMEMBERED_LOADS = "_LOADED", 1000
_PARTITION_FOLDER_PATTERN = re.compile(
    rf"(?:[^/]+-[0-9a-f]{{32}}/)*{PERIOD_COLUMN}=[^/]+"
)


class IndexNotFound(LookupError):
    """No index has been created at the path."""


@dataclass(frozen=True)
class Index:
    """An index at ``path``. Its ``time_field`` is a timestamp or epoch milliseconds; weeks start on Monday.

    Rows are appended to the partitions of the active segment (the *inbox*), which is initially the path itself.
    Maintenance writes compacted partitions to a new segment, then commits a manifest with the live partition
    directories and a new inbox.

    Files are sorted by ``cluster_by``, if set, and then by time. Rows with the same clustering key occupy a few small
    pages of one file per load, so a filter on that key skips the rest using statistics and Bloom filters.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time_field: str
    rotation: str
    cluster_by: str | None = None

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_field: str,
        rotation: str = "daily",
        cluster_by: str | None = None,
    ) -> Index:
        """Create an index. This is a no-op if one already exists with the same definition."""
        if rotation not in ROTATIONS:
            raise ValueError(
                f"rotation must be one of {tuple(ROTATIONS)}, not {rotation!r}"
            )
        if time_field not in schema.names or schema[time_field].dataType not in (
            TimestampType(),
            LongType(),
        ):
            raise ValueError(
                f"{time_field!r} must be a timestamp or bigint field of the index"
            )
        if cluster_by not in (None, *schema.names):
            raise ValueError(f"{cluster_by!r} must be a field of the index")
        index = cls(spark, path, schema, time_field, rotation, cluster_by)
        if not cls.exists(spark, path):
            definition = {
                "schema": schema.jsonValue(),
                "time_field": time_field,
                "rotation": rotation,
            }
            definition |= {"cluster_by": cluster_by}
            files.create_text(
                spark, f"{path}/{_DEFINITION_FILE}", json.dumps(definition, indent=2)
            )
        elif cls.open(spark, path) != index:
            raise ValueError(f"{path} already holds an index with another definition")
        return index

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return files.exists(spark, f"{path}/{_DEFINITION_FILE}")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Index:
        """Open an existing index using its stored definition."""
        if not cls.exists(spark, path):
            raise IndexNotFound(f"there is no index at {path}; create it first")
        definition = json.loads(files.read_text(spark, f"{path}/{_DEFINITION_FILE}"))
        return cls(
            spark, path, StructType.fromJson(definition.pop("schema")), **definition
        )

    @property
    def time(self) -> Column:
        """The time field as a timestamp."""
        return (
            epoch_ms_to_timestamp(self.time_field)
            if self._time_in_ms
            else F.col(self.time_field)
        )

    @property
    def sort_order(self) -> list[str]:
        return (
            [self.time_field]
            if self.cluster_by is None
            else [self.cluster_by, self.time_field]
        )

    @property
    def file_layout(self) -> dict[str, object]:
        """Parquet writer options. Clustered indexes use small pages, as a page is the smallest unit readers skip."""
        if self.cluster_by is None:
            return {}
        return {
            "parquet.block.size": 32 * 2**20,
            "parquet.page.row.count.limit": 1000,
            f"parquet.bloom.filter.enabled#{self.cluster_by}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            # With dictionary encoding, reading a single page would require the column's entire dictionary.
            "parquet.enable.dictionary": False,
        }

    def is_empty(self) -> bool:
        return not self.folders()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast columns to match the index schema. Missing columns are filled with nulls."""
        input_types = {field.name: field.dataType for field in df.schema}
        if self.time_field not in input_types:
            raise ValueError(f"the rows lack the time field {self.time_field!r}")

        def conform_column(field: StructField) -> Column | str:
            if input_types.get(field.name) == field.dataType:
                return field.name
            return (
                (F.col(field.name) if field.name in input_types else F.lit(None))
                .cast(field.dataType)
                .alias(field.name)
            )

        return df.select(*map(conform_column, self.schema))

    def append(self, df: DataFrame) -> int:
        """Append rows, sorted within each file, and return the number written. Empty input writes no files.

        Telemetry arrives roughly in time order, so each task writes to few partitions and only a clustered index
        needs a shuffle.
        """
        return self._write(df, self._layout()["inbox"])

    def append_once(self, df: DataFrame, label: str) -> int:
        """Atomically append rows unless a load with this ``label`` is already committed. Return the number written.

        Each load writes to its own segment, which only becomes visible once its completion marker exists. Retrying
        an interrupted load is therefore safe even for rows without a key.
        """
        if self.has_load(label):
            return 0
        segment = self._layout()["inbox"] + new_segment_prefix(f"load-{label}.")
        row_count = self._write(df, segment)
        files.create_text(self.spark, f"{self.path}/{segment}{_LOADED_MARK}", "")
        return row_count

    def has_load(self, label: str) -> bool:
        """Return whether a load with this label completed. Maintenance retains at least the last thousand labels."""
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"a label consists of letters, digits, '_' and '-', unlike {label!r}"
            )
        layout = self._layout()
        marker_glob = f"{self.path}/{layout['inbox']}load-{label}.-*/{_LOADED_MARK}"
        return label in layout.get("loads", ()) or any(
            files.glob_names(self.spark, marker_glob)
        )

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream exactly once. The stream must be the index's only writer."""
        if not self.is_streamed() and not self.is_empty():
            raise ValueError(
                f"{self.path} holds batch loads, which a stream's commit log would hide"
            )
        return (
            self.with_period(df)
            .writeStream.format("parquet")
            .partitionBy(PERIOD_COLUMN)
            .option("path", self.path)
        )

    def read(self, time_range: TimeRange | None = None) -> DataFrame:
        """Read the index, optionally filtered to ``time_range``. Partitions outside the range are pruned."""
        if time_range is None:
            return (
                self._read_streamed().drop(PERIOD_COLUMN)
                if self.is_streamed()
                else self.read_folders(self.folders())
            )
        first_day, last_day = (
            ts.astimezone(UTC).date()
            for ts in (time_range.start, time_range.end - timedelta.resolution)
        )
        first_day -= timedelta(
            days=first_day.weekday() if self.rotation == "weekly" else 0
        )
        if self.is_streamed():
            df = (
                self._read_streamed()
                .filter(F.col(PERIOD_COLUMN).between(first_day, last_day))
                .drop(PERIOD_COLUMN)
            )
        else:
            # Spark lists every file under a path before pruning partitions, which is slow for a large index.
            df = self.read_folders(
                name
                for name, day in self.folders().items()
                if day and first_day <= day <= last_day
            )
        return df.filter(
            (time_range.contains_ms if self._time_in_ms else time_range.contains)(
                self.time_field
            )
        )

    def with_period(self, df: DataFrame) -> DataFrame:
        """Conform rows to the schema and add the ``period_start`` partition column, the first day of their period."""
        day = utc_date(self.time)
        return self.conform(df).withColumn(
            PERIOD_COLUMN, F.trunc(day, "week") if self.rotation == "weekly" else day
        )

    def is_streamed(self) -> bool:
        return files.exists(self.spark, f"{self.path}/{_STREAM_LOG_FOLDER}")

    def folders(self) -> dict[str, date | None]:
        """Map each live partition directory, relative to ``path``, to its start date (``None`` for null timestamps)."""
        layout = self._layout()
        names = (
            *layout["folders"],
            *self.period_folders(layout["inbox"]),
            *self._loaded_folders(layout["inbox"]),
        )
        return {name: _parse_period(name) for name in names}

    def dispensable_folders(self) -> list[str]:
        """List orphaned partition directories: expired, replaced by compaction, or left by an interrupted write.

        They can be deleted once no reader uses them. Call this only when no write is running, because the directories
        of an in-progress load are listed too.
        """
        patterns = {
            depth + 1: f"{self.path}/{'*/' * depth}{PERIOD_COLUMN}=*"
            for depth in range(3)
        }
        all_dirs = {
            name
            for parts, glob in patterns.items()
            for name in files.glob_names(self.spark, glob, parts)
        }
        return sorted(
            filter(
                _PARTITION_FOLDER_PATTERN.fullmatch, all_dirs - self.folders().keys()
            )
        )

    def period_folders(self, segment: str) -> list[str]:
        return [
            segment + name
            for name in files.glob_names(
                self.spark, f"{self.path}/{segment}{PERIOD_COLUMN}=*"
            )
        ]

    def read_folders(self, names: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in names)
        )

    def commit_folders(self, names: Iterable[str]) -> None:
        """Atomically replace the index's live partition directories with the given ones."""
        layout = self._layout()
        labels = sorted(
            segment.removeprefix("load-").partition(".")[0]
            for segment in self._loads(layout["inbox"])
        )
        loads = [*layout.get("loads", ())[-_REMEMBERED_LOADS:], *labels]
        self._manifest.commit(
            {"folders": sorted(names), "inbox": new_segment_prefix(), "loads": loads}
        )

    @property
    def _time_in_ms(self) -> bool:
        return self.schema[self.time_field].dataType == LongType()

    @property
    def _manifest(self) -> Manifest:
        return Manifest(self.spark, f"{self.path}/_manifests")

    def _layout(self) -> dict:
        return self._manifest.read() or {"folders": [], "inbox": ""}

    def _write(self, df: DataFrame, segment: str) -> int:
        if self.is_streamed():
            raise ValueError(
                f"a stream writes {self.path}; readers would not see rows appended beside it"
            )
        df = self.with_period(df)
        if self.cluster_by is not None:
            df = df.repartitionByRange(PERIOD_COLUMN, *self.sort_order)
        return files.append_parquet(
            df,
            f"{self.path}/{segment}",
            [PERIOD_COLUMN],
            self.sort_order,
            self.file_layout,
        )

    def _loads(self, inbox: str) -> set[str]:
        """Return the inbox segments that have a completion marker."""
        markers = files.glob_names(
            self.spark, f"{self.path}/{inbox}load-*/{_LOADED_MARK}", parts=2
        )
        return {marker.partition("/")[0] for marker in markers}

    def _loaded_folders(self, inbox: str) -> list[str]:
        loads = self._loads(inbox)
        names = (
            files.glob_names(
                self.spark, f"{self.path}/{inbox}load-*/{PERIOD_COLUMN}=*", parts=2
            )
            if loads
            else ()
        )
        return [inbox + name for name in names if name.partition("/")[0] in loads]

    def _read_streamed(self) -> DataFrame:
        return self.spark.read.schema(
            StructType([*self.schema, StructField(PERIOD_COLUMN, DateType())])
        ).parquet(self.path)


def new_segment_prefix(kind: str = "appended") -> str:
    """Generate a unique path prefix for a new segment's partition directories."""
    return f"{kind}-{uuid.uuid4().hex}/"


def _parse_period(partition_dir: str) -> date | None:
    try:
        return date.fromisoformat(partition_dir.rpartition("=")[2])
    except ValueError:
        return None
