"""Helpers for starting streaming queries and maintaining their output tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from netlens.functions.columns import fill_null
from netlens.functions.times import TimeRange, to_micros
from netlens.jobs.index_maintenance import maintain_index
from netlens.operators.ranking import last_per_key
from netlens.schemas import LONG
from netlens.sources import files
from netlens.sources.index import Index
from netlens.sources.memory import JobStateStore
from netlens.sources.tables import TABLES

REVISION_COLUMN = "revision"

# Spark puts the same UUID in the name of every file from one write. Any other file name counts as a separate write.
_WRITE_ID_PATTERN = r"^part-[0-9]+-([0-9a-f-]{36}).*"


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query. Restarting with the same ``checkpoint_path`` resumes where it stopped.

    With ``until_done`` the query stops after processing all available input; otherwise it triggers at the ``every``
    interval. By default rows are accepted however late they arrive, so state is kept indefinitely. Set ``lateness``
    to evict windows, and drop their late rows, once event time is that far past them.

    A single row from a device with clock skew could permanently push the watermark into the future. With ``max_lead``,
    the peer poll and settled metric streams quarantine rows that are more than that far ahead of the current time.
    """

    checkpoint_path: str
    until_done: bool = False
    every: timedelta = timedelta(seconds=30)
    lateness: timedelta | None = None
    batches_per_compaction: int = 500
    max_lead: timedelta | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.until_done
            else {"processingTime": _format_interval(self.every)}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def memory(
        self, spark: SparkSession, schema: StructType | None = None, **fixed: object
    ) -> JobStateStore:
        """Open the stream's state store, which lives under the checkpoint so that their batch ids stay consistent."""
        return JobStateStore(spark, f"{self.checkpoint_path}/memory", schema, **fixed)

    def start_batches(
        self,
        rows: DataFrame,
        state_store: JobStateStore,
        process_batch: Callable[[DataFrame, int], None],
        indexes: Sequence[Index] = (),
    ) -> StreamingQuery:
        """Start a query that processes each uncommitted batch and periodically compacts the ``indexes``.

        ``process_batch`` must write its results idempotently and commit to ``state_store`` last. An interrupted
        batch is then retried with the same state.
        """

        def process_batch_once(batch: DataFrame, batch_id: int) -> None:
            if batch_id > state_store.batch:
                process_batch(batch, batch_id)
            if self.compacts_after(batch_id):
                for index in indexes:
                    maintain_index(index, datetime.now(UTC))

        return self.start(rows.writeStream.foreachBatch(process_batch_once))

    def is_premature(
        self, seconds: Column, state_store: JobStateStore, batch_id: int
    ) -> Column:
        """Return whether a time in epoch seconds is more than ``max_lead`` after the batch's first attempt.

        The cutoff is saved in ``state_store``, so the result is deterministic on replay.
        """
        if self.max_lead is None:
            return F.lit(False)
        if state_store.facts.get("horizon_batch") != batch_id:
            cutoff_seconds = int((datetime.now(UTC) + self.max_lead).timestamp())
            state_store.commit(
                state_store.batch, horizon_batch=batch_id, horizon=cutoff_seconds
            )
        return seconds > state_store.facts["horizon"]

    def compacts_after(self, batch_id: int) -> bool:
        return (batch_id + 1) % self.batches_per_compaction == 0

    def bounded(self, rows: DataFrame, time: str) -> DataFrame:
        """If ``lateness`` is set, apply it as a watermark on the event-time column that the state is keyed by."""
        return (
            rows
            if self.lateness is None
            else rows.withWatermark(time, _format_interval(self.lateness))
        )


def _format_interval(duration: timedelta) -> str:
    return f"{to_micros(duration)} microseconds"


def stream_table(
    spark: SparkSession,
    folder: str,
    table: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``folder``, using the given schema or that of the named telemetry table.

    By default a batch reads all available files, so files moved in as one directory are processed together.
    ``files_per_batch`` splits them across batches in arbitrary order, so use it only for order-independent jobs.
    """
    schema = TABLES[table] if isinstance(table, str) else table
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    ).parquet(folder)


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table of a streaming job's results, with one row per ``keys``. The last key is the time column.

    Each batch appends only the rows it changed, with its batch id as their revision, and readers take the highest
    revision of each key. A batch replayed after a restart writes the same revision with the same values, so
    replays are idempotent. Rows are stored in an index partitioned by day, so reading recent data stays cheap, and
    the stream periodically compacts completed days to their latest revisions.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def follow(
        self, aggregation: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        """Start or resume writing the updates of a streaming aggregation to this table."""
        self.prepare(aggregation.schema, settings)
        write_batch = partial(self.store, settings=settings)
        return settings.start(
            aggregation.writeStream.outputMode("update").foreachBatch(write_batch)
        )

    def prepare(self, schema: StructType, settings: StreamSettings) -> None:
        """Create the table if needed. Raise ``ValueError`` if it has data but the stream's checkpoint is missing."""
        fields = [
            *(StructField(field.name, field.dataType) for field in schema),
            StructField(REVISION_COLUMN, LONG),
        ]
        index = Index.create(
            self.spark, self.path, StructType(fields), time_field=self.keys[-1]
        )
        if not index.is_empty() and not files.exists(
            self.spark, settings.checkpoint_path
        ):
            raise ValueError(
                f"{self.path} was written under another checkpoint, whose revisions would hide new ones"
            )

    def store(
        self, updates: DataFrame, batch_id: int, settings: StreamSettings
    ) -> None:
        """Append the rows changed by a batch. ``updates`` must have one row per key."""
        Index.open(self.spark, self.path).append(
            updates.withColumn(REVISION_COLUMN, F.lit(batch_id))
        )
        if settings.compacts_after(batch_id):
            self.compact(datetime.now(UTC), unsettled=batch_id)

    def compact(
        self,
        now: datetime,
        retention: timedelta | None = None,
        unsettled: int | None = None,
    ) -> None:
        """Drop superseded revisions from the days that ended by ``now``, and drop any days older than ``retention``.

        The batch with id ``unsettled`` may still be replayed, so the revisions it was computed from are retained.
        """

        def get_latest_revisions(revisions: DataFrame) -> DataFrame:
            flagged = revisions.withColumn(
                "_unsettled", F.col(REVISION_COLUMN).eqNullSafe(unsettled)
            )
            return last_per_key(flagged, [*self.keys, "_unsettled"], [REVISION_COLUMN])

        maintain_index(
            Index.open(self.spark, self.path),
            now,
            retention,
            condense=get_latest_revisions,
        )

    def revisions(
        self, within: TimeRange | None = None, before: int | None = None
    ) -> DataFrame:
        """Return all stored revisions, optionally filtered to a time range and to batch ids lower than ``before``."""
        rows = Index.open(self.spark, self.path).read(within)
        return rows if before is None else rows.filter(F.col(REVISION_COLUMN) < before)

    def read(
        self, within: TimeRange | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest row for each key, with the same filters as ``revisions``.

        Keys are unique per write and revision, so only hours with multiple writes or revisions can contain
        duplicates, and only their rows are shuffled. Finding those hours scans the time and revision columns.
        """
        rows = self.revisions(within, before)
        hour = fill_null(
            F.floor(F.unix_seconds(Index.open(self.spark, self.path).time) / 3600), 0
        )
        is_revised = hour.isin(_find_revised_hours(rows, hour))
        latest_rows = last_per_key(
            rows.filter(is_revised), self.keys, [REVISION_COLUMN]
        )
        return rows.filter(~is_revised).unionByName(latest_rows).drop(REVISION_COLUMN)


def _find_revised_hours(rows: DataFrame, hour: Column) -> list[int]:
    by_file = rows.select(
        hour.alias("hour"), "_metadata.file_name", REVISION_COLUMN
    ).groupBy("hour", "file_name")
    revision_ranges = by_file.agg(
        F.min(REVISION_COLUMN).alias("lowest"), F.max(REVISION_COLUMN).alias("highest")
    )
    write_id = F.regexp_replace("file_name", _WRITE_ID_PATTERN, "$1").alias("write")
    lowest, highest = (
        F.struct(write_id, F.col(bound).alias(REVISION_COLUMN))
        for bound in ("lowest", "highest")
    )
    hours = revision_ranges.groupBy("hour").agg(
        (F.min(lowest) != F.max(highest)).alias("is_revised")
    )
    return [row.hour for row in hours.filter("is_revised").collect()]
