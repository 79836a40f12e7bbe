"""Tail sensor logs across rotations, writing each complete line exactly once to the index or the quarantine."""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from threading import Event

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.jobs.index_maintenance import maintain_index
from netlens.operators import events
from netlens.operators.events import ColumnTransforms, EventRules
from netlens.operators.ranking import last_per_key
from netlens.schemas import (
    INT,
    LONG,
    TEXT,
    TIME,
    extend_schema,
    make_struct,
    string_fields,
)
from netlens.sources import files
from netlens.sources.index import Index
from netlens.sources.log_folder import COPY_TIME
from netlens.sources.log_tail import (
    LOG_FILE_SCHEMA,
    SPLIT_BYTES,
    find_changed_files,
    locate_logs,
    read_new_lines,
)
from netlens.sources.memory import JobStateStore
from netlens.workspace import cached, checkpoint, observe_metrics

log = logging.getLogger(__name__)

INTERVAL = timedelta(seconds=30)

_LINEAGE_FIELDS = {"file_no": INT, "byte_offset": LONG, "run_no": INT}
# The event index schema plus lineage columns. Any schema works; only the lineage columns it includes are populated.
FOLLOWED_EVENT_SCHEMA = extend_schema(events.EVENT_INDEX_SCHEMA, **_LINEAGE_FIELDS)
QUARANTINE_SCHEMA = make_struct(
    sensor=TEXT,
    **_LINEAGE_FIELDS,
    **string_fields("log_file", "reason", "line"),
    rejected_at=TIME,
)

_POSITION_SCHEMA = extend_schema(LOG_FILE_SCHEMA, run_no=INT)
# Number of runs to retain the state of a missing file, in case it is only temporarily unavailable.
_REMEMBERED_RUNS = 1000


@dataclass(frozen=True)
class FollowSettings:
    """Configuration for a ``LogFollower``.

    ``log_path`` is either a folder with one subfolder per sensor or a single active log file. The quarantine is stored
    under ``state_path`` by default. ``copy_time`` is the maximum time between the copy and the truncation in a
    copytruncate rotation.
    """

    log_path: str
    index_path: str
    state_path: str
    rules: EventRules = EventRules()
    quarantine_path: str | None = None
    file_pattern: str | None = None
    actions: ColumnTransforms | None = None
    split_bytes: int = SPLIT_BYTES
    runs_per_compaction: int = 500
    copy_time: timedelta = COPY_TIME


@dataclass(frozen=True)
class FollowReport:
    """Counts for one run: non-blank lines by outcome, bytes read, and bytes deleted before they could be read.

    ``damaged_archives`` counts archives that failed to decompress in this run; ``get_sensor_status`` gives the total.
    """

    processed: int = 0
    skipped: int = 0
    invalid: int = 0
    bytes_read: int = 0
    bytes_lost: int = 0
    damaged_archives: int = 0


class LogFollower:
    """Incrementally ingests logs from the previous run's offsets to the last newline, regardless of event time.

    Each sensor's files are numbered from 1 in discovery order and keep their number when renamed, so ``sensor``,
    ``file_no`` and ``byte_offset`` uniquely identify a line. This also holds for copytruncate rotation, and for files
    compressed with gzip, bzip2, xz, zstd or zip before they have been fully read.

    A run first commits the byte ranges it will read, then appends to the index and the quarantine. Each append is
    atomic and uses the run's label as an idempotency key. If a run is interrupted at any point, the next one replays
    the same ranges to complete the missing writes.
    """

    def __init__(self, spark: SparkSession, settings: FollowSettings) -> None:
        self.settings = settings
        self.index = Index.open(spark, settings.index_path)
        quarantine_path = (
            settings.quarantine_path or f"{settings.state_path}/quarantine"
        )
        self.quarantine = Index.create(
            spark, quarantine_path, QUARANTINE_SCHEMA, "rejected_at"
        )
        self._folder = locate_logs(
            spark, settings.log_path, settings.file_pattern, settings.copy_time
        )
        self._memory = JobStateStore(
            spark, f"{settings.state_path}/positions", _POSITION_SCHEMA
        )

    def positions(self) -> DataFrame:
        """Return the latest recorded state of each tracked file. ``end`` is the offset it has been read up to."""
        return last_per_key(self._memory.rows(), ["sensor", "file_no"], ["run_no"])

    def run(self) -> FollowReport:
        """Ingest new lines. If no file has changed, nothing is written and no run number is assigned."""
        recovered_counts = self._load()
        damaged_count = self._plan()
        report = FollowReport(
            **(recovered_counts + self._load()), damaged_archives=damaged_count
        )
        level = logging.WARNING if report.bytes_lost or damaged_count else logging.INFO
        log.log(level, "%s: %s", self.settings.log_path, report)
        return report

    def follow(self, every: timedelta = INTERVAL, stop: Event | None = None) -> None:
        """Poll the logs until ``stop`` is set, waiting ``every`` between runs."""
        self.run()
        while not (stop or Event()).wait(every.total_seconds()):
            self.run()

    def _plan(self) -> int:
        """Commit the changed files as the next run and return the number of damaged archives among them."""
        state = self._memory
        run_no = max(self._memory.batch, 0) + 1
        changed_files = find_changed_files(self._folder, self.positions()).withColumn(
            "run_no", F.lit(run_no)
        )
        new_bytes = F.sum(F.col("end") - F.col("start"))
        changed_files, observation = observe_metrics(
            changed_files,
            files=F.count("*"),
            new_bytes=new_bytes,
            damaged=F.count("damaged_ns"),
        )
        changed_files = checkpoint(changed_files)
        if observation.get["files"]:
            if state.is_scattered:
                changed_files = _prune_positions(
                    state.rows().unionByName(changed_files), run_no
                )
            state.commit(
                run_no,
                changed_files,
                replace=state.is_scattered,
                pending_bytes=observation.get["new_bytes"],
            )
        return observation.get["damaged"]

    def _load(self) -> Counter:
        """Load the committed run's pending byte ranges, if any."""
        run_no = self._memory.batch
        pending_bytes = self._memory.facts.get("pending_bytes")
        if not pending_bytes:
            return Counter()
        changed_files = self._memory.rows().filter(F.col("run_no") == run_no)
        lines = read_new_lines(
            self._folder, changed_files, pending_bytes, self.settings.split_bytes
        )
        lines = lines.withColumns(
            {"run_no": F.lit(run_no), "line_no": F.lit(None).cast("long")}
        )
        parsed = events.parse_and_validate_lines(
            lines, self.settings.rules, self.index.schema
        )
        reason = F.col("reason")
        label = self._memory.label(run_no)

        # The raw line makes up most of each row and is only needed for rejected rows, so cache it only for those.
        with cached(
            parsed.withColumn("line", F.when(reason.isNotNull(), F.col("line")))
        ) as validated:
            counts = validated.agg(
                *events.outcome_counts(),
                fill_null(F.sum("line_bytes"), 0).alias("bytes_read"),
            ).first()
            valid_events = events.flatten_events(
                validated.filter(reason.isNull()),
                self.index.schema,
                self.settings.actions,
            )
            self.index.append_once(valid_events, label)
            rejected_lines = validated.filter(reason != events.BLANK).withColumn(
                "rejected_at", F.current_timestamp()
            )
            self.quarantine.append_once(rejected_lines, label)
        self._memory.commit(run_no, pending_bytes=0)
        if run_no % self.settings.runs_per_compaction == 0:
            for index in (self.index, self.quarantine):
                maintain_index(index, datetime.now(UTC))
        return Counter(counts.asDict(), bytes_lost=pending_bytes - counts.bytes_read)


def get_sensor_status(spark: SparkSession, state_path: str) -> DataFrame:
    """Return each sensor's status as of the last run. Reads only the state, so it is safe while a follower is running.

    * ``files``, ``last_written``: number of visible files and their latest modification time, to detect idle sensors.
    * ``waiting_bytes``: bytes in partial lines that have no trailing newline yet.
    * ``cut_bytes``: bytes in partial lines of tracked files that no longer exist; these will never be ingested.
    * ``damaged_archives``, ``first_damaged``: number of unreadable archives and the name of the first.
    """
    if not files.exists(spark, f"{state_path}/positions"):
        raise FileNotFoundError(f"no follower keeps its state in {state_path}")
    positions = JobStateStore(spark, f"{state_path}/positions", _POSITION_SCHEMA).rows()
    is_log = F.col("file_no") > 0
    is_visible = F.isnotnull("name")
    unread_bytes = F.col("size") - F.col("end")
    return (
        last_per_key(positions, ["sensor", "file_no"], ["run_no"])
        .groupBy("sensor")
        .agg(
            F.count_if(is_log & is_visible).alias("files"),
            F.timestamp_micros(
                F.max(F.when(is_log, F.expr("modified_ns DIV 1000")))
            ).alias("last_written"),
            F.sum(F.when(is_visible, unread_bytes).otherwise(0)).alias("waiting_bytes"),
            F.sum(F.when(~is_visible, unread_bytes).otherwise(0)).alias("cut_bytes"),
            F.count("damaged_ns").alias("damaged_archives"),
            F.min(F.when(~is_log, F.col("name"))).alias("first_damaged"),
        )
    )


def _prune_positions(positions: DataFrame, run_no: int) -> DataFrame:
    """Return the latest position per file, dropping missing files whose state has expired.

    Each sensor's highest-numbered file is always retained so that file numbers are never reused.
    """
    latest = last_per_key(positions, ["sensor", "file_no"], ["run_no"])
    is_last_file = F.col("file_no") == F.max("file_no").over(
        Window.partitionBy("sensor")
    )
    should_retain = (
        F.isnotnull("name")
        | (F.col("run_no") > run_no - _REMEMBERED_RUNS)
        | is_last_file
    )
    return latest.withColumn("stays", should_retain).filter("stays")
