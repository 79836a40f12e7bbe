"""Ingest intrusion sensor logs into the event index, resuming from each sensor's watermark."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.functions.times import TimeRange, utc_date
from netlens.operators import events
from netlens.operators.events import ColumnTransforms, EventRules
from netlens.operators.lookup import Lookup
from netlens.schemas import DATE, LOG_LINES, TEXT, TIME, extend_schema, make_struct
from netlens.sources.event_log import (
    FILE_LISTING_SCHEMA,
    RAW,
    list_log_files,
    read_event_log,
)
from netlens.sources.index import Index
from netlens.sources.ledger import Ledger
from netlens.sources.snapshots import SnapshotTable
from netlens.workspace import cached, checkpoint, observe_metrics

log = logging.getLogger(__name__)

WATERMARK_SCHEMA = make_struct(sensor=TEXT, mark=TIME)
QUARANTINE_SCHEMA = extend_schema(LOG_LINES, reason=TEXT, line_key=TEXT, event_day=DATE)


@dataclass(frozen=True)
class IngestSettings:
    """Configuration for an ingestion run.

    ``run_no`` is stored with each row if the index schema has that column. ``actions`` defines column transforms.
    """

    log_path: str
    index_path: str
    rules: EventRules = EventRules()
    layout: str = RAW
    quarantine_path: str | None = None
    run_no: int | None = None
    actions: ColumnTransforms | None = None

    def __post_init__(self) -> None:
        missing = [
            name for name in ("log_path", "index_path") if not getattr(self, name)
        ]
        if missing:
            raise ValueError(f"missing required settings: {', '.join(missing)}")


@dataclass(frozen=True)
class IngestReport:
    """Non-blank line counts by outcome. ``late`` lines (at or before their sensor's watermark) count as skipped too."""

    processed: int
    skipped: int
    invalid: int
    late: int


def get_watermark_table(index: Index) -> SnapshotTable:
    """Return the table of latest event times per sensor, stored under the index path so it moves with the index."""
    return SnapshotTable(index.spark, f"{index.path}/_marks")


def get_quarantine_table(spark: SparkSession, path: str) -> Ledger:
    """Return the table of rejected lines from all runs. Duplicate lines each get a row, but reprocessing adds none."""
    return Ledger(
        spark, path, QUARANTINE_SCHEMA, ["line_key"], folders_by=["event_day"]
    )


def ingest_log(spark: SparkSession, settings: IngestSettings) -> IngestReport:
    """Append events newer than their sensor's watermark to an existing index, then advance the watermarks.

    Only files added or modified since the last completed run are read, and each is parsed once. Watermarks advance
    only after the rows are written, and files are marked as processed last, so an interruption loses no data.
    A file that has grown is reread in full; ``LogFollower`` reads only the appended bytes and keeps late events.
    """
    index = Index.open(spark, settings.index_path)
    processed_files = Ledger(
        spark,
        f"{index.path}/_files/finished",
        FILE_LISTING_SCHEMA,
        FILE_LISTING_SCHEMA.names,
    )
    changed_files, observation = observe_metrics(
        processed_files.missing(list_log_files(spark, settings.log_path)),
        files=F.count("*"),
    )
    changed_files = checkpoint(changed_files)

    report = IngestReport(processed=0, skipped=0, invalid=0, late=0)
    if observation.get["files"]:
        lines = read_event_log(
            spark,
            settings.log_path,
            settings.layout,
            changed_files if processed_files.exists() else None,
        )
        report = _ingest_lines(lines, index, settings)
        processed_files.append(changed_files)
    log.info("ingested %s into %s: %s", settings.log_path, settings.index_path, report)
    return report


def _ingest_lines(
    lines: DataFrame, index: Index, settings: IngestSettings
) -> IngestReport:
    watermarks = Lookup(get_watermark_table(index).read(WATERMARK_SCHEMA), ["sensor"])
    line_position = (
        F.struct("place", F.xxhash64("line").alias("line_hash"))
        if settings.quarantine_path
        else F.lit(0)
    )
    lines = lines.withColumns(
        {"run_no": F.lit(settings.run_no).cast("int"), "_place": line_position}
    ).drop("place")
    parsed_lines = events.parse_and_validate_lines(lines, settings.rules, index.schema)
    # The raw text makes up most of each row, so keep it only for lines that will be quarantined.
    quarantine_text = F.when(
        (F.col("reason") != events.LATE) & F.lit(settings.quarantine_path is not None),
        F.col("line"),
    )

    with cached(
        events.apply_high_water_marks(
            parsed_lines.withColumn("line", quarantine_text), watermarks
        )
    ) as classified_lines:
        counters, report, new_event_range = _compute_ingest_stats(classified_lines)
        if new_event_range is not None:
            rows = events.flatten_events(
                classified_lines.filter(F.col("reason").isNull()),
                index.schema,
                settings.actions,
            )
            index.append(_exclude_stored_rows(rows, index, watermarks, new_event_range))
        if settings.quarantine_path is not None:
            _quarantine_rejected_lines(
                classified_lines,
                get_quarantine_table(index.spark, settings.quarantine_path),
            )
    get_watermark_table(index).replace(
        events.advance_high_water_marks(watermarks.entries, counters)
    )
    return report


def _quarantine_rejected_lines(classified_lines: DataFrame, table: Ledger) -> None:
    """Append rejected lines that are not yet quarantined, scanning only their date range and the null-date partition.

    A line without a line number is identified by its occurrence number among identical lines in its file, and a file
    by the hash of its first line. Both are stable when the file grows or is renamed.
    """
    rejected = events.rejected_lines(classified_lines).withColumn(
        "event_day", utc_date("event_time")
    )
    is_raw = F.isnull("line_no")
    file_fingerprints = classified_lines.groupBy("sensor", "log_file").agg(
        F.min("_place")["line_hash"].alias("opening")
    )
    line_counts = Lookup(file_fingerprints, ["sensor", "log_file"]).attach(
        rejected.groupBy(*rejected.columns).count()
    )
    occurrences = line_counts.withColumn(
        "copy",
        F.explode(F.sequence(F.lit(1), F.when(is_raw, F.col("count")).otherwise(1))),
    )
    origin = F.when(is_raw, F.struct("opening", "copy")).alias("origin")
    keyed_lines = occurrences.withColumn(
        "line_key",
        F.sha2(F.to_json(F.struct("sensor", "line_no", "line", origin)), 256),
    )
    day = F.col("event_day")
    min_day, max_day = rejected.agg(
        F.unix_date(F.min(day)), F.unix_date(F.max(day))
    ).first()
    table.append_missing(
        keyed_lines.dropDuplicates(["line_key"]),
        day.isNull() | F.unix_date(day).between(min_day, max_day),
    )


def _compute_ingest_stats(
    classified_lines: DataFrame,
) -> tuple[DataFrame, IngestReport, TimeRange | None]:
    """Return the per-sensor counters, their totals, and the time range of new events (``None`` if there are none)."""
    counter_names = ("processed", "skipped", "invalid", "late")
    has_new_events = F.col("processed") > 0
    counters, observation = observe_metrics(
        events.ingest_counters(classified_lines, ["sensor", "mark"]),
        **{name: fill_null(F.sum(name), 0) for name in counter_names},
        first_ms=F.min(F.when(has_new_events, fill_null(F.unix_millis("mark"), 0))),
        last_ms=F.max(F.when(has_new_events, F.unix_millis("newest"))),
    )
    counters = checkpoint(counters)
    metrics = observation.get
    time_range = (
        TimeRange.covering_ms(metrics["first_ms"], metrics["last_ms"])
        if metrics["processed"]
        else None
    )
    return (
        counters,
        IngestReport(*(metrics[name] for name in counter_names)),
        time_range,
    )


def _exclude_stored_rows(
    rows: DataFrame, index: Index, watermarks: Lookup, time_range: TimeRange
) -> DataFrame:
    """Exclude rows already written by an interrupted run, i.e. stored rows newer than their sensor's watermark."""
    if "sensor" not in index.schema.names or index.is_empty():
        return rows
    stored_rows = watermarks.attach(index.read(time_range))
    rows_after_watermark = stored_rows.filter(
        F.col("mark").isNull() | (index.time > F.col("mark"))
    ).drop("mark")
    return (
        rows
        if rows_after_watermark.isEmpty()
        else index.conform(rows).exceptAll(rows_after_watermark)
    )
