"""Load metrics from an external collector, stored as positional row files or as batches with named columns."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.operators.events import validate_ipv4
from netlens.operators.metrics import METRIC_NAMES, shift_timestamps
from netlens.schemas import DOUBLE, LONG, TEXT, make_struct
from netlens.sources import positional
from netlens.sources.index import Index
from netlens.sources.snapshots import SnapshotTable
from netlens.workspace import checkpoint, observe_metrics

log = logging.getLogger(__name__)

# The external collector's schema. Field order must match its positional rows.
COLLECTOR_SCHEMA = make_struct(
    timestamp=LONG, ip=TEXT, hostname=TEXT, **dict.fromkeys(METRIC_NAMES, DOUBLE)
)


@dataclass(frozen=True)
class LoadReport:
    """Counts of appended rows and of quarantined rows and files for one load."""

    loaded_rows: int
    rejected_rows: int
    broken_files: int


def _to_index_rows(collector_rows: DataFrame) -> DataFrame:
    return validate_ipv4(collector_rows, ["ip"]).withColumnRenamed(
        "timestamp", "timestamp_ms"
    )


def read_metric_batches(payloads: DataFrame) -> DataFrame:
    """Parse all saved metric batches into one typed DataFrame, regardless of which columns each batch contains."""
    bodies = payloads.filter(F.col("kind") == "metric_batch").select(
        "payload_id", "body"
    )
    return _to_index_rows(positional.read_named_batches(bodies, COLLECTOR_SCHEMA))


def get_quarantine_table(index: Index) -> SnapshotTable:
    """Return the table of malformed files and rejected rows from the latest load into this index."""
    return SnapshotTable(index.spark, f"{index.path}/_set_aside")


def load_metric_files(
    spark: SparkSession,
    folder: str,
    index_path: str,
    now: datetime | None = None,
    bundled: bool = False,
) -> LoadReport:
    """Append the rows of all files in ``folder`` to an existing index, quarantining malformed files and rows.

    If ``now`` is given, all timestamps are shifted so that the latest falls at ``now``, which makes historical data
    visible on live dashboards. Rows are not deduplicated: loading a folder twice stores its rows twice.
    """
    index = Index.open(spark, index_path)
    problem = F.col("problem")
    rows, error_metrics = observe_metrics(
        positional.read_positional_rows(
            positional.read_row_files(spark, folder, bundled), COLLECTOR_SCHEMA
        ),
        rejected_rows=F.count_if(problem == positional.REJECTED_ROW),
        broken_files=F.count_if(problem == positional.BROKEN_FILE),
    )
    rows = checkpoint(rows)
    get_quarantine_table(index).replace(
        rows.filter(problem.isNotNull()).drop(*COLLECTOR_SCHEMA.names)
    )
    valid_rows = _to_index_rows(rows.filter(problem.isNull()))
    report = LoadReport(
        index.append(valid_rows if now is None else shift_timestamps(valid_rows, now)),
        **error_metrics.get,
    )
    log.info("loaded %s into %s: %s", folder, index_path, report)
    return report
