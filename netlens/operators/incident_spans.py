"""Derive the intervals when each incident was open from the tracker's change records instead of its full table.

A *change* holds an incident's fields and ``is_open`` flag, effective from ``changed_at``. A *span* is that state
with its validity interval, from ``since`` to ``until`` (null while active). This lets an incident close and reopen,
be renamed, or move to another project. A closure is stored as a zero-length span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.operators.incidents import DONE, TO_DO
from netlens.schemas import BOOLEAN, LONG, TEXT, TIME, make_struct, string_fields

_FIELDS = ("issue_key", "summary", "client_ip", "server_ip")

CHANGE_SCHEMA = make_struct(
    **string_fields(*_FIELDS), project=TEXT, changed_at=TIME, is_open=BOOLEAN
)
SPAN_SCHEMA = make_struct(
    **string_fields(*_FIELDS), opened_by=LONG, is_open=BOOLEAN, since=TIME, until=TIME
)


def extract_status_changes(incidents: DataFrame) -> DataFrame:
    """Convert a tracker export to ``CHANGE_SCHEMA`` rows: one for creation and, if done, one for closure.

    A done incident without a closing time after its creation was never open and produces no rows.
    """
    is_done = F.col("status_category") == DONE
    open_change = F.struct(
        F.col("created").alias("changed_at"), F.lit(True).alias("is_open")
    )
    close_change = F.when(
        is_done,
        F.struct(F.col("closed_at").alias("changed_at"), F.lit(False).alias("is_open")),
    )
    ever_open = incidents.filter(~is_done | (F.col("closed_at") > F.col("created")))
    return ever_open.select(
        *_FIELDS,
        "project",
        F.inline(F.array_compact(F.array(open_change, close_change))),
    )


def apply_changes(
    active_spans: DataFrame, ended_spans: DataFrame, changes: DataFrame, project: str
) -> DataFrame:
    """Return ``active_spans`` plus the spans started by ``changes``, each ending at its incident's next change, if any.

    A change no later than its incident's latest known state is ignored as a duplicate. To detect these,
    ``ended_spans`` must include all spans that ended at or after the earliest change. On equal timestamps, an
    opening sorts before a closure.
    """
    is_open = fill_null(F.col("is_open") & (F.col("project") == project), False)
    valid_changes = changes.dropna(subset=["issue_key", "changed_at"])
    candidate_spans = valid_changes.select(
        *_FIELDS, is_open.alias("is_open"), F.col("changed_at").alias("since")
    ).distinct()
    sort_key = F.struct("since", (~F.col("is_open")).alias("closes"))
    latest_per_issue = (
        active_spans.unionByName(ended_spans)
        .groupBy("issue_key")
        .agg(F.max(sort_key).alias("latest"))
    )
    new_spans = (
        candidate_spans.join(latest_per_issue, "issue_key", "left")
        .filter(fill_null(sort_key > F.col("latest"), True))
        .drop("latest")
    )

    next_change_time = F.lead("since").over(
        Window.partitionBy("issue_key").orderBy(sort_key, *_FIELDS)
    )
    until = F.when(F.col("is_open"), next_change_time).otherwise(F.col("since"))
    return active_spans.unionByName(new_spans, allowMissingColumns=True).withColumn(
        "until", until
    )


def opened_spans(new_incidents: DataFrame) -> DataFrame:
    """Build spans for incidents opened by alerts. They have no start time, as they apply to all later alert ids."""
    null_timestamp = F.lit(None).cast("timestamp")
    return new_incidents.withColumns(
        {"is_open": F.lit(True), "since": null_timestamp, "until": null_timestamp}
    ).select(*SPAN_SCHEMA.names)


def spans_to_incidents(spans: DataFrame, project: str) -> DataFrame:
    """Convert open spans to the incident columns that ``IncidentMatcher`` uses for point-in-time matching."""
    return spans.filter("is_open").select(
        *_FIELDS,
        "opened_by",
        F.lit(project).alias("project"),
        F.when(F.isnull("until"), TO_DO).otherwise(DONE).alias("status_category"),
        F.col("since").alias("created"),
        F.col("until").alias("closed_at"),
    )
