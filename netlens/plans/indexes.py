"""Queries that load time-partitioned indexes and read them by time range or by page."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.times import TimeRange
from netlens.jobs.index_maintenance import maintain_index
from netlens.operators import ranking, traffic
from netlens.operators.sets import literal_table, union_relaxed
from netlens.plans import AS_OF
from netlens.schemas import ALERTS, DATE, FLOWS, LONG, TEXT, make_struct
from netlens.sources.cursors import IndexPager
from netlens.sources.index import PERIOD_COLUMN, Index
from netlens.sources.tables import TABLES, read_table
from netlens.workspace import new_folder

MONTH_START = datetime(2025, 3, 1, tzinfo=UTC)
INSPECTED_RANGE = TimeRange(
    datetime(2025, 3, 8, 10, 20, tzinfo=UTC), datetime(2025, 3, 9, 10, 20, tzinfo=UTC)
)
LOOKBACKS = {
    "last_15m": timedelta(minutes=15),
    "last_60m": timedelta(minutes=60),
    "last_7d": timedelta(days=7),
}

_MAINTENANCE_SCHEMA = make_struct(
    index_name=TEXT, index_day=DATE, state=TEXT, rows_before=LONG
)


def _newest_flows_first() -> list[Column]:
    return [F.desc("ts"), F.asc("flow_id")]


def alert_index_weekly(
    spark: SparkSession,
    data_dir: str,
    load_times: Sequence[datetime] = (MONTH_START, MONTH_START),
) -> DataFrame:
    """Load the alerts into a weekly index at each of ``load_times`` and once at the end; summarise each week.

    Loads are incremental, so a repeated timestamp produces an empty load.
    """
    alerts = read_table(spark, data_dir, "alerts")
    index = Index.create(
        spark, new_folder(spark, "alert-index"), ALERTS, "ts", rotation="weekly"
    )
    index.append(alerts.filter(F.col("ts") < load_times[0]))
    for start, end in pairwise(load_times):
        index.append(alerts.filter(TimeRange(start, end).contains("ts")))
    index.append(alerts.filter(F.col("ts") >= load_times[-1]))
    return (
        index.with_period(index.read())
        .groupBy(F.col(PERIOD_COLUMN).alias("week_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("alert_id").alias("alert_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def index_maintenance(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    retention: timedelta = timedelta(days=14),
    loads: int = 4,
) -> DataFrame:
    """Load daily alert and flow indexes in ``loads`` batches, run maintenance, and summarise retained rows per day."""

    def load_and_maintain(table_name: str, id_column: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        index = Index.create(
            spark, new_folder(spark, table_name), TABLES[table_name], "ts"
        )
        for batch_no in range(loads):
            index.append(df.filter(F.pmod(id_column, F.lit(loads)) == batch_no))
        maintenance_rows = [
            (table_name, day.start, day.state, day.rows_before)
            for day in maintain_index(index, now, retention)
        ]
        retained_stats = (
            index.with_period(index.read())
            .groupBy(F.col(PERIOD_COLUMN).alias("index_day"))
            .agg(
                F.count("*").alias("rows_after"),
                F.count_distinct(id_column).alias("distinct_ids"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )
        report = literal_table(spark, _MAINTENANCE_SCHEMA, maintenance_rows).join(
            retained_stats, "index_day", "left"
        )
        return report.select(
            *_MAINTENANCE_SCHEMA.names, *retained_stats.columns[1:]
        ).fillna(0)

    return load_and_maintain("alerts", "alert_id").union(
        load_and_maintain("flows", "flow_id")
    )


def flow_time_range_scan(
    spark: SparkSession,
    data_dir: str,
    now: datetime = AS_OF,
    inspected: TimeRange = INSPECTED_RANGE,
) -> DataFrame:
    """Store the flows in a daily index; count them over three lookbacks and one range rounded to whole hours."""
    index = Index.create(spark, new_folder(spark, "flow-index"), FLOWS, "ts")
    index.append(read_table(spark, data_dir, "flows"))
    ranges = {
        name: TimeRange.before(now, lookback) for name, lookback in LOOKBACKS.items()
    }
    ranges["rounded"] = inspected.widened(timedelta(hours=1))
    return union_relaxed(
        traffic.compute_flow_totals(index.read(time_range)).select(
            F.lit(name).alias("range_name"),
            F.lit(time_range.start).alias("range_start"),
            F.lit(time_range.end).alias("range_end"),
            "*",
        )
        for name, time_range in ranges.items()
    )


def flow_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flow a page and offset, sorted newest first with a page size of 50,000."""
    flows = read_table(spark, data_dir, "flows").select("flow_id", "ts").distinct()
    return ranking.paginate(flows, _newest_flows_first())


def flow_result_page(
    spark: SparkSession,
    data_dir: str,
    limit: int = ranking.PAGE_SIZE,
    offset: int = 0,
    result_path: str | None = None,
) -> DataFrame:
    """Fetch one page of flows with all columns, newest first, from live data or the snapshot at ``result_path``."""
    flows = read_table(spark, data_dir, "flows")
    return ranking.OrderedResult(
        flows, _newest_flows_first(), result_path, distinct=True
    ).page(limit, offset)


def flow_page_walk(
    spark: SparkSession, data_dir: str, pages: int = 5, pages_before_append: int = 2
) -> DataFrame:
    """Compare offset and cursor pagination over a growing flow index, by default with a fifth of all flows per page.

    Every fourth flow is appended after ``pages_before_append`` pages. The ``offset`` reader uses the snapshot from
    its first fetch; the ``cursor`` reader queries the live index, so it also gets new flows that sort after its cursor.
    """
    flows = read_table(spark, data_dir, "flows")
    is_appended = F.col("flow_id") % 4 == 0
    limit = max(math.ceil(flows.select("flow_id").distinct().count() / pages), 1)
    index = Index.create(spark, new_folder(spark, "flow-index"), FLOWS, "ts")
    index.append(flows.filter(~is_appended))

    snapshot = ranking.OrderedResult(
        index.read(), _newest_flows_first(), new_folder(spark, "result"), distinct=True
    )
    total = snapshot.total()
    pager = IndexPager(index, "flow_id")
    cursor = None
    cursor_pages = []
    for _ in range(pages_before_append):
        cursor_pages.append(page := pager.page(limit, cursor))
        cursor = page.cursor
    index.append(flows.filter(is_appended))
    cursor_pages += pager.pages(limit, cursor)

    def label_page(reader: str, page_no: int, page_df: DataFrame) -> DataFrame:
        labelled_df = page_df.withColumns(
            {"reader": F.lit(reader), "page_no": F.lit(page_no)}
        )
        return labelled_df.select(
            "reader", "flow_id", "page_no", "page_pos", *FLOWS.names[1:]
        )

    def fetch_offset_page(offset: int) -> DataFrame:
        page_df = snapshot.page(limit, offset, in_order=False).withColumn(
            "page_pos", F.col("row_pos") - offset
        )
        return label_page("offset", offset // limit, page_df)

    cursor_dfs = (
        label_page("cursor", page_no, page.rows)
        for page_no, page in enumerate(cursor_pages)
    )
    return union_relaxed([*map(fetch_offset_page, range(0, total, limit)), *cursor_dfs])
