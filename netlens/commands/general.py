"""Commands for indexes and predefined queries."""

from __future__ import annotations

import inspect
from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from netlens.commands.options import (
    DATA_OPTION,
    INDEX_OPTION,
    NOW_OPTION,
    RESULT_OPTION,
    command,
    moment,
    option,
    write_or_show_result,
    required_option,
)
from netlens.jobs.index_maintenance import ROWS_PER_FILE, maintain_index
from netlens.jobs.log_follow import FOLLOWED_EVENT_SCHEMA
from netlens.operators.events import EVENT_INDEX_SCHEMA
from netlens.operators.metrics import METRIC_INDEX_SCHEMA
from netlens.operators.ranking import PAGE_SIZE, OrderedResult
from netlens.plans.catalog import QUERIES
from netlens.schemas import ALERTS, FLOWS, parse_fields
from netlens.sources.cursors import Cursor, IndexPager
from netlens.sources.index import ROTATIONS, Index

_INDEX_SCHEMAS = {
    "events": EVENT_INDEX_SCHEMA,
    "followed-events": FOLLOWED_EVENT_SCHEMA,
    "metrics": METRIC_INDEX_SCHEMA,
    "flows": FLOWS,
    "alerts": ALERTS,
}
_PAGINATION_OPTIONS = (
    INDEX_OPTION,
    RESULT_OPTION,
    option(
        "--id-field", "the number that orders rows of equal time", default="flow_id"
    ),
    option("--limit", "rows per page", type=int, default=PAGE_SIZE),
)


@command(
    "query",
    option("name", "one of: %(choices)s", choices=QUERIES, metavar="NAME"),
    DATA_OPTION,
    option(
        "--now", "ISO time, or 'now', for a query that describes a moment", type=moment
    ),
    RESULT_OPTION,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    query = QUERIES[args.name]
    query_kwargs = (
        {"now": args.now}
        if args.now and "now" in inspect.signature(query).parameters
        else {}
    )
    write_or_show_result(query(spark, args.data, **query_kwargs), args)


@command(
    "create-index",
    INDEX_OPTION,
    required_option(
        "--fields",
        f"one of {', '.join(_INDEX_SCHEMAS)}, or a field list such as 'ts timestamp, peer ip4'",
    ),
    option(
        "--time-field", "the field to rotate by, if it is neither ts nor timestamp_ms"
    ),
    option(
        "--rotation",
        "how much time each folder holds",
        choices=ROTATIONS,
        default="daily",
    ),
)
def _create_index(spark: SparkSession, args: Namespace) -> None:
    """Create an index that jobs can append to."""
    schema = _INDEX_SCHEMAS.get(args.fields) or parse_fields(args.fields)
    time_field = args.time_field or ("ts" if "ts" in schema.names else "timestamp_ms")
    Index.create(spark, args.index, schema, time_field, args.rotation)


@command(
    "append-index", INDEX_OPTION, required_option("--rows", "Parquet table to add")
)
def _append_index(spark: SparkSession, args: Namespace) -> None:
    """Conform a table to an index's schema and append it."""
    Index.open(spark, args.index).append(spark.read.parquet(args.rows))


@command(
    "maintain-index",
    INDEX_OPTION,
    NOW_OPTION,
    option("--retention-days", "expire the periods that ended this long ago", type=int),
    option(
        "--rows-per-file",
        "the most rows in a compacted file",
        type=int,
        default=ROWS_PER_FILE,
    ),
)
def _maintain_index(spark: SparkSession, args: Namespace) -> None:
    """Expire old partitions, compact completed ones, and print all directories that the index no longer needs."""
    retention = (
        None if args.retention_days is None else timedelta(days=args.retention_days)
    )
    index = Index.open(spark, args.index)
    maintain_index(index, args.now, retention, args.rows_per_file)
    for folder in index.dispensable_folders():
        print(f"{args.index}/{folder}")


@command(
    "fetch-page",
    *_PAGINATION_OPTIONS,
    option("--cursor", "what the fetch before printed", type=Cursor.parse),
)
def _fetch_page(spark: SparkSession, args: Namespace) -> None:
    """Fetch the first or next page of the current index, newest first, and print the next-page cursor."""
    page = IndexPager(Index.open(spark, args.index), args.id_field).page(
        args.limit, args.cursor
    )
    write_or_show_result(page.rows.orderBy("page_pos"), args)
    print(page.cursor or "")


@command(
    "fetch-offset",
    *_PAGINATION_OPTIONS,
    option("--offset", "rows to skip", type=int, default=0),
    option(
        "--result",
        "folder in which the first fetch stores the result for all later ones",
    ),
)
def _fetch_offset(spark: SparkSession, args: Namespace) -> None:
    """Fetch any page of an index by its offset, newest first, and print the total number of rows."""
    index = Index.open(spark, args.index)
    result = OrderedResult(
        index.read(),
        [F.desc(index.time_field), args.id_field],
        args.result,
        distinct=True,
    )
    write_or_show_result(result.page(args.limit, args.offset), args)
    print(result.total())
