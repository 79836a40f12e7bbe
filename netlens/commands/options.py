"""Command registration helpers and shared CLI options."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from netlens.sources.tables import read_table
from netlens.streaming.running import StreamSettings

Option = tuple[str, dict]
Handler = Callable[[SparkSession, Namespace], StreamingQuery | None]
COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}


def command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    """Register a function as a command. Its docstring is the help text; any streaming query it returns is awaited."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, options
        return handler

    return register


def option(flag: str, text: str, **details: object) -> Option:
    return flag, {"help": text, **details}


def required_option(flag: str, text: str, **details: object) -> Option:
    return option(flag, text, required=True, **details)


def flag_option(flag: str, text: str) -> Option:
    return option(flag, text, action="store_true")


def multi_value_option(
    flag: str, text: str, default: Sequence | None = (), **details: object
) -> Option:
    """Define an option that takes one or more values."""
    return option(flag, text, nargs="+", default=default, **details)


def moment(text: str) -> datetime:
    """Parse an ISO timestamp or the literal ``now``. Timestamps without an offset are treated as UTC."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


DATA_OPTION = required_option("--data", "folder of telemetry tables")
INDEX_OPTION = required_option("--index", "path of the index")
OUT_OPTION = required_option("--out", "path of the table to write")
RESULT_OPTION = option(
    "--out",
    "write the result to this new Parquet table instead of showing its first rows",
)
NOW_OPTION = option(
    "--now",
    "ISO time of the run, UTC unless it has an offset",
    type=moment,
    default="now",
)
IPS_OPTION = multi_value_option(
    "--ips", "addresses to use instead of discovering the monitored ones", default=None
)
ARRIVALS_OPTION = required_option(
    "--arrivals", "folder in which new Parquet files appear"
)
STREAM_OPTIONS = (
    required_option("--checkpoint", "folder in which the stream records its progress"),
    flag_option("--until-done", "stop once the files at hand are used up"),
    option(
        "--every", "minutes between batches", type=minutes, default=StreamSettings.every
    ),
)
LATENESS_OPTION = option(
    "--lateness", "minutes after which a window is closed and forgotten", type=minutes
)
MAX_LEAD_OPTION = option(
    "--max-lead",
    "minutes by which a row may be ahead of the present",
    type=minutes,
    default="1",
)
FILES_PER_BATCH_OPTION = option(
    "--files-per-batch", "the most files that one batch takes", type=int, default=1000
)


def build_stream_settings(args: Namespace) -> StreamSettings:
    limits = {name: getattr(args, name, None) for name in ("lateness", "max_lead")}
    return StreamSettings(args.checkpoint, args.until_done, args.every, **limits)


def read_tables(spark: SparkSession, args: Namespace, *names: str) -> list[DataFrame]:
    return [read_table(spark, args.data, name) for name in names]


def write_or_show_result(result: DataFrame, args: Namespace) -> None:
    """Write the result as Parquet if ``--out`` (``RESULT_OPTION``) is set; otherwise show its first rows."""
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=60)
