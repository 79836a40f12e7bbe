"""Run the network telemetry jobs, streams and queries."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from netlens.commands import COMMANDS
from netlens.session import get_or_create_session


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = argparse.ArgumentParser(
        prog="netlens", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    query = args.handler(
        SparkSession.getActiveSession()
        or get_or_create_session(f"netlens {args.command}"),
        args,
    )
    if query is not None:
        query.awaitTermination()
