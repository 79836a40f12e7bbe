"""Run a predefined corpus query and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from netlens.llm import queries
from netlens.session import get_or_create_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m netlens.llm", description=__doc__)
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--out", required=True, help="path of the new table")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_or_create_session(
        f"netlens {args.name}"
    )
    QUERIES[args.name](spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
