"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from netlens.plans import AS_OF
from netlens.plans.equivalents import build_equivalent_sql
from netlens.sources.tables import TABLES


def ago(**duration: float) -> datetime:
    return AS_OF - timedelta(**duration)


@contextmanager
def configured(
    spark: SparkSession, overrides: Mapping[str, str | None]
) -> Iterator[None]:
    """Temporarily override Spark settings. A value of None resets a setting to its default."""

    def apply_settings(settings: Mapping[str, str | None]) -> None:
        for name, value in settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    original_settings = {name: spark.conf.get(name, None) for name in overrides}
    apply_settings(overrides)
    try:
        yield
    finally:
        apply_settings(original_settings)


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan, which is the final adaptive plan once the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written, checkpointed or collected within the block."""
    plans, df_class = [], type(spark.range(0))

    def wrap_action(action):
        def wrapper(df, *args, **kwargs):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "write", property(wrap_action(df_class.write.fget)))
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(df_class, name, wrap_action(getattr(df_class, name)))
        yield plans


def table(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all telemetry tables to a directory as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def to_dicts(data: DataFrame | pa.Table) -> list[dict]:
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_mapping(df: DataFrame, key: str, value: str) -> dict:
    """Collect a key column and a value column into a dict, asserting that the keys are unique."""
    rows = to_dicts(df)
    result = {row[key]: row[value] for row in rows}
    assert len(result) == len(rows), f"{key} repeats"
    return result


def _to_hashable(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(_to_hashable, to_dicts(data)))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(statement))


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return run_sql(build_equivalent_sql(name), data_dir)


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared exactly."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    schemas = [
        [(field.name, _type_name(field.type)) for field in data.schema]
        for data in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).items())[:3]
    missing = list((expected_rows - actual_rows).items())[:3]
    assert not extra and not missing, f"surplus: {extra}\nlacking: {missing}"


def list_data_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))
