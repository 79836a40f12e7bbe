"""Export a table as JSON batches with rows encoded as arrays, each batch small enough for one request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from netlens.functions.columns import fill_null
from netlens.functions.json_values import UNLIMITED_STRING_OPTIONS, RawJson, render_json
from netlens.functions.text import concat_parts
from netlens.operators.ranking import paginate
from netlens.workspace import checkpoint


def to_inject_batches(
    df: DataFrame,
    index_name: str,
    columns: Sequence[str],
    partition_by: Sequence[str] = (),
    tiebreakers: Sequence[str] = (),
    batch_size: int = 500,
) -> DataFrame:
    """Batch rows into JSON documents in ``timestamp_ms`` order, separately for each ``partition_by`` group.

    Return one row per batch with the ``partition_by`` columns, ``batch_no``, ``row_count``, ``first_ms``, ``last_ms``
    and a JSON ``body`` containing ``columns``, ``indexName``, ``sortTimestamp`` and ``rows``.
    """
    order_by = ["timestamp_ms", *tiebreakers]
    row_json = render_json([_encode_cell(df.schema[name]) for name in columns])
    serialized_df = checkpoint(
        df.select(*partition_by, *order_by, row_json.alias("cells"))
    )
    batches_df = (
        paginate(serialized_df, [*order_by, "cells"], batch_size, partition_by)
        .groupBy(*partition_by, F.col("page_no").alias("batch_no"))
        .agg(
            F.count("*").cast("int").alias("row_count"),
            F.min("timestamp_ms").alias("first_ms"),
            F.max("timestamp_ms").alias("last_ms"),
            F.sort_array(F.collect_list(F.struct("page_pos", "cells"))).alias(
                "ordered"
            ),
        )
    )
    body = {
        "columns": list(columns),
        "indexName": index_name,
        "sortTimestamp": True,
        "rows": RawJson(concat_parts("[", F.array_join("ordered.cells", ","), "]")),
    }
    return batches_df.withColumn("body", render_json(body)).drop("ordered")


def _encode_cell(field: StructField) -> Column | RawJson:
    """Prepare a column for JSON output. Integers need no quoting, and a cast is far cheaper than the JSON writer."""
    value = F.col(field.name)
    return (
        RawJson(fill_null(value.cast("string"), "null"))
        if isinstance(field.dataType, IntegralType)
        else value
    )


def to_event_batches(df: DataFrame) -> DataFrame:
    """Build JSON batches for the event index. Sensor and line number group and order the rows but are not sent."""
    return to_inject_batches(
        df, "ids_events", df.drop("sensor", "line_no").columns, ["sensor"], ["line_no"]
    )


def export_batches(batches_df: DataFrame, path: str) -> DataFrame:
    """Write one JSON record per batch to a new export directory and read the result back."""
    batches_df.write.json(path)
    return (
        batches_df.sparkSession.read.schema(batches_df.schema)
        .options(**UNLIMITED_STRING_OPTIONS)
        .json(path)
    )
