"""Parse rows encoded as positional JSON arrays and cast them to a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from netlens.functions.json_values import (
    UNLIMITED_STRING_OPTIONS,
    STRICT_JSON_OPTIONS,
    STRING_ARRAY,
    parse_json_integer,
    is_single_json_value,
    mark_strings,
    unless_string,
)
from netlens.operators.parsing import add_columns_with_pushdown_barrier, parse_objects
from netlens.schemas import LONG, TEXT, make_struct

BROKEN_FILE = "broken_file"
REJECTED_ROW = "rejected_row"

_BUNDLE_SCHEMA = make_struct(payload_id=LONG, body=TEXT)
_BATCH_SCHEMA = make_struct(columns=STRING_ARRAY, rows=STRING_ARRAY)


def read_row_files(
    spark: SparkSession, folder: str, bundled: bool = False
) -> DataFrame:
    """Read the files in ``folder`` as rows of ``(payload_id, file, body)``.

    A plain file holds one body, identified by a hash of the file name. A bundle combines many small bodies in one
    file, as JSON records of ``payload_id`` and ``body``.
    """
    file_name = F.col("_metadata.file_name")
    if bundled:
        bundles_df = (
            spark.read.schema(_BUNDLE_SCHEMA)
            .options(**UNLIMITED_STRING_OPTIONS)
            .json(folder)
        )
        return bundles_df.select("payload_id", file_name.alias("file"), "body")
    files_df = spark.read.text(folder, wholetext=True)
    return files_df.select(
        F.xxhash64(file_name).alias("payload_id"),
        file_name.alias("file"),
        F.col("value").alias("body"),
    )


def write_row_bundles(payloads_df: DataFrame, folder: str) -> None:
    """Write payload bodies to a new directory as bundles for ``read_row_files``."""
    payloads_df.select(*_BUNDLE_SCHEMA.names).write.json(folder)


def read_positional_rows(payloads_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse bodies that are JSON arrays of rows, mapping each row's values to ``schema`` fields by position.

    ``problem`` is null for a valid row: one with the expected length and a first value of the expected type.
    Invalid rows and non-array bodies are flagged in ``problem`` and keep their raw JSON in ``text``.
    """
    passthrough_cols = [name for name in payloads_df.columns if name != "body"]
    raw_rows = F.zip_with(
        F.from_json("body", STRING_ARRAY, STRICT_JSON_OPTIONS),
        mark_strings("body", STRING_ARRAY),
        unless_string,
    )
    parsed_df = add_columns_with_pushdown_barrier(
        payloads_df, rows=F.when(is_single_json_value("body"), raw_rows)
    )
    parsed_df = parsed_df.filter(F.col("rows").isNull() | (F.size("rows") > 0))
    malformed_body = F.when(F.col("rows").isNull(), F.coalesce("body", F.lit("")))
    exploded_df = parsed_df.select(
        *passthrough_cols, "rows", malformed_body.alias("unreadable")
    ).select(
        *passthrough_cols,
        "unreadable",
        F.posexplode_outer("rows").alias("row_pos", "row"),
    )
    typed_df = _cast_to_schema(
        _with_cells(exploded_df),
        schema,
        {name: F.lit(pos) for pos, name in enumerate(schema.names)},
    )
    is_valid = (F.size("cells") == len(schema)) & F.col(schema.names[0]).isNotNull()
    error_code = (
        F.when(F.col("unreadable").isNotNull(), BROKEN_FILE)
        .when(is_valid, None)
        .otherwise(REJECTED_ROW)
    )
    raw_text = F.when(error_code.isNotNull(), F.coalesce("unreadable", "row"))
    return typed_df.select(
        *passthrough_cols,
        "row_pos",
        *schema.names,
        error_code.alias("problem"),
        raw_text.alias("text"),
    )


def read_named_batches(payloads_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``{columns, rows}`` documents, resolving ``schema`` fields by name against each document's column list.

    Fields missing from a document are null. Rows without a valid value for the first field are dropped.
    """
    passthrough_cols = [name for name in payloads_df.columns if name != "body"]
    position_cols = (
        (F.array_position("parsed.columns", name) - 1).cast("int").alias(name)
        for name in schema.names
    )
    positions = F.struct(*position_cols)
    raw_rows = F.zip_with(
        "parsed.rows",
        mark_strings("body", make_struct(rows=STRING_ARRAY))["rows"],
        unless_string,
    )
    exploded_df = (
        add_columns_with_pushdown_barrier(
            parse_objects(payloads_df, "body", _BATCH_SCHEMA), rows=raw_rows
        )
        .select(*passthrough_cols, "rows", positions.alias("places"))
        .select(
            *passthrough_cols, "places", F.posexplode("rows").alias("row_pos", "row")
        )
    )
    typed_df = _cast_to_schema(
        _with_cells(exploded_df),
        schema,
        {name: F.col("places")[name] for name in schema.names},
    )
    return typed_df.filter(F.col(schema.names[0]).isNotNull()).select(
        *passthrough_cols, "row_pos", *schema.names
    )


def _with_cells(df: DataFrame) -> DataFrame:
    return add_columns_with_pushdown_barrier(
        df,
        cells=F.from_json("row", STRING_ARRAY, STRICT_JSON_OPTIONS),
        marks=mark_strings("row", STRING_ARRAY),
    )


def _cast_to_schema(
    df: DataFrame, schema: StructType, positions: Mapping[str, Column]
) -> DataFrame:
    def cast_field(field: StructField) -> Column:
        cell = F.get("cells", positions[field.name])
        if isinstance(field.dataType, NumericType):
            cell = unless_string(cell, F.get("marks", positions[field.name]))
        if isinstance(field.dataType, IntegralType):
            cell = parse_json_integer(cell)
        return cell.try_cast(field.dataType)

    return add_columns_with_pushdown_barrier(
        df, **{field.name: cast_field(field) for field in schema}
    )
