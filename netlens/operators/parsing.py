"""Parsing a column of JSON strings against a declared schema, without failing on malformed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from netlens.functions.json_values import STRICT_JSON_OPTIONS, is_single_json_value
from netlens.functions.text import concat_parts

MALFORMED = "malformed"
NOT_OBJECT = "not_object"


def add_columns_with_pushdown_barrier(
    rows: DataFrame, /, **columns: Column
) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier so that downstream filters reuse the results.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would parse a line once
    per field that the filter references. It skips nondeterministic projections, hence the always-true check on the
    partition ID. No filter is pushed past this point, so apply filters meant for the scan first.
    """
    always_true = F.spark_partition_id() >= 0
    return rows.withColumns(
        {name: F.when(always_true, value) for name, value in columns.items()}
    )


def parse_objects(rows: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse ``json_col`` as a single JSON object, adding three columns.

    * ``parsed``: the declared fields, each null if missing or mistyped; the struct is null if ``defect`` is set.
    * ``defect``: ``malformed`` if the input is not exactly one JSON value, ``not_object``, or null.
    * ``well_typed``: true if the input is an object whose declared fields all have their declared types.

    Valid input takes one ``from_json`` pass. That function ignores anything after the first value, so the input is
    wrapped in two sentinels holding its hash, which keep their positions only if they enclose exactly one value.
    The few records that fail validation are parsed again to classify the error.
    """
    sentinel_hash = F.xxhash64(json_col)
    sentinel = concat_parts('{"_seal":', sentinel_hash, "}")
    item_schema = StructType([*schema.fields, StructField("_seal", LongType())])
    envelope_schema = StructType(
        [
            StructField("values", ArrayType(item_schema)),
            StructField("misfit", StringType()),
        ]
    )
    wrapped_json = concat_parts(
        '{"values":[', sentinel, ",", F.col(json_col), ",", sentinel, "]}"
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    decoded = add_columns_with_pushdown_barrier(
        rows, _envelope=F.from_json(wrapped_json, envelope_schema, options)
    )

    values = F.col("_envelope.values")
    header, payload, trailer = (F.get(values, i) for i in range(3))
    sentinels_match = (
        (F.size(values) == 3)
        & (header["_seal"] == sentinel_hash)
        & (trailer["_seal"] == header["_seal"])
    )
    well_typed = (
        sentinels_match & payload.isNotNull() & F.col("_envelope.misfit").isNull()
    ).eqNullSafe(True)
    defect = (
        F.when(well_typed, None)
        .when(~is_single_json_value(json_col), MALFORMED)
        .when(~F.col(json_col).rlike(r"\A\s*\{"), NOT_OBJECT)
    )
    validated = add_columns_with_pushdown_barrier(
        decoded, defect=defect, well_typed=well_typed
    )
    parsed = F.when(F.col("defect").isNull(), payload)
    return validated.select(
        *rows.columns, parsed.alias("parsed"), "defect", "well_typed"
    )
