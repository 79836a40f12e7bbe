"""Join operator results back to their source documents.

Most operators return a *report*: a narrow table with one row per input row and none of the input's non-key columns, so
that texts are shuffled only when the report is applied. The join key is ``doc_id`` and ``row_hash``. The hash
distinguishes rows with a shared or null id; rows that match on both columns are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName

KEY_COLUMNS = ("doc_id", "row_hash")
KEY_SCHEMA = "doc_id long, row_hash long"
CONTENT_COLUMNS = ("text", "lang", "source", "n_chars")


def _build_key_columns(docs: DataFrame) -> list[Column]:
    # xxhash64 skips nulls, so hash a null indicator along with each value.
    hash_inputs = [
        expr
        for name in CONTENT_COLUMNS
        if name in docs.columns
        for expr in (F.isnull(name), F.col(name))
    ]
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(*hash_inputs).alias("row_hash"),
    ]


def select_with_key(docs: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the key columns and ``columns``, dropping all others to avoid name collisions."""
    return docs.select(*_build_key_columns(docs), *columns)


def attach(
    docs: DataFrame, report: DataFrame, how: str = "left", distinct: bool = False
) -> DataFrame:
    """Join ``report`` to ``docs`` by key. The report's non-key columns replace any columns of the same name.

    With ``distinct``, ``docs`` is deduplicated first. Uses a shuffle hash join to avoid sorting the texts.
    """
    report_columns = [name for name in report.columns if name not in KEY_COLUMNS]
    used_names = {name.lower() for name in (*docs.columns, *report_columns)}
    key = "_key"
    while key in used_names:
        key += "_"
    df = docs.withColumn(key, F.struct(*_build_key_columns(docs))).drop(*report_columns)
    if distinct:
        df = df.dropDuplicates([key])
    return df.join(
        report.select(F.struct(*KEY_COLUMNS).alias(key), *report_columns).hint(
            "shuffle_hash"
        ),
        key,
        how,
    ).drop(key)


def filter_by_report(
    docs: DataFrame, report: DataFrame, distinct: bool = False
) -> DataFrame:
    """Return the full rows of ``docs`` that ``report`` marks as ``kept``, deduplicated if ``distinct`` is set."""
    return attach(
        docs,
        report.filter("kept").select(*KEY_COLUMNS).distinct(),
        "left_semi",
        distinct,
    )
