"""Import and export lookup tables as CSV files or JSON lookup documents.

Row order matters in a lookup, because later rows override earlier ones. A large lookup is split into part files of
bounded size whose paths sort in row order, so they can be written and read in parallel without a position column.
All values are strings, and neither format distinguishes null from ``''``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from netlens.functions.columns import fill_null
from netlens.functions.json_values import UNLIMITED_STRING_OPTIONS, RawJson, render_json
from netlens.operators.parsing import add_columns_with_pushdown_barrier
from netlens.operators.ranking import number_chunks, paginate
from netlens.schemas import LONG, TEXT, make_struct, string_fields
from netlens.sources import files
from netlens.sources.snapshots import empty_table

CSV, DOCUMENT = "csv", "document"
FORMATS = (CSV, DOCUMENT)

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_DOCUMENT_SCHEMA = make_struct(
    file=make_struct(columns=ArrayType(TEXT), rows=ArrayType(ArrayType(TEXT)))
)


class LookupExport:
    """A lookup table, sorted and split into parts for export in either format."""

    def __init__(
        self,
        rows: DataFrame,
        name: str,
        columns: Sequence[str],
        order: str = "row_no",
        rows_per_part: int = 20_000,
    ) -> None:
        self.name, self.columns = name, list(columns)
        self._parts = paginate(
            rows.select(order, *columns), [order], rows_per_part
        ).select(
            F.format_string("%09d", "page_no").alias("part"),
            "page_pos",
            *(
                fill_null(F.col(column).cast("string"), "").alias(column)
                for column in columns
            ),
        )

    def write(self, path: str, file_format: str) -> None:
        """Write one file per part under ``path``, which must not exist yet."""
        if _validate_format(file_format) == CSV:
            sorted_rows = (
                self._parts.repartition("part")
                .sortWithinPartitions("part", "page_pos")
                .drop("page_pos")
            )
            sorted_rows.write.partitionBy("part").options(**_CSV_OPTIONS).csv(
                path, quoteAll=True, lineSep="\n"
            )
            return
        sorted_rows = F.sort_array(
            F.collect_list(F.struct("page_pos", F.array(*self.columns).alias("cells")))
        )
        document = {
            "config": {
                "name": self.name,
                "delimiter": ",",
                "types": ["string"] * len(self.columns),
            },
            "file": {
                "columns": self.columns,
                "rows": RawJson(F.to_json(sorted_rows["cells"])),
            },
        }
        self._parts.groupBy("part").agg(
            render_json(document).alias("body")
        ).write.partitionBy("part").text(path)


def read_lookup(
    spark: SparkSession,
    path: str,
    file_format: str,
    columns: Sequence[str],
    line_end: str = "\n",
) -> DataFrame:
    """Read ``row_pos`` and ``columns`` from a file or a directory of part files. A missing path yields no rows.

    A malformed file fails the read, since a lookup with missing rows would silently produce wrong results.
    ``line_end`` is the CSV record separator; auto-detecting it would also rewrite line breaks inside values.
    """
    schema = make_struct(**string_fields(*columns))
    _validate_format(file_format)
    if not files.exists(spark, path):
        return empty_table(spark, make_struct(row_pos=LONG, **string_fields(*columns)))
    reader = spark.read.option("recursiveFileLookup", "true")
    source_file = F.col("_metadata.file_path").alias("_file")
    if file_format == CSV:
        strict_options = {
            "mode": "FAILFAST",
            "enforceSchema": "false",
            "multiLine": "true",
            "lineSep": line_end,
        }
        lookup_df = (
            reader.schema(schema)
            .options(**_CSV_OPTIONS, **strict_options)
            .csv(path)
            .select(source_file, *columns)
        )
    else:
        documents_df = reader.text(path, wholetext=True).select(source_file, "value")
        document = F.from_json(
            "value", _DOCUMENT_SCHEMA, {"mode": "FAILFAST", **UNLIMITED_STRING_OPTIONS}
        )
        parsed_df = add_columns_with_pushdown_barrier(documents_df, document=document)
        exploded_df = parsed_df.select(
            "_file",
            "document.file.columns",
            F.explode("document.file.rows").alias("cells"),
        )
        cells = (
            F.get("cells", (F.array_position("columns", name) - 1).cast("int")).alias(
                name
            )
            for name in columns
        )
        lookup_df = exploded_df.select("_file", *cells)
    return number_chunks(lookup_df, F.col("_file")).select(
        "row_pos", *(fill_null(name, "").alias(name) for name in columns)
    )


def _validate_format(file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(f"the form must be one of {FORMATS}, not {file_format!r}")
    return file_format
