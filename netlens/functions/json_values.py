"""Column functions for strict JSON parsing, typed value extraction and serialization."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from netlens.functions.columns import ColumnOrName, column
from netlens.functions.text import concat_parts
from netlens.schemas import TEXT

STRING_ARRAY = ArrayType(TEXT)

# By default, Spark treats a record as corrupt if it contains a string of over 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
# Make ``from_json`` accept all valid JSON and reject non-standard extensions.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_STRING_OPTIONS,
}


def is_single_json_value(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON value, ignoring surrounding whitespace. Never returns null.

    Spark stops parsing after the first value, so it accepts concatenated records. To detect them, the text is wrapped
    in an array with its own hash as a sentinel, which is the second element only if exactly one value precedes it.
    """
    sentinel = F.xxhash64(text).cast("string")
    elements = F.from_json(
        concat_parts("[", column(text), ",", sentinel, "]"),
        STRING_ARRAY,
        STRICT_JSON_OPTIONS,
    )
    return F.get(elements, 1).eqNullSafe(sentinel)


def mark_strings(text: ColumnOrName, schema: ArrayType | StructType) -> Column:
    """Parse array elements or top-level fields, marking JSON strings so ``has_string_marker`` can identify them.

    With a string schema, ``"5"`` and ``5`` are indistinguishable. Variants preserve the type, but have a size limit
    and reject duplicate keys by default. Instead, a space is inserted after every quote, prefixing each string and key.
    """
    marked_text = F.replace(text, F.lit('"'), F.lit('" '))
    if isinstance(schema, ArrayType):
        return F.from_json(marked_text, schema, STRICT_JSON_OPTIONS)
    marked_schema = StructType(
        [StructField(f" {field.name}", field.dataType) for field in schema]
    )
    return F.from_json(marked_text, marked_schema, STRICT_JSON_OPTIONS).cast(schema)


def has_string_marker(mark: Column) -> Column:
    return mark.startswith(" ")


def unless_string(value: Column, mark: Column) -> Column:
    """Return the JSON text of a number, boolean, array or object, or null for a string."""
    return F.when(~has_string_marker(mark), value)


def parse_json_integer(json_text: Column) -> Column:
    """Parse an ``unless_string`` result as a long. Non-integer literals such as ``80.0`` return null."""
    return F.when(is_integer(json_text), json_text.try_cast("long"))


def is_integer(json_text: Column) -> Column:
    return json_text.rlike(r"\A-?[0-9]+\z")


@dataclass(frozen=True)
class RawJson:
    """A column of serialized JSON that ``render_json`` inserts verbatim."""

    text: Column


def render_json(template: dict | list) -> Column:
    """Serialize nested dicts and lists of constants or scalar columns to a JSON string column.

    Unlike ``to_json``, this supports mixed-type lists and preserves nulls. Constants are serialized
    once, when the query plan is built.
    """
    parts: list[Column | str] = []
    for is_constant, fragments in groupby(
        _iter_json_fragments(template), key=lambda part: isinstance(part, str)
    ):
        parts.extend(["".join(fragments)] if is_constant else fragments)
    return concat_parts(*parts)


def _iter_json_fragments(node: object) -> Iterator[Column | str]:
    if isinstance(node, Column):
        yield F.btrim(F.to_json(F.array(node)), F.lit("[]"))
    elif isinstance(node, RawJson):
        yield node.text
    elif isinstance(node, dict):
        yield "{"
        for i, (key, value) in enumerate(node.items()):
            yield f"{',' if i else ''}{json.dumps(key)}:"
            yield from _iter_json_fragments(value)
        yield "}"
    elif isinstance(node, list):
        yield "["
        for i, element in enumerate(node):
            yield "," if i else ""
            yield from _iter_json_fragments(element)
        yield "]"
    else:
        yield json.dumps(node)
