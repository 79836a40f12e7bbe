"""Spark expressions for words and lines. Whitespace means space and the ASCII controls from tab to carriage return."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName, fill_null

WHITE_SPACE = " \t\n\x0b\f\r"
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return fill_null("text", "").alias("text")


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, scanning left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def words(text: ColumnOrName) -> Column:
    return matches(text, WORD)


def lines(text: ColumnOrName) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return F.split(text, "\n")


def count(items: ColumnOrName) -> Column:
    return F.size(items).cast("long")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses Spark's ``lower``, which is much faster than ``translate``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
