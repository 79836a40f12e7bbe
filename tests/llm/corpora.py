"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import product
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm.batches import ddl_to_arrow_schema
from netlens.llm.corpus import SCHEMAS
from tests.support import to_multiset

SYLLABLES = ("ka", "lo", "mi", "né", "ru", "sta", "th", "ven")
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]

# Names that the operators use for output and intermediate columns.
COLLIDING_COLUMN_NAMES = """
    _key _KEY_ _salt _chunk row_hash kept keep_id group_size text_sha256 content digest spans document start end words
    lines windows host path rule verdict domain line line_no line_hash n_lines n_dropped n_words vertex group signature
    component component_id size row slot epoch target taken weight score metadata url bad piece_ids n_tokens edits a.b
""".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = 0


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random words. Different seeds produce texts with almost no overlap."""
    words = random.Random(seed).choices(WORDS, k=n_words)
    return "\n".join(
        " ".join(words[i : i + words_per_line]).capitalize() + "."
        for i in range(0, n_words, words_per_line)
    )


def edge_case_documents() -> list[Doc]:
    """Return documents covering nulls in every column, blank and very long texts, and duplicate rows and ids."""
    return [
        Doc(9001, None),
        Doc(9002, ""),
        Doc(9003, " \t\n\x0b\f\r"),
        Doc(9004, "Alone"),
        Doc(9005, "ALONE \n"),
        Doc(9006, generate_text(9006, 40), None, None, None),
        *[Doc(9007, generate_text(9007, 40))] * 3,
        Doc(9008, generate_text(9008, 40)),
        Doc(9008, generate_text(9009, 30), source="Ä"),
        Doc(None, generate_text(9010, 30)),
        Doc(None, generate_text(9008, 40)),
        Doc(None, None, None, None, None),
        Doc(9011, "😀 É\u00a0é\u2003x\x1cy\x85z \x00 ▁ İ K\r\n𠀀 <s>", source=""),
        Doc(9012, generate_text(9012, 60_000), source="books"),
        Doc(9013, "q" * 30_000 + " " * 3000 + "end", source="books"),
        Doc(-(2**63), generate_text(9014, 25)),
        Doc(2**63 - 1, generate_text(9015, 25)),
    ]


def create_test_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = SCHEMAS["documents"]
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each colliding name not already in the schema."""
    arrow_schema = ddl_to_arrow_schema(schema)
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )
    extra_columns = {
        name: F.lit("extra")
        for name in COLLIDING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return df.repartition(3).withColumns(extra_columns)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    return to_multiset(df.select(*columns))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def connected_components(vertices: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each vertex to the set of vertices in its connected component."""
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components
