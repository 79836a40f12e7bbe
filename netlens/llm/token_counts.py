"""Compute exact token counts and update them incrementally after edits, without re-encoding the full text."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName, column
from netlens.llm.batches import ddl_to_arrow_schema, slice_batches
from netlens.llm.count_tree import PRE_TOKEN_PATTERN, CountTree
from netlens.llm.text import text_or_empty

TREE_SCHEMA = "doc_id long, text string, char_sums array<int>, token_sums array<int>, n_tokens long"
EDITS_TYPE = "array<struct<start: long, end: long, replacement: string>>"

_EDITED_SCHEMA = (
    f"{TREE_SCHEMA}, n_tokens_before long, n_edits long, reencoded_chars long"
)


@dataclass(frozen=True)
class TokenCounter:
    """A byte-level BPE token counter built from a rank file's contents, with a tree leaf size of ``leaf_chars``.

    Special token strings are encoded as ordinary text.
    """

    rank_file: bytes
    leaf_chars: int = 256

    def __post_init__(self) -> None:
        if self.leaf_chars < 1:
            raise ValueError("a leaf holds at least one code point")

    @classmethod
    def load(cls, path: str, leaf_chars: int = 256) -> TokenCounter:
        return cls(Path(path).read_bytes(), leaf_chars)

    def open(self) -> Callable[[str], int]:
        entries = (line.split() for line in self.rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoding = tiktoken.Encoding(
            "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        encode = encoding.encode_ordinary
        return lambda text: len(encode(text))


def build_count_trees(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``n_tokens``, with the segment tree needed by ``apply_edits``.

    Null text is treated as empty and has no tokens, and long texts are never truncated. Rows are counted independently
    regardless of id, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    schema = ddl_to_arrow_schema(TREE_SCHEMA)

    def build_tree_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_tokens = counter.open()
        for batch in slice_batches(batches, "text"):
            trees = [
                CountTree.of(text, count_tokens, counter.leaf_chars)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(_trees_to_columns(batch["doc_id"], trees), schema)

    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        build_tree_batches, TREE_SCHEMA
    )


def with_edits(trees: DataFrame, edit_log: DataFrame) -> DataFrame:
    """Add an ``edits`` array from a log of ``(doc_id, edit_no, start, end, replacement)``, sorted by those columns.

    The log is deduplicated and left-joined on ``doc_id``, so rows that share an id get the same edits and rows with a
    null id get none. A document's edits are collected into one row, so apply very large logs in batches. Other log
    columns are ignored and other ``trees`` columns are preserved. An empty log yields null ``edits``, and empty
    ``trees`` returns an empty DataFrame.
    """
    fields = ("start", "end", "replacement")
    deduped = (
        edit_log.select("doc_id", "edit_no", F.struct(*fields).alias("edit"))
        .dropna(subset="doc_id")
        .distinct()
    )
    sorted_edits = F.sort_array(F.collect_list(F.struct("edit_no", "edit")))["edit"]
    edits_by_doc = deduped.groupBy("doc_id").agg(sorted_edits.alias("edits"))
    return trees.drop("edits").join(edits_by_doc, "doc_id", "left")


def apply_edits(
    trees: DataFrame, counter: TokenCounter, edits: ColumnOrName = "edits"
) -> DataFrame:
    """Apply ``edits`` and return the updated trees with ``n_tokens_before``, ``n_edits`` and ``reencoded_chars``.

    ``edits`` is an array of ``(start, end, replacement)``, each applied to the result of the previous edit. Offsets
    are zero-based, end-exclusive code point positions, clamped to the text bounds. An end that is null or before the
    start means an insertion, and a null replacement means a deletion. Null arrays, null edits and edits with a null
    start are no-ops. Texts may be any length, and rows are edited independently, including duplicates. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    schema = ddl_to_arrow_schema(_EDITED_SCHEMA)

    def edit_tree_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_tokens = counter.open()
        for batch in slice_batches(batches, "text"):
            trees = list(
                map(
                    CountTree,
                    *(
                        batch[name].to_pylist()
                        for name in ("text", "char_sums", "token_sums")
                    ),
                )
            )
            reencoded_chars = [
                sum(
                    tree.replace(
                        *_within(tree.text, **edit), count_tokens, counter.leaf_chars
                    )
                    for edit in doc_edits
                )
                for tree, doc_edits in zip(trees, batch["edits"].to_pylist())
            ]
            metrics = {
                "n_edits": batch["edits"].value_lengths().cast(pa.int64()),
                "reencoded_chars": reencoded_chars,
            }
            tree_columns = _trees_to_columns(batch["doc_id"], trees)
            yield pa.record_batch(
                {**tree_columns, "n_tokens_before": batch["n_tokens"], **metrics},
                schema,
            )

    valid_edits = F.filter(
        column(edits).cast(EDITS_TYPE), lambda edit: edit["start"].isNotNull()
    )
    input_df = trees.select(
        *ddl_to_arrow_schema(TREE_SCHEMA).names,
        F.coalesce(valid_edits, F.array()).alias("edits"),
    )
    return input_df.mapInArrow(edit_tree_batches, _EDITED_SCHEMA)


def _within(
    text: str, start: int, end: int | None, replacement: str | None
) -> tuple[int, int, str]:
    start = min(max(start, 0), len(text))
    return start, min(max(end or 0, start), len(text)), replacement or ""


def _trees_to_columns(doc_ids: pa.Array, trees: list[CountTree]) -> dict[str, object]:
    return {
        "doc_id": doc_ids,
        "text": [tree.text for tree in trees],
        "char_sums": [tree.chars for tree in trees],
        "token_sums": [tree.tokens for tree in trees],
        "n_tokens": [tree.tokens[1] for tree in trees],
    }
