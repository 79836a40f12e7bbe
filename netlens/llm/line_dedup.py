"""Remove boilerplate lines shared across documents, such as menus and licence notices, using only Spark expressions."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.documents import KEY_COLUMNS, attach, select_with_key
from netlens.llm.groups import with_group_totals
from netlens.llm.line_index import LineIndex
from netlens.llm.text import WHITE_SPACE, ascii_lower, count, lines, text_or_empty
from netlens.workspace import new_folder, write_through

_HASH_BYTES = 16


def dedup_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least ``min_chars`` code
    points that appears in at least ``min_documents`` documents is kept only in the one with the largest ``doc_id``,
    which retains every occurrence. The input is loaded into a new ``LineIndex`` in ``batches``; the batch count does
    not affect the result. For incremental deduplication, use ``hash_lines`` and ``drop_duplicate_lines`` with a
    persistent index.

    No rows are removed. Null or empty text counts as one empty line and is left unchanged, and texts are never
    truncated. Rows with the same id count as one document, as do all rows with a null id, which rank lowest. Other
    columns pass through, but existing ``n_lines`` and ``n_dropped`` are overwritten. Empty input returns an empty result.
    """
    if batches < 1:
        raise ValueError("there is at least one batch")
    index = LineIndex(docs.sparkSession, new_folder(docs.sparkSession, "line-index"))
    for batch_id, batch in enumerate(
        _batch_by_descending_id(write_through(hash_lines(docs, min_chars)), batches)
    ):
        index.add(batch, str(batch_id))
    return drop_duplicate_lines(docs, index.repeats(), min_documents)


def hash_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return ``(doc_id, row_hash, line_no, line_hash)`` for lines at least ``min_chars`` long after trimming.

    ``line_hash`` is the SHA-256 of the normalised line, truncated to 128 bits.
    """
    exploded = select_with_key(docs, "text").select(
        *KEY_COLUMNS, F.posexplode(lines("text")).alias("line_no", "line")
    )
    trimmed = exploded.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_chars
    )
    line_hash = F.substring(F.unhex(F.sha2(ascii_lower("line"), 256)), 1, _HASH_BYTES)
    return trimmed.select(*KEY_COLUMNS, "line_no", line_hash.alias("line_hash"))


def drop_duplicate_lines(
    docs: DataFrame, duplicates: DataFrame, min_documents: int = 3
) -> DataFrame:
    """Remove the lines listed in ``duplicates`` from ``docs`` if they appear in at least ``min_documents`` documents.

    The document that keeps a line counts towards the threshold.
    """
    positions = F.collect_list(F.struct("row_hash", "line_no")).alias("places")
    line_docs = duplicates.distinct().groupBy("line_hash", "doc_id").agg(positions)
    with_counts = with_group_totals(
        line_docs, ["line_hash"], ["doc_id"], other_holders=(F.sum, F.lit(1))
    )
    to_drop = with_counts.filter(F.col("other_holders") + 1 >= min_documents).select(
        "doc_id", F.inline("places")
    )
    # Until the final count, ``n_lines`` holds the array of lines and ``n_dropped`` the line numbers to drop.
    drops_by_doc = to_drop.groupBy(*KEY_COLUMNS).agg(
        F.collect_list("line_no").alias("n_dropped")
    )
    all_lines = F.col("n_lines")
    dropped_indices = F.col("n_dropped")
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_indices
    )
    kept_lines = F.transform(kept_indices, lambda i: all_lines[i])
    return (
        attach(docs, drops_by_doc)
        .withColumn("n_lines", lines(text_or_empty()))
        .withColumn(
            "text",
            F.when(dropped_indices.isNull(), F.col("text")).otherwise(
                F.concat_ws("\n", kept_lines)
            ),
        )
        .withColumns(
            {
                "n_lines": count(all_lines),
                "n_dropped": count(F.coalesce(dropped_indices, F.array())),
            }
        )
    )


def _batch_by_descending_id(df: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Yield similarly sized batches by descending ``doc_id`` range, so the first document seen with a line keeps it."""
    fractions = [i / batches for i in range(batches)]
    quantiles = df.agg(F.percentile_approx("doc_id", fractions, 1000)).first()[0] or []
    for bound in sorted(set(quantiles[1:]), reverse=True):
        yield df.filter(F.col("doc_id") > bound)
        df = df.filter((F.col("doc_id") <= bound) | F.isnull("doc_id"))
    yield df
