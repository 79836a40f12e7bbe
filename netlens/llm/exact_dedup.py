"""Sort-based exact deduplication. Texts are compared in full, so matches do not rely on hash equality."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.llm.documents import KEY_COLUMNS, KEY_SCHEMA, select_with_key
from netlens.llm.text import SPACE, text_or_empty
from netlens.workspace import write_through

_SPLITTER_BYTES = 32
_MARKED_SCHEMA = (
    f"{KEY_SCHEMA}, digest binary, run long, opens_run boolean, edge_content binary"
)


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, f"{SPACE}+", "")


def find_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Report each row's ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its normalised text.

    Among texts that are equal after ``normalise``, the one with the most code points is kept, with ties broken by the
    smallest ``doc_id``. Rows are range-partitioned by their normalised bytes. Each task sorts its partition, spilling
    as needed, and compares every text in full with the previous one. The partition key uses only a prefix and a digest
    to keep the range sample small, followed by the tie-breakers so that a large group can span many partitions.

    Null text is treated as empty, and all blank texts are equal. Texts are never truncated for comparison. Null ids
    sort last in ties. Duplicate rows are all counted, and exactly one row per group is ``kept``; apply the report with
    ``filter_by_report(..., distinct=True)``. Other columns are ignored, and empty input returns an empty report.
    """
    texts = select_with_key(docs, text_or_empty())
    content = normalise(F.col("text")).cast("binary").alias("content")
    normalised = texts.select(*KEY_COLUMNS, F.length("text").alias("chars"), content)
    normalised = normalised.withColumns(
        {"digest": F.unhex(F.sha2("content", 256)), "origin": F.spark_partition_id()}
    )
    content_keys = [F.substring("content", 1, _SPLITTER_BYTES), "digest"]
    tie_breakers = [F.desc("chars"), F.asc_nulls_last("doc_id"), "row_hash"]
    marked = write_through(
        normalised.repartitionByRange(*content_keys, *tie_breakers, "origin")
        .sortWithinPartitions(*content_keys, "content", *tie_breakers)
        .select(
            *KEY_COLUMNS,
            "digest",
            "content",
            F.monotonically_increasing_id().alias("place"),
        )
        .mapInArrow(_mark_runs, _MARKED_SCHEMA)
    )
    return marked.join(_merge_runs_across_partitions(marked), "run").select(
        *KEY_COLUMNS,
        "keep_id",
        "group_size",
        (F.col("opens_run") & F.col("opens_group")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _mark_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each run of consecutive equal texts with the ``place`` of its first row.

    Only the first and last rows of a partition retain their content.
    """
    prev_content, run_id = None, 0
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        content = batch["content"]
        is_run_start = np.empty(len(batch), bool)
        is_run_start[0] = content[0].as_py() != prev_content
        is_run_start[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_ids = np.maximum.accumulate(
            np.where(is_run_start, batch["place"].to_numpy(), run_id)
        )

        is_interior = np.ones(len(batch), bool)
        is_interior[0] &= prev_content is not None
        is_interior[-1] &= next_batch is not None
        edge_content = content.take(pa.array(np.arange(len(batch)), mask=is_interior))
        prev_content = content[-1].as_py()
        run_id = run_ids[-1]
        passthrough = {name: batch[name] for name in (*KEY_COLUMNS, "digest")}
        yield pa.record_batch(
            {
                **passthrough,
                "run": run_ids,
                "opens_run": is_run_start,
                "edge_content": edge_content,
            }
        )


def _merge_runs_across_partitions(marked: DataFrame) -> DataFrame:
    """Merge runs that span partition boundaries by comparing their full content."""
    runs = marked.groupBy("run").agg(
        F.count("*").alias("size"),
        F.max(F.when(F.col("opens_run"), F.col("doc_id"))).alias("first_id"),
        F.max("edge_content").alias("content"),
    )
    group_window = Window.partitionBy(
        "content", F.when(F.isnull("content"), F.col("run"))
    )
    return runs.select(
        "run",
        F.min_by("first_id", "run").over(group_window).alias("keep_id"),
        F.sum("size").over(group_window).alias("group_size"),
        (F.col("run") == F.min("run").over(group_window)).alias("opens_group"),
    )
