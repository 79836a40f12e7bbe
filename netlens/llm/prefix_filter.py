"""Split large groups of near-duplicate candidates into subgroups, keeping every pair that meets the threshold.

Implements prefix filtering with a positional size bound (Xiao, Wang, Lin and Yu, 2008). Each group's shingles are
sorted by ascending document frequency. Two texts have no overlap before their first shared shingle, so they can only
match if it appears early in both. Boilerplate shingles sort last and therefore generate no candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.llm.batches import slice_batches, get_utf8_texts
from netlens.llm.groups import integer_divide, with_group_totals
from netlens.llm.minhash import MinHash
from netlens.workspace import write_through

_with_shingle_totals = partial(
    with_group_totals, keys=["group", "shingle"], spread_by=["vertex"]
)


def rare_shingle_groups(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``(group, vertex, part)`` such that any two ``members`` of a group that meet the threshold share a part.

    ``texts`` provides the ``text`` of each ``vertex``. A part contains the texts for which a given shingle could be the
    first shared one; shingles with the same set of texts map to one part. Texts with no possible match may be omitted.
    """
    texts = members.select("group", "vertex").join(
        texts.select("vertex", "text"), "vertex"
    )
    prefixes = write_through(_get_prefix_shingles(texts, minhash))
    size, max_size = F.col("size"), F.col("reach")
    # For the smaller text of a matching pair, the size bound (``reach``) is at least its own size.
    bounds = {
        "least_size": (F.min, F.when(max_size >= size, size)),
        "most_reach": (F.max, F.when(max_size >= size, max_size)),
    }
    candidates = write_through(
        _with_shingle_totals(prefixes, **bounds).filter(
            "least_size <= reach AND size <= most_reach"
        )
    )
    subgroups = _with_shingle_totals(
        candidates,
        part=(F.bit_xor, F.xxhash64("group", "vertex")),
        texts=(F.sum, F.lit(1)),
    )
    return subgroups.filter("texts > 1").select("group", "vertex", "part").distinct()


def _get_prefix_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each text's prefix shingles that also occur in other texts of its group.

    ``reach`` is the size of the largest shingle set the text could match if this were their first shared shingle.
    """

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = pa.array(
                [
                    minhash.shingles(text).view(np.int64)
                    for text in get_utf8_texts(batch)
                ],
                pa.list_(pa.int64()),
            )
            yield batch.select(["group", "vertex"]).append_column(
                "shingles", shingle_sets
            )

    shingle_sets = texts.mapInArrow(
        compute_shingles, "group long, vertex long, shingles array<long>"
    )
    shingle_sets = write_through(
        shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    )
    exploded = shingle_sets.select(
        "group", "vertex", "size", F.explode("shingles").alias("shingle")
    )
    position = F.row_number().over(
        Window.partitionBy("group", "vertex").orderBy("holders", "shingle")
    )
    size, remaining = F.col("size"), F.col("rest")
    max_size = (
        integer_divide((100 + minhash.percent) * remaining, minhash.percent) - size
    )
    return (
        _with_shingle_totals(exploded, holders=(F.sum, F.lit(1)))
        .withColumn("rest", size - position + 1)
        .filter((F.col("holders") > 1) & (100 * remaining >= minhash.percent * size))
        .select("group", "vertex", "shingle", "size", max_size.alias("reach"))
    )
