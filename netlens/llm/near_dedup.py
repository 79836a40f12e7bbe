"""Cluster near-duplicate texts with b-bit MinHash, verifying every match against the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.batches import lengths_to_offsets, slice_batches, get_utf8_texts
from netlens.llm.documents import KEY_COLUMNS, KEY_SCHEMA, attach, select_with_key
from netlens.llm.groups import salted_join, with_group_totals
from netlens.llm.linkage import link_within_groups, presume_linked, split_into_parts
from netlens.llm.minhash import MinHash
from netlens.llm.prefix_filter import rare_shingle_groups
from netlens.llm.text import text_or_empty
from netlens.workspace import write_through

_SKETCH_SCHEMA = f"{KEY_SCHEMA}, n_shingles long, set_digest binary, band_keys array<long>, signature binary"


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_texts: int = 512,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Report each row's ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in its cluster) and ``kept`` flag.

    Two texts match when the Jaccard similarity of their shingle sets, after ASCII lowercasing, is greater than or
    equal to the threshold of ``minhash``. Clusters are the connected components of these matches.

    1. Texts with identical shingle sets are deduplicated to one representative.
    2. Representatives that share an LSH band and pass the signature filter form candidate clusters.
    3. Within a candidate cluster, matches are verified on the full sets. There are no false positives, and a pair
       exactly at the threshold is missed about once in 100,000 times. A large candidate cluster with few matches, such
       as pages from one template, is first split by its rare shingles, which never separates a matching pair.

    The block sizes limit how much one task compares at once and do not affect the result. A null or blank text has no
    shingles and matches nothing, and texts are never truncated. Null ids sort last, but a cluster with only null ids
    is kept. If distinct rows of a cluster share its minimum id, ``first_of_group`` marks one of them. Identical rows
    all get the same result; ``retain(..., distinct=True)`` keeps one. Other columns are ignored, and an empty input
    produces an empty report.
    """
    sketches = select_with_key(docs, text_or_empty()).mapInArrow(
        partial(_compute_sketches, minhash), _SKETCH_SCHEMA
    )
    sketches = write_through(
        sketches.withColumn("vertex", F.monotonically_increasing_id())
    )
    non_blank = sketches.filter("n_shingles > 0").drop("band_keys")
    non_blank = write_through(
        with_group_totals(
            non_blank, ["set_digest"], ["vertex"], representative=(F.min, "vertex")
        )
    )
    representatives = non_blank.filter(F.col("vertex") == F.col("representative"))

    buckets = sketches.join(representatives.select("vertex"), "vertex").select(
        F.explode("band_keys").alias("group"), "vertex", F.lit(1).alias("weight")
    )
    signatures = representatives.select("vertex", "signature")
    candidate_clusters = link_within_groups(
        buckets,
        signatures,
        partial(_SignatureMatcher, minhash),
        block_texts,
        presume_linked,
    )

    candidates = write_through(representatives.join(candidate_clusters, "vertex"))
    # Give short texts a minimum weight so that their blocks are also limited to ``block_texts`` texts.
    weight = F.greatest("n_shingles", F.lit(block_shingles // block_texts))
    members = candidates.select(
        F.col("component").alias("group"), "vertex", weight.alias("weight")
    )
    texts = attach(
        docs,
        candidates.select(*KEY_COLUMNS, "vertex", "signature"),
        "inner",
        distinct=True,
    )
    texts = write_through(texts.select("vertex", "signature", "text"))
    group_by_rare_shingles = partial(rare_shingle_groups, texts=texts, minhash=minhash)
    regroup = partial(
        split_into_parts, parts_of=group_by_rare_shingles, block_weight=block_shingles
    )
    verified_clusters = link_within_groups(
        members, texts, partial(_JaccardMatcher, minhash), block_shingles, regroup
    )

    singleton_columns = {
        "component_id": F.col("doc_id"),
        "kept": F.lit(True),
        "first_of_group": F.lit(True),
    }
    blank = (
        sketches.filter("n_shingles = 0")
        .select(*KEY_COLUMNS, "n_shingles")
        .withColumns(singleton_columns)
    )
    return _assign_component_ids(non_blank, verified_clusters).unionByName(blank)


def _assign_component_ids(non_blank: DataFrame, clusters: DataFrame) -> DataFrame:
    """Propagate the representatives' components to all rows, identifying each component by its minimum ``doc_id``."""
    rows = non_blank.select(*KEY_COLUMNS, "n_shingles", "vertex", "representative")
    rows = salted_join(
        rows,
        clusters.toDF("representative", "component"),
        ["representative"],
        ["vertex"],
        "left",
    )
    rows = write_through(
        rows.withColumn("component", F.coalesce("component", "representative"))
    )
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), *KEY_COLUMNS)
    return with_group_totals(
        rows, ["component"], ["vertex"], first=(F.min, sort_key)
    ).select(
        *KEY_COLUMNS,
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("first.doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        (F.col("first") == sort_key).alias("first_of_group"),
    )


def _compute_sketches(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingle_sets = [minhash.shingles(text) for text in get_utf8_texts(batch)]
        band_keys, signatures = minhash.sketch(
            np.stack([minhash.minima(shingles) for shingles in shingle_sets])
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in KEY_COLUMNS},
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "set_digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                "band_keys": list(band_keys),
                "signature": [signature.tobytes() for signature in signatures],
            }
        )


class _SignatureMatcher:
    """Matches row pairs whose estimated similarity could reach the threshold, allowing for estimation error."""

    def __init__(self, minhash: MinHash, rows: pa.RecordBatch) -> None:
        self.minhash = minhash
        self.signatures = np.frombuffer(
            b"".join(rows["signature"].to_pylist()), np.uint8
        ).reshape(len(rows), -1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            self.minhash.estimate(self.signatures[left], self.signatures[right])
            >= self.minhash.least_estimate
        )


class _JaccardMatcher:
    """Matches row pairs that pass the signature filter and whose exact Jaccard similarity meets the threshold."""

    def __init__(self, minhash: MinHash, rows: pa.RecordBatch) -> None:
        self.percent = minhash.percent
        self.is_possible = _SignatureMatcher(minhash, rows)
        shingle_sets = [minhash.shingles(text) for text in get_utf8_texts(rows)]
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        self.sets = np.split(
            encoded.indices.to_numpy().astype(np.intp),
            lengths_to_offsets(self.sizes)[1:-1],
        )
        self.marks = np.zeros(len(encoded.dictionary), bool)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = self.is_possible(left, right)
        left, right = left[is_match], right[is_match]
        n_shared = np.zeros(len(left), np.int64)
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(left, prepend=-1)), len(left)]
        ):
            n_shared[start:end] = self._overlaps(left[start], right[start:end])
        is_match[is_match] = 100 * n_shared >= self.percent * (
            self.sizes[left] + self.sizes[right] - n_shared
        )
        return is_match

    def _overlaps(self, row: int, other_rows: np.ndarray) -> list[int]:
        self.marks[self.sets[row]] = True
        overlaps = [
            np.count_nonzero(self.marks[self.sets[other]])
            for other in other_rows.tolist()
        ]
        self.marks[self.sets[row]] = False
        return overlaps
