"""Mix sources by target weight, interleaving them so that every window of the schedule approximates those weights."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import fill_null
from netlens.llm.documents import KEY_COLUMNS, attach, select_with_key
from netlens.llm.groups import integer_divide, with_running_total
from netlens.llm.text import count, text_or_empty, words
from netlens.operators.lookup import HotKeyLookup, Lookup
from netlens.operators.ranking import number_rows
from netlens.workspace import observe_metrics, write_through

GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2

_SOURCE_CHUNKS = 1024
_MAX_STRIDE_CANDIDATES = 64


@dataclass(frozen=True)
class MixPlan:
    """Document sizes and the sampling schedule for a source mix.

    ``schedule`` has one row ``(slot, slot_offset, source, doc_id, row_hash, epoch, first_word, n_words)`` per document
    segment in a block. Sorting by ``slot`` and ``slot_offset`` gives the training order.
    """

    sizes: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and its sampled word count, ``taken``."""
        sampled = self.schedule.groupBy("row").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.sizes.join(sampled, "row", "left").select(
            *KEY_COLUMNS,
            "source",
            "size",
            "source_size",
            "target",
            fill_null("taken", 0).alias("taken"),
            "first_slot",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return full rows of ``docs``, once per ``epoch`` that schedules their middle word, with that word's ``slot``.

        Each partition holds a random subset of the documents in schedule order. Every output file therefore
        interleaves the sources and spaces out a document's epochs, without a second shuffle of the text.
        """
        return attach(
            docs, self.order().drop("slot_offset"), "inner", distinct=True
        ).sortWithinPartitions("slot")

    def order(self) -> DataFrame:
        """Return the key, ``epoch`` and sort columns (``slot``, ``slot_offset``) for each row of ``documents``."""
        midpoint_offset = integer_divide(F.col("size") - 1, 2) - F.col("first_word")
        midpoint_segments = self.schedule.filter(
            (midpoint_offset >= 0) & (midpoint_offset < F.col("n_words"))
        )
        return midpoint_segments.select(*KEY_COLUMNS, "epoch", "slot", "slot_offset")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    ranked = number_rows(
        write_through(docs.select("source").distinct()), [F.asc_nulls_last("source")]
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(F.col("row_pos") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``volume`` times the word count of ``docs`` across sources by ``weights``, a ``(source, weight)`` table.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed among the others. A
    source's documents are shuffled once per epoch, concatenated up to its target (rounded to whole words) and split
    into blocks of ``block_words``. A golden-ratio sequence, mapped through the cumulative targets, assigns a source to
    each slot, and the source's n-th slot receives its n-th block.

    The plan is deterministic given the rows and ``seed``. Null is treated as a regular source. Sources without a
    positive weight are not sampled, and multiple weights for a source are summed. Null and blank texts have size 0 and
    are never sampled; long texts span several blocks. Duplicate rows count as separate documents, and ids may be
    duplicated or null. Other columns are ignored, and empty input returns an empty plan.
    """
    if volume < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "volume must not be negative, and epochs and block size must be positive"
        )
    sizes = select_with_key(docs, "source", count(words(text_or_empty())).alias("size"))
    sizes = write_through(sizes.withColumn("row", F.monotonically_increasing_id()))

    sources = _allocate_word_targets(
        _join_source_weights(sizes, weights), volume, max_epochs
    )
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    sources = sources.withColumn(
        "blocks", integer_divide(F.col("quota") + (block_words - 1), block_words)
    )
    chunk = F.pmod(F.xxhash64("source_key"), _SOURCE_CHUNKS)
    sources = with_running_total(
        sources, "first_block", "blocks", [], chunk, ["source_key"]
    )
    sources, totals = observe_metrics(
        sources, sources=F.count("*"), blocks=fill_null(F.sum("blocks"), 0)
    )
    sources = write_through(sources)

    sizes = HotKeyLookup(sources, ["source_key"]).attach(sizes, [F.struct("source")])
    slots = _assign_blocks_to_slots(
        sources, totals.get["sources"], totals.get["blocks"]
    )
    return MixPlan(
        sizes,
        _split_docs_into_blocks(sizes, block_words, seed)
        .join(slots, "block")
        .drop("block"),
    )


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    join_key = F.struct("source").alias("source_key")
    sources = sizes.groupBy(join_key).agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    source_weights = weights.groupBy(join_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = sources.join(source_weights, "source_key", "left")
    return write_through(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )


def _allocate_word_targets(
    sources: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: increase the words per unit weight until no more sources reach their cap."""
    cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * weight
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), words_per_weight * weight)
            )
        words_per_weight = (
            volume * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped


def find_golden_stride(n_slots: int) -> int:
    """Return a stride that is coprime with ``n_slots`` and close to ``n_slots * GOLDEN_FRACTION``.

    A coprime stride visits every residue once, so each source gets exactly its share of the slots. Among nearby
    strides, the one with the smallest sum of continued fraction terms spreads the points most evenly.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(n_slots * GOLDEN_FRACTION)
    candidates = range(
        max(ideal - _MAX_STRIDE_CANDIDATES, 1),
        min(ideal + _MAX_STRIDE_CANDIDATES, n_slots),
    )
    coprimes = (stride for stride in candidates if math.gcd(stride, n_slots) == 1)
    return min(
        coprimes,
        key=lambda stride: (sum_continued_fraction_terms(stride), abs(stride - ideal)),
        default=1,
    )


def _assign_blocks_to_slots(
    sources: DataFrame, n_sources: int, n_slots: int
) -> DataFrame:
    """Return the ``(slot, block)`` mapping, where each source has a contiguous range of block numbers.

    Points are matched to source ranges by an equi-join on bins (``stripe``), with roughly one bin per source.
    """
    bin_width = max(n_slots // max(n_sources, 1), 1)
    first_block = F.col("first_block")
    last_block = F.col("first_block") + F.col("blocks") - 1
    bins = F.explode(
        F.sequence(
            integer_divide(first_block, bin_width),
            integer_divide(last_block, bin_width),
        )
    )
    intervals = Lookup(
        sources.filter("blocks > 0").select(
            "first_block", "blocks", bins.alias("stripe")
        ),
        ["stripe"],
    )

    point = (
        F.col("slot").cast("decimal(18,0)")
        * find_golden_stride(n_slots)
        % max(n_slots, 1)
    ).cast("long")
    points = sources.sparkSession.range(n_slots).toDF("slot").withColumn("point", point)
    in_range = F.col("point").between(first_block, last_block)
    matched = intervals.attach(
        points, [integer_divide("point", bin_width)], "inner", provided=in_range
    )
    chunk = integer_divide("slot", math.isqrt(n_slots) + 1)
    ranked = with_running_total(
        matched.select("slot", "first_block"),
        "rank",
        F.lit(1),
        ["first_block"],
        chunk,
        ["slot"],
    )
    return ranked.select("slot", (first_block + F.col("rank")).alias("block"))


def _split_docs_into_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split the documents at block boundaries."""
    epochs = F.explode(
        F.sequence(
            F.lit(0),
            integer_divide(F.col("quota") - 1, F.col("source_size")).cast("int"),
        )
    )
    doc_epochs = sizes.filter("size > 0 AND quota > 0").select(
        *KEY_COLUMNS,
        "row",
        "source",
        "size",
        "quota",
        "first_block",
        "source_rows",
        epochs.alias("epoch"),
    )
    sort_hash = F.xxhash64(*KEY_COLUMNS, "epoch", F.lit(seed))
    n_chunks = F.ceil(F.sqrt("source_rows"))
    chunk = F.col("epoch") * n_chunks + F.pmod(sort_hash, n_chunks)
    offsets = with_running_total(
        doc_epochs,
        "start",
        "size",
        ["first_block"],
        chunk,
        [sort_hash, *KEY_COLUMNS, "row"],
    )

    start = F.col("start")
    end = F.least(F.col("start") + F.col("size"), "quota")
    ranks = F.explode(
        F.sequence(
            integer_divide(start, block_words), integer_divide(end - 1, block_words)
        )
    )
    block_start = F.col("rank") * block_words
    segment_start = F.greatest(start, block_start)
    return (
        offsets.filter(start < F.col("quota"))
        .withColumn("rank", ranks)
        .select(
            (F.col("first_block") + F.col("rank")).alias("block"),
            (segment_start - block_start).alias("slot_offset"),
            *("source", *KEY_COLUMNS, "row", "size", "epoch"),
            (segment_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - segment_start).alias("n_words"),
        )
    )
