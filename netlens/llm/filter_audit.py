"""Audit filter interactions by counting what each filter removes at every step of every possible ordering.

A document's outcome under any ordering depends only on its *mask*, the bitmask of filters it fails, so documents are
first counted per mask. An ordering removes a document at the first filter that the document fails. Orderings with a
common prefix have consecutive lexicographic ranks, so the totals can be computed with a difference array: add each
mask's count at the start of a rank interval, subtract it at the end, and take a running sum over the ranks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName, column, fill_null
from netlens.llm.groups import salted_join, with_group_totals
from netlens.llm.text import count, text_or_empty, words
from netlens.operators.parsing import add_columns_with_pushdown_barrier
from netlens.operators.sets import literal_table
from netlens.schemas import INT, TEXT, make_struct
from netlens.workspace import write_through

# Six filters have 720 orderings. This limit bounds the broadcast tables of orderings and interval endpoints.
MAX_FILTERS = 6

_INTERVAL_ENDPOINT_SCHEMA = make_struct(mask=INT, step=INT, rank=INT, sign=INT)
_ORDER_STEP_SCHEMA = make_struct(rank=INT, step=INT, filter_order=TEXT, filter_no=INT)


def is_short(least_words: int = 100) -> Column:
    return count("words") < least_words


def is_repetitive(least_distinct_percent: int = 80) -> Column:
    return 100 * count(F.array_distinct("words")) < least_distinct_percent * count(
        "words"
    )


def has_excessive_uppercase(most_capitals_percent: int = 10) -> Column:
    uppercase_count = F.regexp_count("text", F.lit("[A-Z]")).cast("long")
    return 100 * uppercase_count > most_capitals_percent * F.length("text").cast("long")


def has_symbols(pattern: str = "[#$%&*|]") -> Column:
    return F.col("text").rlike(pattern)


def find_filter_failures(
    docs: DataFrame,
    filters: Mapping[str, Column],
    copies: str | None = None,
    part: ColumnOrName = "lang",
) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and ``failed`` filter names, without shuffling the texts.

    ``filters`` maps names to failure conditions on the full ``text`` and its ``words``. Null text and null parts are
    treated as ``''``, and a null condition passes. ``copies`` names an optional deduplication filter, which fails a row
    if a smaller id has the same text SHA-256, regardless of that row's part or filter results. Rows tied for the
    smallest id all pass it, and null ids are excluded from the comparison. Every row is evaluated, including
    duplicates. Other columns are ignored, and empty input returns an empty result.
    """
    texts = docs.select(
        "doc_id",
        fill_null(column(part).cast("string"), "").alias("part"),
        text_or_empty(),
    )
    names = F.array(
        *(F.when(condition, name) for name, condition in filters.items())
    ).cast("array<string>")
    results = add_columns_with_pushdown_barrier(texts, words=words("text")).withColumn(
        "failed", F.array_compact(names)
    )
    if copies is not None:
        digests = write_through(
            results.select(
                "doc_id", "part", "failed", F.unhex(F.sha2("text", 256)).alias("digest")
            )
        )
        results = with_group_totals(
            digests, ["digest"], ["doc_id"], first_id=(F.min, "doc_id")
        )
        failed_with_dedup = F.when(
            F.col("doc_id") > F.col("first_id"), F.array_append("failed", copies)
        )
        results = results.withColumn("failed", F.coalesce(failed_with_dedup, "failed"))
    return results.select("doc_id", "part", "failed")


def with_labels(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``good`` (any label for the id has quality 1) and ``toxic`` (any has toxic 1). Each is null if unlabelled."""
    flags = F.max(F.col("quality") == 1).alias("good"), F.max(
        F.col("toxic") == 1
    ).alias("toxic")
    rows = write_through(
        failures.select(
            "doc_id", "part", "failed", F.monotonically_increasing_id().alias("row")
        )
    )
    return salted_join(
        rows, labels.groupBy("doc_id").agg(*flags), ["doc_id"], ["row"], "left"
    ).drop("row")


def audit_filter_orders(
    failures: DataFrame,
    filters: Sequence[str],
    losses: Mapping[str, ColumnOrName] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return document counts, including zeros, per ``part`` of ``failures``, ``filter_order`` and 1-based ``step``.

    * ``kept`` and ``removed``: remaining after the step, and removed by it;
    * ``redundant``: failing the step's filter, but removed by an earlier step;
    * ``unique_fails``: failing only that filter;
    * each of ``losses``: removed by the step and matching that condition;
    * ``shapley``: removed by that filter, summed over all orderings. Divide by their number for the Shapley value.

    ``filter_order`` is the names in ``filters`` joined by ``separator``; other names in ``failed`` are ignored.
    Duplicate rows are all counted. A null part is treated as ``''``, a null ``failed`` as empty and a null condition
    as false. Other columns are ignored, and empty input returns an empty result.
    """
    num_filters, losses, spark = len(filters), losses or {}, failures.sparkSession
    if not 0 < num_filters == len(set(filters)) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes from 1 to {MAX_FILTERS} filters with distinct names"
        )
    mask = sum(
        F.when(F.array_contains("failed", name), 1 << bit).otherwise(0)
        for bit, name in enumerate(filters)
    )
    metrics = {"removed": F.count("*")} | {
        name: F.count_if(condition) for name, condition in losses.items()
    }
    mask_counts = failures.groupBy(
        fill_null("part", "").alias("part"), mask.alias("mask")
    )
    mask_counts = write_through(
        mask_counts.agg(*(expr.alias(name) for name, expr in metrics.items()))
    )

    deltas = (
        mask_counts.join(
            F.broadcast(
                literal_table(
                    spark,
                    _INTERVAL_ENDPOINT_SCHEMA,
                    _iter_interval_endpoints(num_filters),
                )
            ),
            "mask",
        )
        .groupBy("part", "step", "rank")
        .agg(*(F.sum(F.col("sign") * F.col(name)).alias(name) for name in metrics))
    )
    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    removals = (
        _compute_part_totals(mask_counts, num_filters)
        .withColumn(
            "rank", F.explode(F.sequence(F.lit(0), F.lit(factorial(num_filters) - 1)))
        )
        .join(
            F.broadcast(
                literal_table(
                    spark, _ORDER_STEP_SCHEMA, _iter_order_steps(filters, separator)
                )
            ),
            "rank",
        )
        .join(deltas, ["part", "step", "rank"], "left")
        .repartition("part")
        .withColumns(
            {name: fill_null(F.sum(name).over(rank_window), 0) for name in metrics}
        )
    )
    step_window = Window.partitionBy("part", "rank").orderBy("step")
    return removals.select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - F.sum("removed").over(step_window)).alias("kept"),
        "removed",
        (F.get("failing", "filter_no") - F.col("removed")).alias("redundant"),
        F.get("failing_alone", "filter_no").alias("unique_fails"),
        *losses,
        F.sum("removed").over(Window.partitionBy("part", "filter_no")).alias("shapley"),
    )


def lehmer_rank(prefix: Sequence[int], size: int) -> int:
    """Return the 0-based lexicographic rank of the first permutation of ``range(size)`` starting with ``prefix``."""
    digits = (
        item - sum(earlier < item for earlier in prefix[:i])
        for i, item in enumerate(prefix)
    )
    return sum(digit * factorial(size - 1 - i) for i, digit in enumerate(digits))


def iter_removal_intervals(mask: int, num_filters: int) -> Iterator[tuple[int, range]]:
    """Yield ``(step, ranks)`` for the orderings that remove a document with the given failure ``mask`` at that step."""
    failed = [filter_no for filter_no in range(num_filters) if mask >> filter_no & 1]
    passed = [filter_no for filter_no in range(num_filters) if filter_no not in failed]
    for step in range(1, len(passed) + 2):
        for passed_prefix in permutations(passed, step - 1):
            for failed_filter in failed:
                start_rank = lehmer_rank((*passed_prefix, failed_filter), num_filters)
                yield step, range(
                    start_rank, start_rank + factorial(num_filters - step)
                )


def _iter_interval_endpoints(num_filters: int) -> Iterator[tuple[int, int, int, int]]:
    for mask in range(1 << num_filters):
        for step, ranks in iter_removal_intervals(mask, num_filters):
            yield mask, step, ranks.start, 1
            yield mask, step, ranks.stop, -1


def _iter_order_steps(
    filters: Sequence[str], separator: str
) -> Iterator[tuple[int, int, str, int]]:
    for order in permutations(range(len(filters))):
        rank, label = lehmer_rank(order, len(filters)), separator.join(
            filters[filter_no] for filter_no in order
        )
        yield from (
            (rank, step, label, filter_no)
            for step, filter_no in enumerate(order, start=1)
        )


def _compute_part_totals(mask_counts: DataFrame, num_filters: int) -> DataFrame:
    """Count each part's ``documents`` and, per filter, those that fail it (``failing``) or only it (``failing_alone``)."""

    def count_docs_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("removed")).otherwise(0))

    mask = F.col("mask")
    bits = [1 << filter_no for filter_no in range(num_filters)]
    return mask_counts.groupBy("part").agg(
        F.sum("removed").alias("documents"),
        F.array(*(count_docs_where(mask.bitwiseAND(bit) > 0) for bit in bits)).alias(
            "failing"
        ),
        F.array(*(count_docs_where(mask == bit) for bit in bits)).alias(
            "failing_alone"
        ),
    )
