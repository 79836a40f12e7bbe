"""Rule-based document quality checks and host filtering by failure rate, using only native Spark expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName, column, fill_null
from netlens.llm import shrinkage
from netlens.llm.documents import KEY_COLUMNS, select_with_key
from netlens.llm.text import WORD, count, lines, text_or_empty, words
from netlens.operators.lookup import HotKeyLookup
from netlens.workspace import write_through

SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_worded_lines",
)

# Failure condition for each rule, as a SQL predicate over the quality metrics.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
}
RULES = {
    **BASE_RULES,
    "symbols": "4 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_worded_lines",
}


def apply_quality_rules(
    docs: DataFrame,
    host: ColumnOrName = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Return each row's quality metrics, ``failed_rules``, ``host_failure_rate``, ``host_rejected`` and ``kept``.

    ``host`` identifies a document's origin, for example ``registered_domain(url_host("url"))``. Each host's failure
    rate is shrunk towards that of the other hosts using a beta prior fitted to them. A host is rejected when its rate
    exceeds ``max_failure_rate`` with the given ``confidence``, so a few bad pages are not enough to reject a small
    site. A document is kept if it passes every rule and its host is not rejected.

    Null texts are treated as empty and fail ``too_short``. Texts are never truncated. Rows with a null host have no
    host failure rate and are evaluated on the rules alone. Duplicate rows are all counted, and ids may be duplicated or
    null. A value equal to a threshold passes. Other columns are ignored, and empty input gives an empty result.
    """
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(predicate), name) for name, predicate in rules.items()))
    )
    texts = select_with_key(docs, column(host).alias("host"), text_or_empty())
    rule_results = write_through(
        _add_quality_metrics(texts).select(
            *KEY_COLUMNS, "host", *QUALITY_METRICS, failed_rules.alias("failed_rules")
        )
    )
    has_failures = F.size("failed_rules") > 0

    by_host = rule_results.dropna(subset="host").groupBy("host")
    host_counts = write_through(
        by_host.agg(
            F.count("*").alias("trials"), F.count_if(has_failures).alias("failures")
        )
    )
    host_results = shrinkage.with_pooled_prior(host_counts).select(
        "host",
        shrinkage.posterior_mean().alias("host_failure_rate"),
        (shrinkage.posterior_lower_bound(confidence) > max_failure_rate).alias(
            "host_rejected"
        ),
    )
    return (
        HotKeyLookup(host_results, ["host"])
        .attach(rule_results)
        .withColumn("host_rejected", fill_null("host_rejected", False))
        .withColumn("kept", ~has_failures & ~F.col("host_rejected"))
    )


def _add_quality_metrics(texts: DataFrame) -> DataFrame:
    """Add the ``QUALITY_METRICS`` columns. Each is computed per row, so no text is shuffled."""
    tokenised = texts.withColumns(
        {
            "words": words("text"),
            "lines": F.filter(lines("text"), lambda line: line.rlike(WORD)),
        }
    )
    return _add_window_hashes(tokenised).withColumns(
        {
            "n_words": count("words"),
            "word_chars": F.length(F.concat_ws("", "words")).cast("long"),
            "n_symbols": F.regexp_count("text", F.lit(SYMBOL)).cast("long"),
            "n_dup_lines": count("lines") - count(F.array_distinct("lines")),
            "n_repeat_words": _count_words_in_repeated_windows(F.col("windows")),
            "n_worded_lines": count("lines"),
        }
    )


def _add_window_hashes(tokenised: DataFrame) -> DataFrame:
    """Add ``windows``, the 64-bit hash of each sliding window of ``WINDOW_WORDS`` words.

    Each iteration combines the hashes of two shorter windows.
    """
    df = tokenised.withColumn(
        "windows", F.transform("words", lambda word: F.xxhash64(word))
    )
    width = 1
    while step := min(width, WINDOW_WORDS - width):
        left, right = (
            F.slice("windows", pos, F.greatest(F.size("windows") - step, F.lit(0)))
            for pos in (1, 1 + step)
        )
        df = df.withColumn(
            "windows", F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))
        )
        width += step
    return df


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting by hash makes duplicates adjacent."""

    def zip_with_next(items: Column, combine) -> Column:
        # Wrapping ``items`` in a one-element array makes Spark evaluate it once for all four uses.
        return F.transform(
            F.array(items),
            lambda arr: F.zip_with(
                F.slice(arr, 1, F.size(arr) - 1),
                F.slice(arr, 2, F.size(arr) - 1),
                combine,
            ),
        )[0]

    def get_duplicate_starts(left: Column, right: Column) -> Column:
        return F.when(
            left["hash"] == right["hash"], F.array(left["at"], right["at"])
        ).otherwise(F.array())

    by_hash = F.sort_array(
        F.transform(
            windows, lambda window, pos: F.struct(window.alias("hash"), pos.alias("at"))
        )
    )
    starts = F.sort_array(F.flatten(zip_with_next(by_hash, get_duplicate_starts)))
    span_lengths = zip_with_next(
        starts,
        lambda start, next_start: F.least(next_start - start, F.lit(WINDOW_WORDS)),
    )
    n_covered = F.aggregate(
        span_lengths, F.lit(WINDOW_WORDS).cast("long"), lambda acc, length: acc + length
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_covered
    ).otherwise(0)
