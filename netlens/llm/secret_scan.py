"""Detect credentials in text and link their related parts, using only native Spark expressions.

A username, server address or random-looking string is inconclusive alone, but together they can form a credential.
These *weak* candidates are reported only near a complementary part. *Strong* candidates are always reported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.columns import any_of
from netlens.llm.documents import KEY_COLUMNS, attach, select_with_key
from netlens.llm.groups import integer_divide
from netlens.llm.text import matches, text_or_empty
from netlens.workspace import write_through

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A rule that selects the leftmost non-overlapping matches of ``pattern``, then filters by ``must_contain``.

    The pattern must not match the empty string.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    must_contain: str | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_KEY_CHARACTER = r"[A-Za-z0-9+/_.=-]"
_ANY_VALUE = r"""[^\s"',;]+"""
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9.-]{0,251}[A-Za-z0-9])?(?::[0-9]{1,5})?"

# Patterns for credential parts. Spans with the same start offset are listed in this order.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}({_KEY_CHARACTER}+)",
        strong=True,
        must_contain=rf"""^[^:=]*[:=]\x20*["']?{_KEY_CHARACTER}{{8}}""",
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{12,}", strong=True),
    Detector("hex", SECRET, r"[0-9a-f]{32,}", strong=True),
    Detector(
        "password",
        SECRET,
        rf"(?i)pass(?:word|wd){_ASSIGNMENT_PATTERN}(?!{_KEY_CHARACTER}{{8}}){_ANY_VALUE}"
        rf"|(?:passphrase|pwd|(?:secret|secret_?access|private)_?key){_ASSIGNMENT_PATTERN}{_ANY_VALUE}",
    ),
    Detector(
        "opaque",
        SECRET,
        rf"(?<!{_KEY_CHARACTER})(?=[A-Za-z0-9+/]{{24}})"
        r"(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]+={0,2}",
    ),
    Detector("url_login", SECRET, r"(?<=://)[^\s:/@]+:[^\s/@]+(?=@)"),
    Detector(
        "user",
        IDENTIFIER,
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|app)_?id){_ASSIGNMENT_PATTERN}{_ANY_VALUE}",
    ),
    Detector(
        "url",
        ENDPOINT,
        rf"(?<![A-Za-z])[A-Za-z][A-Za-z0-9+]{{1,15}}://(?:[^\s/@]+@)?{_HOST}",
    ),
    Detector(
        "server",
        ENDPOINT,
        rf"(?i)(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w+://){_HOST}",
    ),
)

# An empty line, a "[section]" heading or a "---" line starts a new scope.
_SCOPE_BOUNDARY = Detector(
    "scope", "scope", r"\n[\x20\t]*+(?:\[[^\]\n]+\]|---)?[\x20\t\r]*(?=\n)"
)


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 200
) -> DataFrame:
    """Add a ``spans`` column, an array of ``(kind, start, end, role, strong, linked_to)`` sorted by start offset.

    Each span covers a full match, with zero-based, end-exclusive code point offsets. Spans of different kinds may
    overlap. ``linked_to`` lists the complementary roles in the same scope and within ``reach`` code points: a secret
    links to an identifier or an endpoint. Weak candidates with no links are dropped.

    Null and empty texts have no spans, and long texts are never truncated. Duplicate rows and rows with duplicate or
    null ids each get the spans of their own text. An existing ``spans`` column is replaced and all other columns are
    preserved. Empty input returns an empty DataFrame.
    """
    if reach < 1:
        raise ValueError("reach is at least one code point")
    candidates = write_through(_locate_candidates(docs, detectors))
    findings = _link(candidates, reach).filter(
        F.col("strong") | (F.size("linked_to") > 0)
    )
    span = F.struct("kind", "start", "end", "role", "strong", "linked_to").alias("span")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "detector", span)))[
        "span"
    ]
    spans_by_doc = (
        findings.groupBy("document")
        .agg(sorted_spans.alias("spans"))
        .select("document.*", "spans")
    )
    return attach(docs, spans_by_doc).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _locate_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return every candidate match with its offsets and scope.

    Spark does not expose the offset of each match, so offsets are a running sum of match and gap lengths. Every link
    requires a secret, so texts without one are not scanned for scope boundaries or the remaining weak candidates.
    """
    primary_detectors = [
        detector for detector in detectors if detector.strong or detector.role == SECRET
    ]
    context_detectors = [
        detector for detector in detectors if detector not in primary_detectors
    ] + [_SCOPE_BOUNDARY]
    match_cols = {
        detector: f"matches_{index}"
        for index, detector in enumerate((*detectors, _SCOPE_BOUNDARY))
    }
    has_secret = any_of(
        F.size(match_cols[detector]) > 0
        for detector in detectors
        if detector.role == SECRET
    )
    matched = (
        select_with_key(docs, text_or_empty())
        .withColumns(
            {match_cols[d]: matches("text", d.pattern) for d in primary_detectors}
        )
        .withColumns(
            {
                match_cols[d]: F.when(has_secret, matches("text", d.pattern))
                for d in context_detectors
            }
        )
    )
    match_structs = F.concat(
        *(
            _match_and_gap_lengths(detector, index, name)
            for index, (detector, name) in enumerate(match_cols.items())
        )
    )
    match_lengths = matched.select(
        F.struct(*KEY_COLUMNS).alias("document"),
        F.posexplode(match_structs).alias("ordinal", "step"),
    )
    match_lengths = match_lengths.select("document", "ordinal", "step.*").distinct()

    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("document", "detector").orderBy("ordinal")
    )
    is_boundary = F.col("role") == _SCOPE_BOUNDARY.role
    return (
        match_lengths.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "scope",
            F.count_if(is_boundary).over(
                Window.partitionBy("document").orderBy("start")
            ),
        )
        .filter(F.col("accepted") & ~is_boundary)
        .select(
            "document", "scope", "detector", "kind", "role", "strong", "start", "end"
        )
    )


def _match_and_gap_lengths(
    detector: Detector, detector_index: int, match_col: str
) -> Column:
    """Return a struct for each match in ``match_col`` with its length and the gap since the previous match."""

    def build_match_struct(gap: Column, match: Column) -> Column:
        return F.struct(
            F.lit(detector_index).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.role).alias("role"),
            F.lit(detector.strong).alias("strong"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            (
                match.rlike(detector.must_contain)
                if detector.must_contain
                else F.lit(True)
            ).alias("accepted"),
        )

    gaps = F.slice(F.split("text", detector.pattern), 1, F.size(match_col))
    return F.when(
        F.size(match_col) > 0, F.zip_with(gaps, match_col, build_match_struct)
    ).otherwise(F.array())


def _link(candidates: DataFrame, reach: int) -> DataFrame:
    """Add ``linked_to`` using a range join on bins of ``reach`` code points.

    Candidates with the same role and bin are first merged into one covering interval, which avoids a pairwise join
    on dense texts. The result is exact: a search window is wider than a bin, so it cannot fall between merged spans.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(integer_divide(start, reach), integer_divide(end, reach))
        )

    start = F.col("start")
    end = F.col("end")
    role = F.col("role")
    other_role = F.col("other_role")
    merged_intervals = (
        candidates.withColumn("cell", explode_bins(start, end))
        .groupBy("document", "scope", "cell", role.alias("other_role"))
        .agg(F.min(start).alias("other_start"), F.max(end).alias("other_end"))
    )
    is_near = (F.col("other_start") <= end + reach) & (
        F.col("other_end") >= start - reach
    )
    is_complementary = (role == SECRET) != (other_role == SECRET)
    return (
        candidates.withColumn("cell", explode_bins(start - reach, end + reach))
        .join(merged_intervals, ["document", "scope", "cell"])
        .groupBy(*candidates.columns)
        .agg(
            F.sort_array(
                F.collect_set(F.when(is_near & is_complementary, other_role))
            ).alias("linked_to")
        )
    )
