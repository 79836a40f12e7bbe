"""Predefined queries, each applying one operator to the full tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm import filter_audit, whitening
from netlens.llm.byte_bpe import ByteBpe, decode_documents, encode_documents
from netlens.llm.corpus import (
    BYTE_RANKS,
    MULTILINGUAL_BYTE_RANKS,
    PIECE_MODEL,
    extract_document_urls,
    get_page_labels,
    read_corpus,
    get_tokenizer_path,
)
from netlens.llm.exact_dedup import find_exact_duplicates
from netlens.llm.line_dedup import dedup_lines
from netlens.llm.minhash import MinHash
from netlens.llm.near_dedup import find_near_duplicates
from netlens.llm.pieces import encode_nbest, load_vocabulary
from netlens.llm.quality_classifier import classify_quality
from netlens.llm.quality_rules import BASE_RULES, apply_quality_rules
from netlens.llm.secret_scan import DETECTORS, scan_secrets
from netlens.llm.source_mix import assign_cyclic_weights, plan_mix
from netlens.llm.text import count, text_or_empty
from netlens.llm.token_counts import (
    TokenCounter,
    apply_edits,
    build_count_trees,
    with_edits,
)
from netlens.llm.url_filter import UrlRule, filter_urls
from netlens.operators.parsing import add_columns_with_pushdown_barrier
from netlens.sources import files
from netlens.sources.tables import table_path
from netlens.workspace import write_through

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong span counts by kind, a hash of those spans, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", formatted)

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    strong_spans = F.filter("spans", lambda span: span["strong"])
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            count(filter_by_kind(detector.kind)).alias(f"n_{detector.kind}")
            for detector in DETECTORS
            if detector.strong
        ),
        F.sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (count("spans") - count(strong_spans)).alias("n_linked"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's matching URL rule and verdict, falling back to host reputation if no rule matches."""
    pages = read_corpus(spark, data_dir, "pages")
    return filter_urls(
        pages, get_page_labels(pages, read_corpus(spark, data_dir, "labels")), URL_RULES
    )


def nbest_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations and whether the best one decodes to the original text."""
    vocabulary = load_vocabulary(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return encode_nbest(read_corpus(spark, data_dir), vocabulary, n_best=4).drop(
        "row_hash"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the number of words sampled from it.

    The mix targets 1.5 times the corpus size. Source weights cycle through 5, 2 and 1, with at most two epochs each.
    """
    docs = read_corpus(spark, data_dir)
    report = plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2
    ).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    edits: Column | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's original ``n_tokens``, its token count after edits, and the re-encoding cost.

    Edits come from the per-row ``edits`` expression if given, otherwise from the ``edits`` table if it exists.
    """
    counter = TokenCounter.load(get_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    trees = build_count_trees(read_corpus(spark, data_dir), counter).withColumn(
        "edits", F.lit(edits)
    )
    if edits is None and files.exists(spark, table_path(data_dir, "edits")):
        trees = with_edits(trees, read_corpus(spark, data_dir, "edits"))
    return apply_edits(trees, counter).select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        "n_edits",
        F.col("n_tokens").alias("n_tokens_edited"),
        F.length("text").cast("long").alias("n_chars_edited"),
        "reencoded_chars",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component, at 80% two-word shingle similarity."""
    report = find_near_duplicates(
        read_corpus(spark, data_dir), MinHash(shingle_words=2, percent=80)
    )
    return report.select("doc_id", "n_shingles", "component_id", "kept")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails a base rule, and whether it and its source pass all rules."""
    return apply_quality_rules(read_corpus(spark, data_dir), host="source").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", F.lit(list(BASE_RULES))).alias("base_failed"),
        "kept",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
        "host_rejected",
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents and return each document's line counts and remaining text hash."""
    kept_sha256 = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return dedup_lines(read_corpus(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", kept_sha256
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, metadata and combined quality probabilities, and whether it is kept."""
    docs, labels, pages = (
        read_corpus(spark, data_dir, name) for name in ("documents", "labels", "pages")
    )
    return classify_quality(docs, labels, extract_document_urls(pages)).drop("row_hash")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained copy and size of each document's duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).drop("row_hash")


def byte_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its token ids and decoded text."""
    bpe = ByteBpe.load(get_tokenizer_path(MULTILINGUAL_BYTE_RANKS, tokenizer_dir))
    encoded = encode_documents(read_corpus(spark, data_dir), bpe, packed=True)
    return decode_documents(encoded, bpe, keep=encoded.columns).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitened value and fit metrics for each valid embedding and each of the top 16 components.

    Values are first quantised to multiples of 1/64, so vectors that differ only by noise count once in the fit. ``n``
    is the number of distinct quantised vectors, and ``deviation`` is n^2 times the squared distance from their mean.
    """
    quantised = whitening.quantise("embedding", steps=64, offset=1_000_000)
    valid_df = add_columns_with_pushdown_barrier(
        read_corpus(spark, data_dir, "embeddings"), x=quantised
    ).filter(whitening.is_valid_vector("x"))
    distinct_df = write_through(valid_df.select("x").distinct())
    model = whitening.fit_whitening(distinct_df, "x", n_components=16)
    sums = whitening.dimension_sums(
        distinct_df.filter(F.size("x") == len(model.mean)), "x", "decimal(28, 0)"
    )
    deviation = whitening.scaled_squared_distance("x", model.n, list(map(int, sums)))
    whitened_df = valid_df.select(
        "vec_id", deviation.alias("deviation"), model.whitened("x").alias("vector")
    )
    return whitened_df.select(
        "*", F.posexplode("vector").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(model.identity_error(distinct_df, "x")).alias("identity_error"),
    )


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents kept and removed, and labelled documents lost, per language, filter order and step.

    The five filters reject short texts (A), repetitive texts (B), excessive uppercase (C), symbols (D) and duplicates
    after the first occurrence (E).
    """
    conditions = {
        "A": filter_audit.is_short(least_words=100),
        "B": filter_audit.is_repetitive(least_distinct_percent=80),
        "C": filter_audit.has_excessive_uppercase(most_capitals_percent=10),
        "D": filter_audit.has_symbols(),
    }
    failures = filter_audit.find_filter_failures(
        read_corpus(spark, data_dir), conditions, copies="E", part="lang"
    )
    labelled = filter_audit.with_labels(
        failures, read_corpus(spark, data_dir, "labels")
    )
    return filter_audit.audit_filter_orders(
        labelled, [*conditions, "E"], {"good_lost": "good", "toxic_lost": "toxic"}
    )
