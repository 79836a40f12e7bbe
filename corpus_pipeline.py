"""Turn raw documents into training tokens: filter, deduplicate, mix and tokenize.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last return the columns
of ``documents``; any other columns are dropped, regardless of name. Every stage processes texts of any length without
truncation, accepts nulls in every column and duplicate rows, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm.corpus import (
    DOCUMENT_COLUMNS,
    PIECE_MODEL,
    extract_document_urls,
    read_corpus,
    get_tokenizer_path,
)
from netlens.llm.documents import filter_by_report
from netlens.llm.line_dedup import dedup_lines
from netlens.llm.minhash import MinHash
from netlens.llm.near_dedup import find_near_duplicates
from netlens.llm.pieces import encode_nbest, load_vocabulary
from netlens.llm.quality_classifier import classify_quality
from netlens.llm.source_mix import MixPlan, assign_cyclic_weights, plan_mix
from netlens.workspace import write_through


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents the co-trained classifier rates at least as likely good as bad. Drop those with no words."""
    urls = extract_document_urls(read_corpus(spark, sf_dir, "pages"))
    return filter_by_report(
        docs, classify_quality(docs, read_corpus(spark, sf_dir, "labels"), urls)
    ).select(*DOCUMENT_COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by at least three documents, keeping each in the document with the highest id.

    ``n_chars`` is recomputed for the changed documents. No rows are dropped.
    """
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return dedup_lines(docs).withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest id. Texts with no words are not clustered.

    Texts match when they share 80% of their five-word shingles, which allows about one changed word in fifty.
    Copies with more changes are kept; ``MinHash(shingle_words=2)`` would also match those with one in twenty.
    """
    report = find_near_duplicates(docs, MinHash(shingle_words=5, percent=80))
    return filter_by_report(
        docs, report.filter("first_of_group"), distinct=True
    ).select(*DOCUMENT_COLUMNS)


def _build_mix_plan(docs: DataFrame) -> MixPlan:
    return plan_mix(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_epochs=2
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 1.5 times the total word count, with weights 5, 2 and 1 assigned to the sources round-robin.

    A document is emitted in full each time it is sampled: at most twice, and never if it has no words.
    """
    return _build_mix_plan(docs).documents(docs).select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute each row's four best SentencePiece segmentations and check that the best decodes to its text."""
    return encode_nbest(
        docs, load_vocabulary(get_tokenizer_path(PIECE_MODEL)), n_best=4
    ).drop("row_hash")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_common_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, order_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory.

    Stages pass on only the columns of ``documents``. If ``order_path`` is set, each row's position in the training
    stream is written there as ``(doc_id, row_hash, epoch, slot, slot_offset)``.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        if stage is mix_sources and order_path is not None:
            _build_mix_plan(docs).order().write.parquet(order_path)
        docs = write_through(stage(spark, docs, sf_dir))
    return docs
