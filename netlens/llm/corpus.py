"""Schemas, readers and joins for the tables in a corpus folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm.documents import CONTENT_COLUMNS
from netlens.llm.groups import salted_join
from netlens.llm.urls import url_path
from netlens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "edits": "doc_id long, edit_no long, start long, end long, replacement string",
    "embeddings": "vec_id long, embedding array<double>",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", *CONTENT_COLUMNS)
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

# The last segment of a page's URL path is its document id, as in /en/18815.html.
_DOC_ID_PATH_PATTERN = r"/([0-9]+)(?:\.html|/)?\z"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"give the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


def extract_document_urls(pages: DataFrame) -> DataFrame:
    """Return distinct ``(doc_id, url)`` pairs for pages whose URL path ends in a document id."""
    doc_id = F.regexp_extract(url_path("url"), _DOC_ID_PATH_PATTERN, 1).try_cast("long")
    return pages.select(doc_id.alias("doc_id"), "url").dropna().distinct()


def get_page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(url, bad)`` for pages of labelled documents. ``bad`` is true if any label is toxic or low quality."""
    is_bad = F.col("quality").eqNullSafe(0) | F.col("toxic").eqNullSafe(1)
    doc_labels = (
        labels.dropna(how="all", subset=["quality", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    return salted_join(
        extract_document_urls(pages), doc_labels, ["doc_id"], spread_by=["url"]
    ).select("url", "bad")
