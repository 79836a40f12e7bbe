"""Extract two separate feature views of a document: text content and page metadata."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.llm.batches import slice_batches, mix64, get_utf8_texts
from netlens.llm.documents import KEY_COLUMNS, KEY_SCHEMA, select_with_key
from netlens.llm.groups import salted_join
from netlens.llm.text import text_or_empty
from netlens.llm.urls import host_name, registered_domain, url_host, url_path
from netlens.workspace import write_through

# Character classes whose relative frequency in a text is used as a feature.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&@^~",
    "|/\\<>=_+",
    "()[]{}",
    "\n",
)
STATISTICS = len(CHARACTER_CLASSES) + 7
TRIGRAM_SLOTS = 64
METADATA_SLOTS = 256
CONTENT_FEATURES = STATISTICS + 1 + TRIGRAM_SLOTS

# Trigram count at which a text's trigram features get an evidence weight of 0.5.
_EVIDENCE_HALF_SATURATION = 100
_BLOCK_BYTES = 2**16
_BYTE_CLASS_TABLE = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in CHARACTER_CLASSES],
    np.int64,
)
_FEATURE_SCHEMA = (
    f"{KEY_SCHEMA}, lang string, source string, n_chars long, content array<float>"
)


def extract_features(docs: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """Materialise each row's key with its ``content`` and ``metadata`` features.

    ``content`` holds whole-text statistics and the output of ``hash_trigram_features``, and is null if the text has no
    words. ``metadata`` holds the hash slots of the source, language, declared length and URL components, with null
    treated as its own category. ``urls`` provides ``(doc_id, url)``; if a document has several, the minimum is used.
    """
    metadata_cols = (
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        F.col("n_chars").cast("long"),
    )
    df = select_with_key(docs, *metadata_cols, text_or_empty())
    df = write_through(df.mapInArrow(_add_content_features, _FEATURE_SCHEMA))
    metadata_features = [F.col("source"), F.col("lang"), F.length(F.bin("n_chars"))]
    if urls is not None:
        doc_urls = urls.groupBy("doc_id").agg(F.min("url").alias("url"))
        df = salted_join(df, doc_urls, ["doc_id"], spread_by=["row_hash"], how="left")
        metadata_features += _extract_url_features(F.col("url"))
    slots = (
        F.pmod(F.hash(F.lit(i), feature), METADATA_SLOTS)
        for i, feature in enumerate(metadata_features)
    )
    return write_through(
        df.select(*KEY_COLUMNS, "content", F.array(*slots).alias("metadata"))
    )


def hash_trigram_features(words: list[bytes]) -> list[float]:
    """Return an evidence weight from 0 to 1, followed by a unit-norm byte trigram sketch scaled by that weight.

    Uses signed feature hashing (Weinberger et al., 2009), so dot products of sketches approximate those of the full
    count vectors. Sketch values are quantised to eight bits to keep the stored tables small.
    """
    text_bytes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    counts = np.zeros(2 * TRIGRAM_SLOTS)
    for start in range(0, len(text_bytes) - 2, _BLOCK_BYTES):
        block = text_bytes[start : start + _BLOCK_BYTES + 2].astype(np.uint64)
        hashes = mix64(block[:-2] << 16 | block[1:-1] << 8 | block[2:])
        counts += np.bincount(
            (hashes % len(counts)).astype(np.intp), minlength=len(counts)
        )
    sketch = counts[:TRIGRAM_SLOTS] - counts[TRIGRAM_SLOTS:]
    evidence = counts.sum() / (counts.sum() + _EVIDENCE_HALF_SATURATION)
    return [
        evidence,
        *(
            np.round(sketch * (256 * evidence / max(np.linalg.norm(sketch), 1))) / 256
        ).tolist(),
    ]


def _extract_url_features(url: Column) -> list[Column]:
    host = host_name(url_host(url))
    depth = F.regexp_count(url_path(url), F.lit("/"))
    return [
        host,
        registered_domain(host),
        depth,
        url.startswith("https"),
        url.contains("?"),
    ]


def _add_content_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        content = pa.array(
            map(_extract_content_features, get_utf8_texts(batch)),
            pa.list_(pa.float32()),
        )
        yield batch.drop_columns(["text"]).append_column("content", content)


def _extract_content_features(text: bytes) -> list[float] | None:
    words = text.lower().split()
    if not words:
        return None
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64)
    char_class_counts = _BYTE_CLASS_TABLE @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        *np.sqrt(char_class_counts / len(text)).tolist(),
        math.log(len(words)),
        math.log(word_lengths.sum() / len(words)),
        np.count_nonzero(word_lengths <= 3) / len(words),
        len(word_counts) / len(words),
        (len(set(pairwise(words))) + 1) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        *hash_trigram_features(words),
    ]
