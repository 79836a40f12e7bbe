"""Byte-level BPE: encode texts in overlapping chunks distributed across the cluster, and decode ids to bytes.

A chunk is pre-tokenized without its preceding context, so its first few pre-tokens may be wrong, as may its last
two. However, once two scans share a boundary, they agree from that point on. Adjacent chunks are therefore
stitched two pre-tokens before the end of their overlap, a position that each computes independently; the earlier chunk
checks that its scan has resynchronised by then. If it has not, e.g. within a very long word, the chunks are merged
and scanned again. The ids therefore always match those of a single scan over the whole text.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from netlens.functions.columns import fill_null
from netlens.llm.batches import lengths_to_offsets, slice_batches
from netlens.llm.byte_merges import PACKED_ID_DTYPE, PieceEncoder
from netlens.llm.count_tree import PRE_TOKEN_PATTERN
from netlens.llm.pre_tokens import split_pre_tokens
from netlens.llm.text import count, matches, text_or_empty
from netlens.schemas import extend_schema
from netlens.workspace import observe_metrics, get_shuffle_partitions, write_through

# A span covers one or more consecutive chunks of a row's text, from first_chunk to last_chunk inclusive.
_SPAN_COLUMNS = ("row", "doc_id", "n_chunks", "first_chunk", "last_chunk")
_ROW_COLUMNS = _SPAN_COLUMNS[:3]
# Number of pre-tokens at the end of a chunk that may differ from those of the full text.
_UNSTABLE_PRE_TOKENS = 2
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class ByteBpe:
    """A BPE vocabulary, given as the contents of a rank file, with its split ``pattern`` and chunking settings.

    The pattern must match every character and have no capturing groups or lookbehind, as is true of common patterns.
    Its letter and digit classes follow tiktoken's Unicode version. Special tokens are treated as ordinary text.
    Chunks start every ``chunk_chars`` code points and overlap by ``overlap_chars``; neither setting affects the ids.
    """

    rank_file: bytes
    pattern: str = PRE_TOKEN_PATTERN
    chunk_chars: int = 32_768
    overlap_chars: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.overlap_chars <= self.chunk_chars:
            raise ValueError(
                "the overlap is at least one code point and at most one chunk"
            )
        if regex.compile(self.pattern).groups:
            raise ValueError("the split pattern must not have capturing groups")
        if not self.ranks().keys() >= {bytes([byte]) for byte in range(256)}:
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str, **options: str | int) -> ByteBpe:
        return cls(Path(path).read_bytes(), **options)

    def ranks(self) -> dict[bytes, int]:
        """Map each token to its id, which is also its merge rank."""
        entries = (line.split() for line in self.rank_file.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in entries}

    def own_pieces(
        self, text: str, first_chunk: int, last_chunk: int, n_chunks: int
    ) -> list[str] | None:
        """Return the pre-tokens between a span's stitch points, or None if it cannot be stitched to the next chunk."""
        pre_tokenize = partial(split_pre_tokens, self.pattern)
        pieces = pre_tokenize(text)
        if last_chunk < n_chunks - 1:
            overlap_tail = pre_tokenize(text[-self.overlap_chars :])[
                -_UNSTABLE_PRE_TOKENS:
            ]
            if (
                len(overlap_tail) < _UNSTABLE_PRE_TOKENS
                or pieces[-_UNSTABLE_PRE_TOKENS:] != overlap_tail
            ):
                return None
            del pieces[-_UNSTABLE_PRE_TOKENS:]
        if first_chunk > 0:
            del pieces[
                : len(pre_tokenize(text[: self.overlap_chars])[:-_UNSTABLE_PRE_TOKENS])
            ]
        return pieces


def encode_documents(docs: DataFrame, bpe: ByteBpe, packed: bool = False) -> DataFrame:
    """Encode each row's text, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``n_chunks``.

    The ids are an array or, if ``packed``, little-endian unsigned 32-bit integers that training loaders can memory-map.
    Single-chunk texts need no stitching and are encoded in their input partition; only longer ones are shuffled.

    A null text is treated as empty and has no tokens. Texts are never truncated, though a single pre-token is always
    merged by one task. Rows are encoded independently, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty(),
        F.monotonically_increasing_id().alias("row"),
    )
    is_single_chunk = F.octet_length("text") <= bpe.chunk_chars
    single_chunk_columns = {
        "n_chunks": F.lit(1),
        "first_chunk": F.lit(0),
        "last_chunk": F.lit(0),
    }
    encode = _make_span_encoder(bpe, packed)
    short_docs = encode(texts.filter(is_single_chunk).withColumns(single_chunk_columns))
    spans = _encode_chunks(
        write_through(_split_into_chunks(texts.filter(~is_single_chunk), bpe)),
        encode,
        bpe,
    )

    parts = _collect_in_chunk_order("token_ids")
    token_ids = (
        F.array_join(parts.cast("array<string>"), "").cast("binary")
        if packed
        else F.flatten(parts)
    )
    n_tokens = (
        (F.octet_length("token_ids") / PACKED_ID_DTYPE.itemsize).cast("long")
        if packed
        else count("token_ids")
    )
    encoded = short_docs.select(*_ROW_COLUMNS, "token_ids").union(
        spans.groupBy(*_ROW_COLUMNS).agg(token_ids)
    )
    return encoded.select("doc_id", "token_ids", n_tokens.alias("n_tokens"), "n_chunks")


def decode_documents(
    encoded: DataFrame, bpe: ByteBpe, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode packed or unpacked ``token_ids``, returning the ``keep`` columns, the ``decoded`` bytes and ``text``.

    If the ids begin or end mid-character, U+FFFD replaces the invalid bytes in the text. Both outputs are null for
    null ids, for packed ids whose byte length is not a multiple of four, and if any id is null or unknown. Rows are
    decoded independently and never truncated. Other columns are ignored, and empty input produces empty output.
    """
    id_to_token = {rank: token for token, rank in bpe.ranks().items()}
    vocab = pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "token_ids"):
            yield batch.select(keep).append_column(
                "decoded", _decode_token_ids(_to_list_array(batch["token_ids"]), vocab)
            )

    schema = extend_schema(encoded.select(*keep).schema, decoded=BinaryType())
    decoded = encoded.select(*dict.fromkeys([*keep, "token_ids"])).mapInArrow(
        decode, schema
    )
    return decoded.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _split_into_chunks(texts: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Split texts into one row per chunk. A remainder shorter than the overlap stays in the previous chunk."""
    cores = matches(
        "text", rf"(?s).{{{bpe.chunk_chars}}}(?=.{{{bpe.overlap_chars}}})|.+"
    )

    def append_overlap(core: Column, index: Column) -> Column:
        return F.concat_ws(
            "", core, F.substring(F.get("cores", index + 1), 1, bpe.overlap_chars)
        )

    chunks = F.posexplode(F.transform("cores", append_overlap)).alias(
        "first_chunk", "text"
    )
    chunked = texts.select("row", "doc_id", F.explode(F.array(cores)).alias("cores"))
    chunked = chunked.withColumn("n_chunks", F.size("cores")).select(
        *_ROW_COLUMNS, chunks
    )
    return chunked.withColumn("last_chunk", F.col("first_chunk"))


def _encode_chunks(
    chunks: DataFrame, encode: Callable[[DataFrame], DataFrame], bpe: ByteBpe
) -> DataFrame:
    """Encode all chunks, then merge and re-encode unstitched spans until every boundary is stitched."""
    spans, encoded = chunks, None
    while True:
        repartitioned = spans.repartition(
            get_shuffle_partitions(chunks.sparkSession), "row", "first_chunk"
        )
        attempt, metrics = observe_metrics(
            encode(repartitioned), open=F.count_if(F.isnull("token_ids"))
        )
        attempt = write_through(attempt)
        encoded = attempt if encoded is None else encoded.union(attempt)
        if not metrics.get["open"]:
            return _drop_superseded_spans(encoded)
        spans = _weld(
            encoded.select(*_SPAN_COLUMNS, F.isnotnull("token_ids").alias("stitched")),
            chunks,
            bpe,
        )


def _weld(spans: DataFrame, chunks: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Merge each run of spans that could not be stitched into a single span with its text."""
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("first_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_members = (
        _drop_superseded_spans(spans)
        .withColumn("run", F.count_if("stitched").over(preceding_window))
        .groupBy("row", "run")
        .agg(
            F.sequence(F.min("first_chunk"), F.max("last_chunk")).alias("members"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
        .select("row", "run", F.posexplode("members").alias("place", "first_chunk"))
    )
    trimmed_text = F.substr(
        "text", F.when(F.col("place") > 0, bpe.overlap_chars + 1).otherwise(1)
    )
    runs = (
        chunks.join(run_members, ["row", "first_chunk"])
        .withColumn("text", trimmed_text)
        .groupBy(*_ROW_COLUMNS, "run")
    )
    bounds = F.min("first_chunk").alias("first_chunk"), F.max("last_chunk").alias(
        "last_chunk"
    )
    return runs.agg(
        F.array_join(_collect_in_chunk_order("text"), "").alias("text"), *bounds
    )


def _drop_superseded_spans(spans: DataFrame) -> DataFrame:
    """Drop spans that have been replaced by a merged span."""
    window = Window.partitionBy("row").orderBy("first_chunk", F.desc("last_chunk"))
    last_covered_chunk = fill_null(
        F.max("last_chunk").over(window.rowsBetween(Window.unboundedPreceding, -1)), -1
    )
    return spans.withColumn("reached", last_covered_chunk).filter(
        "last_chunk > reached"
    )


def _collect_in_chunk_order(name: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("first_chunk", name)))[name]


def _make_span_encoder(bpe: ByteBpe, packed: bool) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that encodes spans to ``token_ids``, which is null for spans that could not be stitched."""
    encoder = PieceEncoder(bpe.ranks())
    ids_type = "binary" if packed else "array<int>"

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            columns = (
                batch[name].to_pylist()
                for name in ("text", "first_chunk", "last_chunk", "n_chunks")
            )
            span_pieces = list(map(bpe.own_pieces, *columns))
            unstitched = np.array([pieces is None for pieces in span_pieces])
            ids = pa.array(
                encoder.encode([pieces or [] for pieces in span_pieces]),
                pa.binary(),
                mask=unstitched,
            )
            yield batch.select(_SPAN_COLUMNS).append_column(
                "token_ids", ids if packed else _to_list_array(ids)
            )

    schema = f"row long, doc_id long, n_chunks int, first_chunk int, last_chunk int, token_ids {ids_type}"
    return lambda spans: spans.select(*_SPAN_COLUMNS, "text").mapInArrow(encode, schema)


def _to_list_array(ids: pa.Array) -> pa.ListArray:
    if pa.types.is_list(ids.type):
        return ids
    rows = (
        None if row is None or len(row) % 4 else np.frombuffer(row, "<i4")
        for row in ids.to_pylist()
    )
    return pa.array(rows, pa.list_(pa.int32()))


def _decode_token_ids(id_lists: pa.ListArray, vocab: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    token_bytes = vocab.take(pa.array(ids, mask=(ids < 0) | (ids >= len(vocab))))
    offsets = pa.array(
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()), pa.int32()
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
    )
