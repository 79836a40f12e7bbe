"""Encode texts as their N-best SentencePiece segmentations, and decode piece ids back to text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName
from netlens.llm.batches import (
    ddl_to_arrow_schema,
    lengths_to_offsets,
    slice_batches,
    iter_slice_ranges,
    get_utf8_texts,
)
from netlens.llm.documents import KEY_COLUMNS, KEY_SCHEMA, select_with_key
from netlens.llm.long_words import LongWord, Segmentation
from netlens.llm.piece_lattice import INFINITE_COST, SCORE_UNIT, Lattice, Vocabulary
from netlens.llm.text import text_or_empty

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Log-probability penalty for byte-fallback pieces, relative to the rarest text piece.
_BYTE_PENALTY = 10
# SentencePiece does not allow this character in a piece, so no merge can cross it.
_BARRIER = b"\0"
_MERGE_BATCH_WORDS = 16
# Larger text batches deduplicate more words. A lattice takes a few hundred times the memory of its input words.
_TEXT_BYTES = 8 * 2**20
_LATTICE_BYTES = 2**16
_LONG_WORD_BYTES = 2**10
_ENCODED_SCHEMA = f"""
    {KEY_SCHEMA}, piece_ids array<int>, n_pieces long, score double,
    alternatives array<struct<score: double, changes: array<struct<at: int, replaces: int, piece_ids: array<int>>>>>,
    round_trip boolean
"""

# A segmentation of a text, stored as its score and its edits to the best segmentation.
_ScoredEdits = tuple[int, list[tuple]]


def load_vocabulary(model_file: str, follow_merges: bool = True) -> Vocabulary:
    """Load a SentencePiece model, which must have byte fallback, split on spaces and leave text unnormalised.

    A unigram model's scores are log probabilities. A BPE model only ranks its pieces, so their probabilities are
    derived from Zipf's law. With ``follow_merges``, pieces produced by the BPE merges have zero cost: the best
    segmentation scores 0 and matches the model's own encoding, and alternatives are ranked by the pieces they
    substitute. Otherwise it is treated as a unigram model, whose best segmentation differs from BPE for many words.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    byte_piece_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = "A  \N{LATIN SMALL LIGATURE FI}"
    if not all(map(model.is_byte, byte_piece_ids)) or model.normalize(
        probe
    ) != f" {probe}".replace(" ", _SPACE_MARK):
        raise ValueError(f"{model_file} cannot spell every text exactly")

    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    is_text = np.array(
        [not any(check(piece_id) for check in special_checks) for piece_id in ids]
    )
    pieces = [
        model.id_to_piece(i).replace(_SPACE_MARK, " ").encode() if is_text[i] else b""
        for i in ids
    ]
    if any(b" " in piece.lstrip(b" ") for piece in pieces):
        raise ValueError(f"{model_file} has pieces that span words")
    for byte, piece_id in enumerate(byte_piece_ids):
        pieces[piece_id] = bytes([byte])

    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    is_bpe = np.array_equal(scores, np.round(scores))
    if is_bpe:
        frequencies = 1 / np.arange(1, is_text.sum() + 1)
        scores[is_text] = np.log(frequencies / frequencies.sum())
    scores[byte_piece_ids] = scores[is_text].min() - _BYTE_PENALTY
    vocabulary = Vocabulary.of(pieces, scores, byte_piece_ids)
    return (
        replace(vocabulary, merge=partial(_merge_words, model))
        if is_bpe and follow_merges
        else vocabulary
    )


def encode_nbest(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Return each row's best segmentation (``piece_ids``, ``n_pieces``, ``score``) and next-best ``alternatives``.

    The ``n_best`` segmentations are exact over the whole text and ordered by descending log probability, with
    deterministic tie-breaking. They differ in only a few words, so each alternative stores just its edits to the best
    one; use ``segmentation`` to expand it. ``round_trip`` is true if the ids decode to the input. No shuffle is needed.

    Null or empty texts have no pieces or alternatives, and short texts may have fewer alternatives than requested.
    Texts can be any length, with or without spaces; long runs with no safe split point, such as repeated dashes, are
    processed in windows. Rows are encoded independently regardless of id, and other columns are ignored. Empty input
    gives an empty result. A literal U+2581, which the model would treat as a space, is encoded with byte fallback.
    """
    if n_best < 1:
        raise ValueError("n_best counts the best segmentation too")
    schema = ddl_to_arrow_schema(_ENCODED_SCHEMA)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _TEXT_BYTES):
            encoded = _segment(vocabulary, get_utf8_texts(batch), n_best)
            round_trip = pc.equal(
                _decode_piece_ids(vocabulary, encoded["piece_ids"]),
                batch["text"].cast(pa.binary()),
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in KEY_COLUMNS},
                    **encoded,
                    "round_trip": round_trip,
                },
                schema,
            )

    return select_with_key(docs, text_or_empty()).mapInArrow(
        encode_batches, _ENCODED_SCHEMA
    )


def segmentation(rank: int) -> Column:
    """Return the full piece ids of an encoded row's segmentation at zero-based ``rank``, or null if there is none."""
    if rank == 0:
        return F.col("piece_ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["at"] + edit["replaces"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["at"]), edit["piece_ids"], suffix)

    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 1)["changes"]), "piece_ids", apply_edit
    )


def decode(piece_ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. A null array decodes to null.

    Null, unknown and control ids are skipped, and invalid UTF-8 bytes become the replacement character.
    """

    @F.arrow_udf("binary")
    def decode_to_bytes(ids: pa.Array) -> pa.Array:
        chunks = (
            _decode_piece_ids(vocabulary, batch["ids"])
            for batch in slice_batches([pa.record_batch({"ids": ids})], "ids")
        )
        return pa.concat_arrays([pa.array([], pa.binary()), *chunks])

    return F.make_valid_utf8(decode_to_bytes(piece_ids).cast("string"))


def _merge_words(
    model: sentencepiece.SentencePieceProcessor, words: list[bytes]
) -> np.ndarray:
    """Return the BPE piece ids of all words, with a barrier after each word.

    The model prepends a space to each chunk, so chunks also start with a barrier and those two pieces are dropped.
    """
    space_mark = _SPACE_MARK.encode()
    batch_size = _MERGE_BATCH_WORDS
    chunks = (
        _BARRIER.join([b"", *words[i : i + batch_size], b""])
        for i in range(0, len(words), batch_size)
    )
    encoded = (
        model.encode(chunk.replace(space_mark, _BARRIER * len(space_mark)))[2:]
        for chunk in chunks
    )
    return np.fromiter(chain.from_iterable(encoded), np.int32)


def _decode_piece_ids(
    vocabulary: Vocabulary, piece_ids: pa.ListArray
) -> pa.BinaryArray:
    ids = piece_ids.flatten().fill_null(-1).to_numpy()
    pieces = vocabulary.spellings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    ).fill_null(b"")
    offsets = lengths_to_offsets(piece_ids.value_lengths().fill_null(0).to_numpy())
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=piece_ids.is_null()), b""
    )
    return pc.replace_substring_regex(texts, "^ ", "", max_replacements=1)


def _split_words(
    vocabulary: Vocabulary, texts: list[bytes]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words and each text's offset into them. Non-empty texts get a leading space.

    Words are split at every boundary that no piece can span: before spaces, but also within Chinese, code or base64.
    """
    prefixed = [b" " + text if text else b"" for text in texts]
    text_offsets = lengths_to_offsets([len(text) for text in prefixed])
    data = b"".join(prefixed)
    byte_values = np.frombuffer(data, np.uint8)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = vocabulary.separates[byte_values[:-1], byte_values[1:]]
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _segment(
    vocabulary: Vocabulary, texts: list[bytes], n_best: int
) -> dict[str, object]:
    """Compute the N-best segmentations of each text and return them as output columns.

    No piece spans two words, so a text's lattice is a chain of word lattices and each distinct word is solved once.
    Alternatives only need to change the ``n_best - 1`` words with the smallest margins, since each of those gives a
    path at least as good as any that changes another word. Only their lattices are kept for the search. Long words
    get the highest ids and are searched separately.
    """
    tokens, text_offsets = _split_words(vocabulary, texts)
    is_long = pc.binary_length(tokens.dictionary).to_numpy() > _LONG_WORD_BYTES
    short_words = tokens.dictionary.filter(~is_long)
    long_nbest = [
        LongWord(vocabulary, word).search(n_best)
        for word in tokens.dictionary.filter(is_long).to_pylist()
    ]
    id_map = (
        np.where(
            is_long, len(short_words) + np.cumsum(is_long), np.cumsum(~is_long)
        ).astype(np.int32)
        - 1
    )
    word_ids = id_map[tokens.indices.to_numpy()]
    word_pieces, word_scores, margins = _find_best_segmentations(
        vocabulary, short_words, [paths[0] for paths in long_nbest]
    )
    best_pieces = word_pieces.take(word_ids)
    piece_offsets = best_pieces.offsets.to_numpy()
    scores = np.diff(lengths_to_offsets(word_scores[word_ids])[text_offsets])

    candidates = [
        first + _k_smallest_indices(margins[word_ids[first:end]], n_best - 1)
        for first, end in pairwise(text_offsets)
    ]
    candidates = [pos[word_ids[pos] < len(short_words)] for pos in candidates]
    candidate_ids = np.unique(word_ids[np.concatenate(candidates)])
    lattice = Lattice(vocabulary, short_words.take(candidate_ids))
    searches = (
        _iter_alternative_segmentations(
            lattice,
            np.searchsorted(candidate_ids, word_ids[pos]),
            piece_offsets[pos] - piece_offsets[first],
            score,
        )
        for pos, first, score in zip(candidates, text_offsets, scores.tolist())
    )
    ranked = [
        [(score, []), *islice(search, n_best - 1)]
        for score, search in zip(scores.tolist(), searches)
    ]
    for pos in np.flatnonzero(word_ids >= len(short_words)):
        text_idx = np.searchsorted(text_offsets, pos, "right") - 1
        start = int(piece_offsets[pos] - piece_offsets[text_offsets[text_idx]])
        ranked[text_idx] = _combine_segmentations(
            ranked[text_idx], long_nbest[word_ids[pos] - len(short_words)], start
        )[:n_best]
    return {
        "piece_ids": pa.ListArray.from_arrays(
            piece_offsets[text_offsets], best_pieces.values
        ),
        "n_pieces": np.diff(piece_offsets[text_offsets]).astype(np.int64),
        "score": scores / SCORE_UNIT,
        "alternatives": [
            [(score / SCORE_UNIT, edits) for score, edits in results[1:]]
            for results in ranked
        ],
    }


def _find_best_segmentations(
    vocabulary: Vocabulary, words: pa.BinaryArray, precomputed: list[Segmentation]
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return the best pieces, score and margin of each word, followed by those of the ``precomputed`` segmentations.

    Lattices are built one small chunk at a time to limit memory use.
    """
    offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
    chunks = [
        words[start:end] for start, end in iter_slice_ranges(offsets, _LATTICE_BYTES)
    ] or [words]
    lattices = (Lattice(vocabulary, chunk) for chunk in chunks)
    results = [
        (lattice.best_pieces, lattice.best_scores, lattice.margins)
        for lattice in lattices
    ]
    pieces, scores, margins = zip(
        *results,
        *(
            (pa.array([seg.pieces]), [seg.score], [INFINITE_COST])
            for seg in precomputed
        ),
    )
    return pa.concat_arrays(pieces), np.concatenate(scores), np.concatenate(margins)


def _k_smallest_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    return np.sort(np.argsort(values, kind="stable")[:k])


def _combine_segmentations(
    ranked: list[_ScoredEdits], word_segmentations: list[Segmentation], start: int
) -> list[_ScoredEdits]:
    """Combine a text's segmentations with those of one more word at piece offset ``start``, sorted best first."""
    best, *alternatives = word_segmentations
    combined = [
        (
            score + alt.score - best.score,
            sorted([*edits, (start, len(best.pieces), alt.pieces)]),
        )
        for score, edits in ranked
        for alt in alternatives
    ]
    return sorted(ranked + combined, key=lambda candidate: -candidate[0])


def _iter_alternative_segmentations(
    lattice: Lattice, words: np.ndarray, starts: np.ndarray, best_score: int
) -> Iterator[_ScoredEdits]:
    """Yield a text's alternative segmentations, best first, changing only ``words`` at piece offsets ``starts``."""
    if not len(words):
        return
    other_words_score = best_score - lattice.best_scores[words].sum().item()
    best_pieces = [lattice.best_pieces[word].as_py() for word in words.tolist()]
    for score, pieces in lattice.search(words):
        if edits := [
            (pos, len(old), new)
            for pos, old, new in zip(starts.tolist(), best_pieces, pieces)
            if new != old
        ]:
            yield other_words_score + score, edits
