"""Compare chunked encoding with tiktoken's single-pass encoding of the full text. All texts are synthetic."""

import base64
import hashlib
import struct
from collections import Counter
from dataclasses import replace
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from netlens.llm import queries
from netlens.llm.byte_bpe import ByteBpe, decode_documents, encode_documents
from netlens.llm.byte_merges import PieceEncoder, merge_bytes, merge_in_windows
from netlens.llm.corpus import MULTILINGUAL_BYTE_RANKS, get_tokenizer_path
from tests.llm.corpora import (
    Doc,
    create_test_df,
    edge_case_documents,
    generate_text,
    count_rows,
    sha256,
)
from tests.support import to_multiset, to_mapping, read_rows

# The published split pattern for the rank files, and one that splits numbers every three digits like newer vocabularies.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
THREE_DIGIT_PATTERN = (
    r"""\p{N}{1,3}| ?\p{L}+| ?[^\s\p{L}\p{N}]+|\s*[\r\n]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "'",
    "'s",
    "'ll",
    "l",
    "re",
    "the",
    "É",
    "7",
    "½",
    "!",
    "😀",
    "夜",
]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load(get_tokenizer_path(MULTILINGUAL_BYTE_RANKS))


def reference_encoder(ranks, pattern=GPT2_PATTERN):
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_reference_encoding(spark, docs, bpe, pattern=GPT2_PATTERN):
    encode = reference_encoder(bpe.ranks(), pattern)
    encoded_df = encode_documents(create_test_df(spark, docs), bpe)
    expected = Counter(
        (doc.doc_id, tuple(ids := encode(doc.text or "")), len(ids), doc.text or "")
        for doc in docs
    )
    assert (
        to_multiset(
            decode_documents(encoded_df, bpe, ["doc_id", "token_ids", "n_tokens"]).drop(
                "decoded"
            )
        )
        == expected
    )


def test_edge_case_documents_match_reference_and_round_trip(spark, bpe):
    assert_matches_reference_encoding(
        spark,
        [*edge_case_documents(), *[Doc(1, "a😀 " * 30_000 + "<|endoftext|>")] * 2],
        bpe,
    )


@pytest.mark.parametrize(
    ("chunk_chars", "overlap_chars"), [(1, 1), (4, 4), (7, 3), (40, 16)]
)
def test_chunk_boundaries_do_not_change_token_ids(
    spark, bpe, chunk_chars, overlap_chars
):
    docs = [
        Doc(seed, "".join(Random(seed).choices(FRAGMENTS, k=seed)))
        for seed in range(150)
    ]
    assert_matches_reference_encoding(
        spark, docs, replace(bpe, chunk_chars=chunk_chars, overlap_chars=overlap_chars)
    )


def test_misaligned_chunks_with_consistent_overlaps_match_reference(spark, bpe):
    docs = [
        Doc(offset, "x" * offset + "1234567890" * 6 + " end \n   \n" + " " * 30 + "z")
        for offset in range(4)
    ]
    three_digit_bpe = replace(
        bpe, pattern=THREE_DIGIT_PATTERN, chunk_chars=12, overlap_chars=9
    )
    assert_matches_reference_encoding(spark, docs, three_digit_bpe, THREE_DIGIT_PATTERN)


def test_character_classes_match_reference(bpe):
    """The vocabulary merges a letter, digit or tab with any following byte, so the token ids reveal every split."""
    tokens = [bytes([byte]) for byte in range(256)] + [
        bytes([prefix, byte]) for prefix in b"a1\t" for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    characters = [
        chr(code)
        for code in (*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE1000))
    ]
    for prefix in "a1\t":
        text = "".join(f"{prefix}{character}\n" for character in characters)
        expected = reference_encoder(ranks)(text)
        assert PieceEncoder(ranks).encode([bpe.own_pieces(text, 0, 0, 1)]) == [
            struct.pack(f"<{len(expected)}I", *expected)
        ]


def test_recently_assigned_code_points_encode_consistently_across_chunks(spark, bpe):
    code_points = [*range(0x10000, 0x20000, 53), *range(0x30000, 0x40000, 499)]
    docs = [
        Doc(code, f"it{chr(code)}'s 1{chr(code)}'ll {chr(code)}.")
        for code in code_points
    ]
    assert_matches_reference_encoding(
        spark, docs, replace(bpe, chunk_chars=9, overlap_chars=6)
    )


def test_prose_chunks_are_concatenated_without_boundary_repair(spark, bpe, monkeypatch):
    monkeypatch.delattr("netlens.llm.byte_bpe._weld")
    text = generate_text(1, 20_000)
    encoded_df = encode_documents(
        create_test_df(spark, [Doc(1, text), Doc(2, "short")]),
        replace(bpe, chunk_chars=1000),
    )
    assert to_mapping(encoded_df, "doc_id", "n_chunks") == {
        1: (len(text) - bpe.overlap_chars) // 1000 + 1,
        2: 1,
    }


@settings(max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=6, max_size=90),
    st.data(),
)
def test_windowed_merge_matches_full_merge_for_any_ranks(merges, piece, data):
    tokens = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    expected = [tokens[rank] for rank in reference_encoder(ranks, ".+")(piece)]
    assert merge_bytes(piece.encode(), ranks) == expected
    assert (
        merge_in_windows(piece.encode(), ranks, data.draw(st.integers(1, 9)))
        == expected
    )


@settings(max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=40)),
)
def test_batch_encoding_matches_per_piece_encoding(merges, pieces):
    tokens = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    expected = reference_encoder(ranks, "[ab]+")(" ".join(pieces))
    assert PieceEncoder(ranks).encode([pieces, []]) == [
        struct.pack(f"<{len(expected)}I", *expected),
        b"",
    ]


def test_decoding_concatenates_bytes_and_returns_null_for_unknown_ids(spark, bpe):
    first, second = (bpe.ranks()[bytes([byte])] for byte in "é".encode())
    id_lists = [[first, second], [first], [], None, [first, None], [-1], [10**6]]
    df = create_test_df(spark, enumerate(id_lists), "number int, token_ids array<int>")
    decoded_df = decode_documents(df, bpe, ["number"])
    nulls = dict.fromkeys(range(3, 7))
    assert to_mapping(decoded_df, "number", "decoded") == {
        0: "é".encode(),
        1: b"\xc3",
        2: b"",
        **nulls,
    }
    assert to_mapping(decoded_df, "number", "text") == {
        0: "é",
        1: "\ufffd",
        2: "",
        **nulls,
    }

    packed_ids = [struct.pack("<2I", first, second), b"", None, b"odd", b"\xff" * 4]
    decoded_df = decode_documents(
        create_test_df(spark, enumerate(packed_ids), "doc_id long, token_ids binary"),
        bpe,
    )
    assert to_mapping(decoded_df, "doc_id", "text") == {
        0: "é",
        1: "",
        2: None,
        3: None,
        4: None,
    }


def test_empty_input_returns_no_rows(spark, bpe):
    assert not count_rows(
        decode_documents(encode_documents(create_test_df(spark, []), bpe), bpe),
        "doc_id",
        "text",
    )


def test_rejects_invalid_settings(bpe):
    for overrides in ({"overlap_chars": 0}, {"chunk_chars": 9}, {"pattern": "(.)"}):
        with pytest.raises(ValueError):
            replace(bpe, **overrides)
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe(base64.b64encode(b"a") + b" 0\n")


def test_byte_tokens_query_digests_match_reference(spark, sample_data, bpe):
    encode = reference_encoder(bpe.ranks())
    expected = Counter()
    for doc in read_rows(sample_data, "documents"):
        ids = encode(doc["text"])
        digest = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        expected[doc["doc_id"], len(ids), digest, sha256(doc["text"])] += 1
    assert (
        to_multiset(queries.byte_tokens(spark, sample_data).drop("n_chunks"))
        == expected
    )
