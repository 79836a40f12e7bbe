import base64
import random
import tracemalloc
from collections import Counter
from functools import partial
from itertools import accumulate, cycle

import pytest
import sentencepiece
from pyspark.sql import functions as F

from netlens.llm.corpus import PIECE_MODEL, get_tokenizer_path
from netlens.llm.long_words import LongWord
from netlens.llm.piece_lattice import SCORE_UNIT
from netlens.llm.pieces import (
    _segment,
    _split_words,
    decode,
    encode_nbest,
    load_vocabulary,
    segmentation,
)
from tests.llm.corpora import (
    Doc,
    create_test_df,
    edge_case_documents,
    generate_text,
    count_rows,
)
from tests.support import to_dicts, to_mapping, read_rows

N_BEST = 6
FRAGMENTS = [
    "the",
    "information",
    "a",
    " ",
    " ",
    "   ",
    "\n",
    ");\r",
    "é",
    "😀",
    "𠀀",
    "▁",
    "привет",
    "1234",
    "=====",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )


def pieces_with_offsets(ids, vocabulary, offset=0):
    """Return a (start byte offset, piece ID) pair for each piece."""
    return zip(
        accumulate(
            (len(vocabulary.spellings[piece].as_py()) for piece in ids), initial=offset
        ),
        ids,
    )


def path_score(ids, vocabulary, zero_cost_edges, offset=0):
    return sum(
        vocabulary.scores[edge[1]]
        for edge in pieces_with_offsets(ids, vocabulary, offset)
        if edge not in zero_cost_edges
    )


def reference_encode(text, model):
    """Encode the full text with SentencePiece, using byte fallback for literal whitespace markers (U+2581)."""
    marker_byte_ids = cycle(
        model.piece_to_id(f"<0x{byte:02X}>") for byte in "▁".encode()
    )
    placeholder_id = model.piece_to_id("<0x09>")
    return [
        next(marker_byte_ids) if piece == placeholder_id else piece
        for piece in model.encode(text.replace("▁", "\t" * 3))
    ]


def best_scores(text, vocabulary, piece_to_id, zero_cost_edges):
    """Return the top N_BEST segmentation scores, using n-best Viterbi over every character of the full text."""
    text = f" {text}" if text else ""
    top_scores = [[0]]
    for end in range(1, len(text) + 1):
        starts = range(max(end - 16, 0), end)
        edges = [
            (start, [piece_to_id[text[start:end]]])
            for start in starts
            if text[start:end] in piece_to_id
        ]
        if text[end - 1] not in piece_to_id:
            edges.append(
                (end - 1, vocabulary.byte_pieces[list(text[end - 1].encode())].tolist())
            )
        edges = [
            (
                start,
                path_score(
                    ids, vocabulary, zero_cost_edges, len(text[:start].encode())
                ),
            )
            for start, ids in edges
        ]
        top_scores.append(
            sorted(
                (
                    prefix_score + score
                    for start, score in edges
                    for prefix_score in top_scores[start]
                ),
                reverse=True,
            )[:N_BEST]
        )
    return top_scores[-1]


@pytest.mark.parametrize("follow_merges", [True, False])
def test_nbest_segmentations_match_reference_and_round_trip(
    spark, model, follow_merges
):
    vocabulary = load_vocabulary(get_tokenizer_path(PIECE_MODEL), follow_merges)
    piece_to_id = {
        model.id_to_piece(piece).replace("▁", " "): piece
        for piece in range(259, len(model))
    }
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 25))
        for seed in range(200)
    ]
    texts += [
        *(generate_text(seed, 80) for seed in range(20)),
        "again " * 30,
        "aaaaaaaa" * 20,
        "\x00",
    ]
    encoded_df = encode_nbest(
        create_test_df(spark, map(Doc, range(len(texts)), texts)), vocabulary, N_BEST
    )

    for row in to_dicts(
        encoded_df.withColumn(
            "all", F.array_compact(F.array(*map(segmentation, range(N_BEST + 1))))
        )
    ):
        text, scores = texts[row["doc_id"]], [
            row["score"],
            *(alternative["score"] for alternative in row["alternatives"]),
        ]
        zero_cost_edges = (
            set(pieces_with_offsets(reference_encode(text, model), vocabulary))
            if follow_merges
            else set()
        )
        expected = best_scores(text, vocabulary, piece_to_id, zero_cost_edges)
        assert [round(score * SCORE_UNIT) for score in scores] == expected
        assert [
            path_score(ids, vocabulary, zero_cost_edges) for ids in row["all"]
        ] == expected
        assert len(set(map(tuple, row["all"]))) == len(expected)
        assert [model.decode(ids) for ids in row["all"] if ids] == [text] * len(
            expected
        ) * bool(text)


def test_edge_case_texts_round_trip(spark, vocabulary):
    docs = edge_case_documents()
    encoded_df = encode_nbest(create_test_df(spark, docs), vocabulary).withColumn(
        "decoded", decode("piece_ids", vocabulary)
    )
    checked_df = encoded_df.withColumn(
        "counted", F.size("piece_ids") == F.col("n_pieces")
    )
    expected = Counter((doc.doc_id, doc.text or "", True, True) for doc in docs)
    assert (
        count_rows(checked_df, "doc_id", "decoded", "round_trip", "counted") == expected
    )


def test_best_segmentation_matches_sentencepiece(spark, sample_data, vocabulary, model):
    texts = [doc["text"] for doc in read_rows(sample_data, "documents")] + [
        doc.text for doc in edge_case_documents()
    ]
    texts += [
        "".join(random.Random(seed).choices([*FRAGMENTS, "\x00", "\t"], k=seed % 40))
        for seed in range(300)
    ]
    texts = [(text or "").replace("▁", "_") for text in texts] + [
        " " * length for length in range(40)
    ]
    encoded_df = encode_nbest(
        create_test_df(spark, map(Doc, range(len(texts)), texts)), vocabulary
    )
    assert to_mapping(encoded_df, "doc_id", "piece_ids") == dict(
        enumerate(map(model.encode, texts))
    )


def test_rank_only_segmentation_length_is_close_to_sentencepiece(spark, model):
    vocabulary = load_vocabulary(get_tokenizer_path(PIECE_MODEL), follow_merges=False)
    text = (
        "The quick brown fox jumps over the lazy dog, and internationalisation is a long word.\n"
        + generate_text(1, 500)
    )
    (row,) = to_dicts(
        encode_nbest(create_test_df(spark, [Doc(1, text)]), vocabulary, n_best=1)
    )
    assert row["piece_ids"][:3] == model.encode(text)[:3] and row["alternatives"] == []
    assert row["n_pieces"] == pytest.approx(len(model.encode(text)), rel=0.05)


def test_finds_alternatives_after_many_distinct_words(spark, vocabulary, model):
    """Digits have only one segmentation, so all alternatives are in the last word, many lattices after the first."""
    text = " ".join(map(str, range(100_000))) + " information"
    encoded_df = encode_nbest(create_test_df(spark, [Doc(1, text)]), vocabulary)
    (row,) = to_dicts(
        encoded_df.select(F.array(*map(segmentation, range(4))).alias("all"))
    )
    assert row["all"][0] == model.encode(text) and len(set(map(tuple, row["all"]))) == 4
    assert [model.decode(ids) for ids in row["all"]] == [text] * 4


def test_large_text_without_spaces_is_chunked_and_matches_sentencepiece(
    spark, vocabulary, model
):
    text = (
        base64.b64encode(random.Random(1).randbytes(750_000)).decode()
        + "夜の海𠀀" * 500
    )
    words, _ = _split_words(vocabulary, [text.encode()])
    assert max(map(len, words.dictionary.to_pylist())) < 100
    (row,) = to_dicts(encode_nbest(create_test_df(spark, [Doc(1, text)]), vocabulary))
    assert (
        row["piece_ids"] == model.encode(text)
        and row["round_trip"]
        and len(row["alternatives"]) == 3
    )


@pytest.mark.parametrize("follow_merges", [True, False])
def test_windowed_nbest_segmentations_match_reference(
    model, monkeypatch, follow_merges
):
    vocabulary = load_vocabulary(get_tokenizer_path(PIECE_MODEL), follow_merges)
    piece_to_id = {
        model.id_to_piece(piece).replace("▁", " "): piece
        for piece in range(259, len(model))
    }
    fragments = [
        *FRAGMENTS,
        "-" * 211,
        "ab" * 130,
        "не" * 70,
        " " * 233,
        "═" * 90,
        "internationalisation" * 12,
    ]
    monkeypatch.setattr("netlens.llm.pieces._LONG_WORD_BYTES", 3)
    for seed in range(40):
        monkeypatch.setattr(
            "netlens.llm.pieces.LongWord", partial(LongWord, window_bytes=3 + 5 * seed)
        )
        text = "".join(random.Random(seed).choices(fragments, k=1 + seed % 5))
        result = _segment(vocabulary, [b"", text.encode()], N_BEST)
        best_ids, alternatives = (
            result["piece_ids"][1].as_py(),
            result["alternatives"][1],
        )
        segmentations = [best_ids, *(best_ids.copy() for _ in alternatives)]
        for ids, (_, edits) in zip(segmentations[1:], alternatives):
            for start, n_replaced, new_ids in reversed(edits):
                ids[start : start + n_replaced] = map(int, new_ids)

        zero_cost_edges = (
            set(pieces_with_offsets(reference_encode(text, model), vocabulary))
            if follow_merges
            else set()
        )
        expected, scores = best_scores(
            text, vocabulary, piece_to_id, zero_cost_edges
        ), [score for score, _ in alternatives]
        assert [
            round(score * SCORE_UNIT) for score in (result["score"][1], *scores)
        ] == expected
        assert [
            path_score(ids, vocabulary, zero_cost_edges) for ids in segmentations
        ] == expected
        assert len(set(map(tuple, segmentations))) == len(expected) and set(
            map(model.decode, segmentations)
        ) == {text}


def test_long_runs_without_split_points_match_sentencepiece(spark, vocabulary, model):
    texts = [
        "-" * 1_000_003,
        f"a {'=' * 70_001} b {' ' * 30_000}",
        "".join(random.Random(2).choices("acgt", k=50_000)),
    ]
    encoded_df = encode_nbest(
        create_test_df(spark, map(Doc, range(len(texts)), texts)), vocabulary
    )
    encoded_df = encoded_df.withColumn("all", F.array(*map(segmentation, range(4))))
    for doc_id, segmentations in to_mapping(encoded_df, "doc_id", "all").items():
        assert (
            list(segmentations[0]) == model.encode(texts[doc_id])
            and len(set(map(tuple, segmentations))) == 4
        )
        assert {model.decode(list(ids)) for ids in segmentations} == {texts[doc_id]}


def test_long_run_peak_memory_is_bounded_per_input_byte(vocabulary):
    text = b"-" * 3_000_000
    tracemalloc.start()
    result = _segment(vocabulary, [text], 4)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(result["alternatives"][0]) == 3 and peak < 25 * len(text)


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, model):
    hello_ids = model.encode("Hello")
    invalid_utf8_ids = [model.piece_to_id("<0xC3>")]
    cases = [
        (None, None),
        ([], ""),
        ([1, *hello_ids, 2], "Hello"),
        ([None, -1, 0, 10**6, *hello_ids], "Hello"),
    ]
    cases.append((invalid_utf8_ids, "\ufffd"))
    decoded_df = create_test_df(
        spark, cases, "ids array<int>, wanted string"
    ).withColumn("text", decode("ids", vocabulary))
    assert count_rows(decoded_df, "wanted", "text") == Counter(
        (text, text) for _, text in cases
    )


def test_empty_input_and_null_text(spark, vocabulary):
    assert encode_nbest(create_test_df(spark, []), vocabulary).count() == 0
    assert count_rows(
        encode_nbest(create_test_df(spark, [Doc(1, None)]), vocabulary),
        "piece_ids",
        "alternatives",
    ) == {((), ()): 1}
