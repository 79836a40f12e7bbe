import base64
import random
from collections import Counter

import pytest
import tiktoken

from netlens.llm import queries
from netlens.llm.corpus import BYTE_RANKS, SCHEMAS, get_tokenizer_path
from netlens.llm.count_tree import CountTree
from netlens.llm.token_counts import (
    TokenCounter,
    apply_edits,
    build_count_trees,
    with_edits,
)
from netlens.workspace import write_through
from tests.llm.corpora import (
    Doc,
    create_test_df,
    edge_case_documents,
    generate_text,
    count_rows,
)
from tests.support import to_dicts

EDIT_LOG_SCHEMA = "doc_id long, edit_no int, start long, end long, replacement string"


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.load(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def whole_count(counter):
    """Return a reference token counter that encodes the full text with the vocabulary's published split pattern."""
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, counter.rank_file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.mark.parametrize("leaf_chars", [1, 3, 20])
def test_counts_match_full_encoding_after_random_edits(
    counter, whole_count, leaf_chars
):
    rng = random.Random(leaf_chars)
    count_tokens = counter.open()
    fragments = ["the", "re", "l", "'", "'ll", "s", ".", "..", "。", "_", "7", "😀"]
    fragments += [" ", " ", "  ", "\n", "\n\n", "\u00a0", "\x1c", "\x85"]

    def random_text(fragment_limit):
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    for _ in range(150):
        text = random_text(60)
        tree = CountTree.of(text, count_tokens, leaf_chars)
        for _ in range(40):
            start = rng.randint(0, len(text))
            end = min(start + rng.choice([0, 1, 2, 5, 60]), len(text))
            replacement = random_text(rng.choice([1, 3, 40]))
            tree.replace(start, end, replacement, count_tokens, leaf_chars)
            text = text[:start] + replacement + text[end:]
            assert (tree.text, tree.chars[1], tree.tokens[1]) == (
                text,
                len(text),
                whole_count(text),
            )


def test_edge_case_document_counts_match_full_encoding(spark, counter, whole_count):
    docs = [*edge_case_documents(), Doc(1, "<|endoftext|>")]
    trees_df = build_count_trees(create_test_df(spark, docs), counter)
    assert count_rows(trees_df, "doc_id", "n_tokens") == Counter(
        (doc.doc_id, whole_count(doc.text)) for doc in docs
    )


def test_counts_tokens_in_over_a_million_consecutive_spaces(counter):
    assert (
        CountTree.of("a" + " " * 1_200_000 + "b", counter.open(), 256).tokens[1]
        == 1_200_001
    )


def test_applies_edit_log_to_persisted_trees_with_bounded_reencoding(
    spark, counter, whole_count
):
    long_text = generate_text(1, 50_000)
    docs = [
        Doc(1, long_text),
        Doc(2, "one two"),
        Doc(2, "one two"),
        Doc(3, None),
        Doc(4, "untouched"),
        Doc(None, "no id"),
    ]
    edits = [
        (1, 2, 100_000, 100_050, None),
        (1, 1, 5, None, "new "),
        (1, 1, 5, None, "new "),
        (None, 1, 0, 1, "x"),
    ]
    edits += [(2, 1, -5, 3, "1"), (2, 2, 99, 0, "!"), (2, 3, None, 2, "x")]
    edits += [(3, 1, 0, 9, "from nothing"), (9, 1, 0, 0, "x")]
    trees_df = write_through(build_count_trees(create_test_df(spark, docs), counter))
    actual = to_dicts(
        apply_edits(
            with_edits(trees_df, create_test_df(spark, edits, EDIT_LOG_SCHEMA)), counter
        )
    )

    after_insert = long_text[:5] + "new " + long_text[5:]
    expected = {
        1: (after_insert[:100_000] + after_insert[100_050:], 2),
        2: ("1 two!", 2),
        3: ("from nothing", 1),
    }
    assert Counter(
        (row["doc_id"], row["text"], row["n_edits"], row["n_tokens_before"])
        for row in actual
    ) == Counter(
        (doc.doc_id, *expected.get(doc.doc_id, (doc.text, 0)), whole_count(doc.text))
        for doc in docs
    )
    for row in actual:
        assert row["n_tokens"] == whole_count(row["text"])
        assert row["reencoded_chars"] <= 600 * row["n_edits"]


def test_empty_input_returns_no_rows(spark, counter):
    trees_df = with_edits(
        build_count_trees(create_test_df(spark, []), counter),
        create_test_df(spark, [], EDIT_LOG_SCHEMA),
    )
    assert apply_edits(trees_df, counter).count() == 0


def test_query_applies_edit_log_when_present(spark, tmp_path):
    def collect_counts():
        return sorted(
            tuple(row[:4])
            for row in queries.token_counts(spark, str(tmp_path)).collect()
        )

    count_tokens = TokenCounter.load(get_tokenizer_path(BYTE_RANKS)).open()
    create_test_df(spark, [Doc(1, "one two"), Doc(2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_counts() == [(1, 2, 0, 2), (2, 0, 0, 0)]
    edits = [(1, 2, 0, 1, "St"), (1, 1, 3, 3, "henge and"), (404, 1, 0, 0, "x")]
    create_test_df(spark, edits, SCHEMAS["edits"]).write.parquet(
        f"{tmp_path}/edits.parquet"
    )
    assert collect_counts() == [
        (1, 2, 2, count_tokens("Stnehenge and two")),
        (2, 0, 0, 0),
    ]
