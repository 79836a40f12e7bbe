"""Compare the filter audit with a brute-force run of every filter order on every document. All texts are synthetic."""

from collections import Counter
from itertools import permutations, product
from random import Random

import pytest
from pyspark.sql import functions as F

from netlens.llm import queries
from netlens.llm.corpus import SCHEMAS
from netlens.llm.filter_audit import (
    audit_filter_orders,
    find_filter_failures,
    is_repetitive,
    is_short,
    has_excessive_uppercase,
    lehmer_rank,
    iter_removal_intervals,
)
from tests.llm.corpora import Doc, create_test_df, edge_case_documents, split_words
from tests.support import to_multiset, to_mapping

FAILURES_SCHEMA = "part string, failed array<string>, marked boolean"


def expected_filter_audit(documents, filters, separator=""):
    """Compute the expected audit by brute force from ``(part, failed filter names, *flags)`` rows."""
    rows = Counter()
    for part in {document[0] for document in documents}:
        part_docs = [
            (set(failed), flags)
            for doc_part, failed, *flags in documents
            if doc_part == part
        ]
        steps, shapley = [], Counter()
        for order in permutations(filters):
            remaining = part_docs
            for step, name in enumerate(order, start=1):
                removed = [flags for failed, flags in remaining if name in failed]
                remaining = [
                    (failed, flags) for failed, flags in remaining if name not in failed
                ]
                redundant = sum(
                    name in failed and not failed.isdisjoint(order[: step - 1])
                    for failed, _ in part_docs
                )
                exclusive = sum(failed == {name} for failed, _ in part_docs)
                removed_per_flag = (
                    sum(bool(flags[index]) for flags in removed)
                    for index in range(len(part_docs[0][1]))
                )
                steps.append(
                    (
                        name,
                        separator.join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        exclusive,
                        *removed_per_flag,
                    )
                )
                shapley[name] += len(removed)
        rows.update((part, *counts, shapley[name]) for name, *counts in steps)
    return rows


@pytest.mark.parametrize("size", [1, 3, 5])
def test_removal_intervals_match_first_failing_step_of_each_order(size):
    orders = list(permutations(range(size)))
    assert [lehmer_rank(order, size) for order in orders] == list(range(len(orders)))
    for mask in range(1, 1 << size):
        actual = sorted(
            (rank, step)
            for step, ranks in iter_removal_intervals(mask, size)
            for rank in ranks
        )
        expected_steps = (
            next(step for step, bit in enumerate(order, 1) if mask >> bit & 1)
            for order in orders
        )
        assert actual == list(enumerate(expected_steps))
    assert not list(iter_removal_intervals(0, size))


@pytest.mark.parametrize("filters", [["only"], ["url", "lang", "copy"], list("FEDCBA")])
def test_audit_matches_sequential_filtering(spark, filters):
    rng = Random(len(filters))
    names = [*filters, "unlisted"]
    cases = list(product(["en", "", None], [True, False, None])) * 10
    rows = [
        (part, rng.sample(names, rng.randrange(len(names))), marked)
        for part, marked in cases
    ]
    rows.append(("clean", None, True))
    extra_columns = dict.fromkeys(
        ["mask", "rank", "step", "sign", "removed", "lost"], F.lit("extra")
    )
    audit_df = audit_filter_orders(
        create_test_df(spark, rows, FAILURES_SCHEMA).withColumns(extra_columns),
        filters,
        {"lost": "marked"},
        ">",
    )
    documents = [
        (part or "", set(failed or ()) & set(filters), marked)
        for part, failed, marked in rows
    ]
    assert to_multiset(audit_df) == expected_filter_audit(documents, filters, ">")


def test_document_at_threshold_passes(spark):
    def make_text(n_distinct, n_words):
        return " ".join(f"w{index % n_distinct}" for index in range(n_words))

    texts = [
        make_text(80, 100),
        make_text(79, 100),
        make_text(99, 99),
        "A😀cdefghij",
        "A😀cdefghi",
        "a A",
    ]
    filters = {
        "short": is_short(),
        "same": is_repetitive(),
        "loud": has_excessive_uppercase(),
    }
    failures_df = find_filter_failures(
        create_test_df(spark, (Doc(*doc) for doc in enumerate(texts))), filters
    )
    expected = [
        [],
        ["same"],
        ["short"],
        ["short"],
        ["short", "loud"],
        ["short", "loud"],
    ]
    assert to_mapping(failures_df, "doc_id", "failed") == dict(enumerate(expected))


def test_filter_orders_query_matches_reference_on_edge_cases(spark, tmp_path):
    docs = [
        *edge_case_documents(),
        Doc(1, "BUY $ NOW", "de"),
        *(Doc(doc_id, "BUY $ NOW") for doc_id in range(2, 40)),
    ]
    labels = [
        (1, 1, 0),
        (2, 0, 1),
        (2, 1, None),
        *[(9007, 1, 1)] * 2,
        (None, 1, 1),
        (404, 1, 1),
        (3, None, None),
    ]
    create_test_df(spark, docs).select(*Doc._fields).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_test_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    def evaluate_filters(doc):
        text = doc.text or ""
        words = split_words(doc.text)
        same_text_ids = [
            other.doc_id
            for other in docs
            if (other.text or "") == text and None not in (other.doc_id, doc.doc_id)
        ]
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= char <= "Z" for char in text) > 10 * len(text),
            "D": any(symbol in text for symbol in "#$%&*|"),
            "E": any(other_id < doc.doc_id for other_id in same_text_ids),
        }
        doc_labels = [label for label in labels if label[0] == doc.doc_id is not None]
        return (
            doc.lang or "",
            filter(fails.get, fails),
            *(any(label[index] == 1 for label in doc_labels) for index in (1, 2)),
        )

    assert to_multiset(
        queries.filter_orders(spark, str(tmp_path))
    ) == expected_filter_audit(list(map(evaluate_filters, docs)), "ABCDE")


def test_empty_input_returns_no_rows_and_invalid_filters_raise(spark):
    failures_df = find_filter_failures(create_test_df(spark, []), {}, copies="copy")
    assert audit_filter_orders(failures_df, ["copy"]).collect() == []
    for filters in ([], ["a", "a"], list("ABCDEFG")):
        with pytest.raises(ValueError, match="distinct names"):
            audit_filter_orders(failures_df, filters)
