import random
import re
from collections import Counter

import pytest

from netlens.llm.documents import filter_by_report
from netlens.llm.quality_rules import QUALITY_METRICS, apply_quality_rules
from tests.llm.corpora import (
    Doc,
    create_test_df,
    edge_case_documents,
    generate_text,
    count_rows,
    split_words,
)
from tests.llm.test_url_filter import expected_posteriors
from tests.support import to_mapping


def expected_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def test_metrics_match_reference(spark):
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", " \n", "#é😀\t", "<|>\r\n"]
    docs = [
        Doc(seed, "".join(random.Random(seed).choices(fragments, k=seed)))
        for seed in range(150)
    ]
    docs += [
        *edge_case_documents(),
        *(Doc(200 + size, "x " * size) for size in (7, 8, 9, 100_000)),
    ]
    report_df = apply_quality_rules(create_test_df(spark, docs))
    assert count_rows(report_df, "doc_id", *QUALITY_METRICS) == Counter(
        (doc.doc_id, *expected_quality_metrics(doc.text)) for doc in docs
    )


def test_value_at_threshold_passes(spark):
    def make_numbered_words(start, end):
        return " ".join(f"w{i}" for i in range(start, end))

    cases = {
        make_numbered_words(0, 19): ["too_short"],
        make_numbered_words(0, 20): [],
        f"{make_numbered_words(0, 85)} {make_numbered_words(0, 15)}": [],
        f"{make_numbered_words(0, 84)} {make_numbered_words(0, 15)}": [
            "repeated_passages"
        ],
        make_numbered_words(0, 20) + "#" * 5: [],
        make_numbered_words(0, 20) + "#" * 6: ["symbols"],
        make_numbered_words(0, 20) + "\nagain" * 3: [],
        make_numbered_words(0, 20) + "\nagain" * 4: ["repeated_lines"],
    }
    report_df = apply_quality_rules(
        create_test_df(spark, map(Doc, range(len(cases)), cases))
    )
    assert to_mapping(report_df, "doc_id", "failed_rules") == dict(
        enumerate(cases.values())
    )


def test_rejects_entire_host_only_with_high_confidence(spark):
    host_counts = {f"fine{i}": (2, 28) for i in range(10)} | {
        "farm": (45, 5),
        "small": (2, 1),
        None: (30, 2),
    }
    doc_specs = [
        (host, i >= n_failed)
        for host, (n_failed, n_passed) in host_counts.items()
        for i in range(n_failed + n_passed)
    ]
    docs = [
        Doc(doc_id, generate_text(doc_id, 40 if passes else 5), source=host)
        for doc_id, (host, passes) in enumerate(doc_specs)
    ]
    docs_df = create_test_df(spark, docs)
    report_df = apply_quality_rules(docs_df)
    assert set(count_rows(report_df.filter("host_rejected"), "host")) == {("farm",)}
    expected = {
        (host, "extra"): n_passed
        for host, (_, n_passed) in host_counts.items()
        if host != "farm"
    }
    assert (
        count_rows(filter_by_report(docs_df, report_df), "source", "kept") == expected
    )
    failure_rates = dict(
        count_rows(report_df.dropna(subset="host"), "host", "host_failure_rate").keys()
    )
    posteriors = expected_posteriors(
        {(host,): counts for host, counts in host_counts.items() if host}
    )
    assert failure_rates == pytest.approx(
        {host: rate for (host,), (rate, _) in posteriors.items()}, abs=1e-4
    )


def test_single_small_host_keeps_passing_document(spark):
    report_df = apply_quality_rules(
        create_test_df(
            spark, [Doc(1, "short"), Doc(2, "shorter"), Doc(3, generate_text(3, 40))]
        )
    )
    assert to_mapping(report_df, "doc_id", "kept") == {1: False, 2: False, 3: True}


def test_empty_input(spark):
    assert apply_quality_rules(create_test_df(spark, [])).count() == 0
