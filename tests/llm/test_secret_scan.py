"""Tests for secret scanning. All credentials, accounts and servers in this file are fake."""

import random
import re
from collections import Counter

import pytest

from netlens.llm.secret_scan import DETECTORS, SECRET, scan_secrets
from tests.llm.corpora import (
    Doc,
    create_test_df,
    edge_case_documents,
    generate_text,
    count_rows,
)
from tests.support import to_dicts

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "MadeUp0123456789forTheTest/xyzXYZ+abcd42"
ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_strong_spans(text):
    spans = [
        (match.start(), 0, "assign", match.end())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 8
    ]
    for detector_index, (kind, pattern, min_length) in enumerate(
        [("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32)], 1
    ):
        spans += [
            (match.start(), detector_index, kind, match.end())
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def expected_spans(text, max_distance):
    """Compute the expected spans by brute-force comparison of all candidate pairs."""
    scope_boundaries, offset = [], 0
    for line in text.split("\n")[:-1]:
        if offset and re.fullmatch(r"[ \t]*(\[[^\]]+\]|---)?[ \t\r]*", line):
            scope_boundaries.append(offset - 1)
        offset += len(line) + 1
    candidates = [
        (
            match.start(),
            detector_index,
            match.end(),
            detector,
            sum(boundary <= match.start() for boundary in scope_boundaries),
        )
        for detector_index, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.A)
        if re.search(detector.must_contain or "", match[0])
    ]
    spans = []
    for start, _, end, detector, scope in sorted(
        candidates, key=lambda candidate: candidate[:2]
    ):
        in_scope = [candidate for candidate in candidates if candidate[-1] == scope]
        nearby_roles = {
            other.role
            for other_start, _, other_end, other, _ in in_scope
            if max(other_start - end, start - other_end) <= max_distance
        }
        complementary_roles = tuple(
            sorted(
                role
                for role in nearby_roles
                if (role == SECRET) != (detector.role == SECRET)
            )
        )
        if detector.strong or complementary_roles:
            spans.append(
                (
                    detector.kind,
                    start,
                    end,
                    detector.role,
                    detector.strong,
                    complementary_roles,
                )
            )
    return tuple(spans)


def scan_texts(spark, texts, **options):
    rows = to_dicts(
        scan_secrets(
            create_test_df(spark, map(Doc, range(len(texts)), texts)), **options
        ).orderBy("doc_id")
    )
    return [
        [
            (span["kind"], row["text"][span["start"] : span["end"]])
            for span in row["spans"]
        ]
        for row in rows
    ]


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"just {FAKE_SECRET} here": [],
        "user=ann host=db.example.org https://example.org/": [],
        f"😀 {FAKE_ACCESS_KEY} {FAKE_SECRET}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET),
        ],
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET}": [("access", FAKE_ACCESS_KEY)],
        "user=ann\n[other]\npwd=x1": [],
        "user=ann\npwd=x1": [("user", "user=ann"), ("password", "pwd=x1")],
        f"pwd=x1 {FAKE_SECRET}": [],
        FAKE_ACCESS_KEY
        + " " * 200
        + FAKE_SECRET: [("access", FAKE_ACCESS_KEY), ("opaque", FAKE_SECRET)],
        FAKE_ACCESS_KEY + " " * 201 + FAKE_SECRET: [("access", FAKE_ACCESS_KEY)],
        "see pg://ann:x1@example.org:5432/shop": [
            ("url", "pg://ann:x1@example.org:5432"),
            ("url_login", "ann:x1"),
        ],
        "token=secret: abcdefghij": [],
        'ApiKey": "abcd==12"': [("assign", 'ApiKey": "abcd==12')],
    }
    assert scan_texts(spark, list(cases)) == list(cases.values())


@pytest.mark.parametrize("reach", [7, 200])
def test_spans_match_brute_force(spark, reach):
    fragments = [
        *(FAKE_ACCESS_KEY, "AKIA12345", FAKE_SECRET, "0f" * 16, "ab" * 15),
        *("PassWord = 'abcdefgh", "token:", "secret=ab", "toKen=", "ſecret="),
        *(
            "user: ann",
            "server=db.example.org",
            "ftp://ann:x1@example.org",
            "pwd=q",
            "\n\n",
            "\n[part]\n",
            "\n---\n",
        ),
        *("😀é", " ", " ", " ", "\n", "\r\n", " filler " * 12),
    ]
    docs = [
        Doc(seed, "".join(random.Random(seed).choices(fragments, k=40)))
        for seed in range(150)
    ]
    docs += [
        *edge_case_documents(),
        docs[0],
        docs[1]._replace(doc_id=2),
        docs[3]._replace(doc_id=None),
    ]
    docs.append(
        Doc(
            500,
            f"{generate_text(1, 50_000)} {FAKE_ACCESS_KEY} {FAKE_SECRET} {'f' * 100_000}",
        )
    )
    scanned_df = scan_secrets(create_test_df(spark, docs), reach=reach)

    actual = count_rows(scanned_df, "doc_id", "text", "spans", "kept")
    assert actual == Counter(
        (doc.doc_id, doc.text, expected_spans(doc.text or "", reach), "extra")
        for doc in docs
    )
    for _, text, spans, _ in actual:
        assert [span[:3] for span in spans if span[4]] == find_strong_spans(text or "")


def test_links_dense_matches_without_pairwise_comparison(spark):
    (spans,) = scan_texts(spark, ["user=ann pwd=x1 " * 20_000])
    assert Counter(spans) == {
        ("user", "user=ann"): 20_000,
        ("password", "pwd=x1"): 20_000,
    }


def test_empty_input(spark):
    assert scan_secrets(create_test_df(spark, [])).count() == 0
