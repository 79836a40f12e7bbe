import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from netlens.llm.documents import filter_by_report
from netlens.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import (
    Doc,
    create_test_df,
    edge_case_documents,
    generate_text,
    count_rows,
    sha256,
    split_words,
)
from tests.support import configured

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def expected_exact_dedup(docs):
    groups = defaultdict(list)
    for doc in sorted(
        docs,
        key=lambda doc: (-len(doc.text or ""), doc.doc_id is None, doc.doc_id or 0),
    ):
        groups["".join(split_words(doc.text))].append(doc.doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, sha256(text))
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def make_skewed_corpus():
    """Build documents with a long common prefix, a third of them in one duplicate group, plus edge cases."""
    rng = random.Random(3)
    prefix = generate_text(0, 30)
    texts = [
        f"{prefix} {0 if index % 3 == 0 else rng.randrange(150)}"
        for index in range(600)
    ]
    docs = [
        Doc(index, text.replace(" ", rng.choice(["", " ", "\t", "\r\n"])))
        for index, text in enumerate(texts)
    ]
    return docs + edge_case_documents() + [Doc(7000, "a row that repeats")] * 100


def test_groups_duplicates_across_partitions_and_batches(spark):
    df = create_test_df(spark, make_skewed_corpus())
    with configured(spark, MANY_PARTITIONS_CONF):
        report = find_exact_duplicates(df)
    assert count_rows(report, *COLUMNS) == expected_exact_dedup(make_skewed_corpus())
    deduplicated = count_rows(
        filter_by_report(df, report, distinct=True), "doc_id", "digest"
    )
    assert deduplicated == Counter(
        (row[0], "extra")
        for row in expected_exact_dedup(make_skewed_corpus())
        if row[3]
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda *_: F.lit("00"))
    docs = [Doc(index, "x" * 100 + str(index % 3)) for index in range(9)]
    report = find_exact_duplicates(create_test_df(spark, docs))
    assert count_rows(report, "doc_id", "keep_id", "group_size") == Counter(
        (n, n % 3, 3) for n in range(9)
    )


def test_supports_custom_normalisation(spark):
    report = find_exact_duplicates(
        create_test_df(spark, [Doc(1, "A b"), Doc(2, "a B"), Doc(3, "ab")]),
        normalise=F.lower,
    )
    assert count_rows(report, "doc_id", "keep_id") == Counter([(1, 1), (2, 1), (3, 3)])


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_test_df(spark, [])).count() == 0
