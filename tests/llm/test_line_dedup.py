import math
import random
from collections import Counter, defaultdict

import pytest

from netlens.llm.line_dedup import dedup_lines, drop_duplicate_lines, hash_lines
from netlens.llm.line_index import LineIndex
from tests.llm.corpora import (
    Doc,
    create_test_df,
    lower_ascii,
    edge_case_documents,
    generate_text,
    count_rows,
)
from tests.support import to_mapping, physical_plan


def expected_line_dedup(docs):
    def normalise(line):
        return lower_ascii(line.strip(" \t\n\x0b\f\r"))

    def get_rank(doc):
        return -math.inf if doc.doc_id is None else doc.doc_id

    doc_ids_by_line = defaultdict(set)
    for doc in docs:
        for line in (doc.text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(get_rank(doc))
    keep_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc in docs:
        lines = (doc.text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalise(line), get_rank(doc)) == get_rank(doc)
        ]
        yield doc.doc_id, doc.text and "\n".join(retained_lines), len(lines), len(
            lines
        ) - len(retained_lines)


@pytest.mark.parametrize("batches", [1, 7])
def test_dedup_matches_reference_for_any_batch_count(spark, batches):
    rng = random.Random(batches)
    pool = [generate_text(seed, 6) for seed in range(250)] + [
        "",
        "x" * 19,
        "😀" * 19,
        "y" * 20,
        "É" * 20,
        "é" * 20,
    ]
    transforms = [str, str.upper, " {}\r".format, "\t{}\x0b".format, "{}\u00a0".format]
    texts = (
        "\n".join(rng.choice(transforms)(line) for line in rng.choices(pool, k=12))
        for _ in range(120)
    )
    docs = list(map(Doc, range(120), texts))
    docs += [
        *edge_case_documents(),
        docs[5],
        docs[6]._replace(doc_id=None),
        docs[7]._replace(doc_id=8),
    ]
    docs += [
        Doc(200 + n, "the same footer on every page\n" * repeats)
        for n, repeats in enumerate([30_000, 1, 2])
    ]
    result = dedup_lines(create_test_df(spark, docs), batches=batches)
    expected = Counter((*row, "extra") for row in expected_line_dedup(docs))
    assert (
        count_rows(result, "doc_id", "text", "n_lines", "n_dropped", "line_hash")
        == expected
    )


def test_persistent_index_compacts_and_resumes_after_interruption(spark, tmp_path):
    def make_batch(doc_id):
        return [
            Doc(
                doc_id,
                f"a line that all documents have\nonly document {doc_id} has this line",
            )
        ]

    index, tables_before = (
        LineIndex(spark, str(tmp_path), buckets=3),
        spark.catalog.listTables(),
    )
    for doc_id in range(3):
        index.add(hash_lines(create_test_df(spark, make_batch(doc_id))))
    assert [run.level for run in index.runs] == [1, 0]

    (tmp_path / "manifest-000000099.json").write_text('{"deliberately cut')
    index = LineIndex(spark, str(tmp_path))
    for doc_id in (2, 3, 0, 4, 4):
        index.add(hash_lines(create_test_df(spark, make_batch(doc_id))))
    assert (index.layout.buckets, [run.level for run in index.runs]) == (3, [2, 0])
    assert spark.catalog.listTables() == tables_before

    docs = [doc for doc_id in range(5) for doc in make_batch(doc_id)]
    expected = {doc.doc_id: doc.text.split("\n", bool(doc.doc_id))[-1] for doc in docs}
    assert (
        to_mapping(
            drop_duplicate_lines(create_test_df(spark, docs), index.repeats()),
            "doc_id",
            "text",
        )
        == expected
    )

    plan = physical_plan(
        index.unseen(spark.read.parquet(*map(str, tmp_path.glob("repeats-*"))))
    )
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert plan.count("Exchange") <= 2


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_test_df(spark, [])).count() == 0
