from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from netlens.llm.corpus import (
    DOCUMENT_COLUMNS,
    PIECE_MODEL,
    SCHEMAS,
    get_tokenizer_path,
)
from netlens.workspace import write_through
from tests.llm.corpora import (
    Doc,
    create_test_df,
    edge_case_documents,
    generate_text,
    split_words,
)
from tests.llm.test_line_dedup import expected_line_dedup
from tests.llm.test_near_dedup import expected_near_dedup
from tests.support import to_dicts

FOOTER = "All rights reserved by nobody in particular."


def write_corpus(spark, corpus_dir, **tables):
    for name, schema in SCHEMAS.items():
        create_test_df(spark, tables.get(name, []), schema).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = [
        Doc(n, generate_text(n, 30 + n) + f"\n{FOOTER}" * (n < 10), source="abc"[n % 3])
        for n in range(150)
    ]
    # Synthetic texts, deliberately corrupted for this test.
    spam_docs = [Doc(doc_id, f"BUY{doc_id}!! " * 60) for doc_id in range(200, 260)]
    rewrapped_docs = [
        Doc(300, generate_text(100, 130).replace("\n", " ") + " more"),
        Doc(101, generate_text(101, 131).replace("\n", "  ")),
    ]
    labels = [
        (doc.doc_id, int(doc in clean_docs), 0) for doc in (clean_docs + spam_docs)[::2]
    ]
    corpus_dir = write_corpus(spark, tmp_path, labels=labels)

    rows = [*clean_docs, *spam_docs, *rewrapped_docs, *edge_case_documents()]
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(
            to_dicts(
                write_through(stage(spark, create_test_df(spark, rows), corpus_dir))
            )
        )
        rows = [tuple(row.values()) for row in outputs[-1]]
    filtered, line_deduped, near_deduped, mixed, encoded = outputs
    assert all(tuple(output[0]) == DOCUMENT_COLUMNS for output in outputs[:-1])

    def count_ids(output):
        return Counter(row["doc_id"] for row in output)

    def count_words(output):
        return sum(len(split_words(row["text"])) for row in output)

    assert set(count_ids(filtered)) >= {*range(150), 300, 9007} and not set(
        count_ids(filtered)
    ) & {*range(200, 260), 9001, 9002, 9003}
    assert count_ids(line_deduped) == count_ids(filtered) and [
        row["doc_id"] for row in line_deduped if FOOTER in row["text"]
    ] == [9]
    assert all(
        row["n_chars"] == len(row["text"])
        for row in line_deduped
        if row["doc_id"] in range(9)
    )
    assert count_ids(line_deduped) - count_ids(near_deduped) == {
        300: 1,
        101: 1,
        9005: 1,
        9007: 2,
        None: 1,
    }
    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(near_deduped), rel=0.35
    )
    assert all(
        n_copies <= 2 * count_ids(near_deduped)[doc_id]
        for doc_id, n_copies in count_ids(mixed).items()
    )
    assert count_ids(encoded) == count_ids(mixed) and all(
        row["round_trip"] for row in encoded
    )


def test_end_to_end_run_matches_reference_stages_and_writes_order(spark, tmp_path):
    clean_docs = [
        Doc(n, generate_text(n, 60) + f"\n{FOOTER}" * (n < 10), source="abc"[n % 3])
        for n in range(150)
    ]
    clean_docs += [
        Doc(300 + n, generate_text(n, 60).replace("\n", " ") + " more", source="c")
        for n in range(20, 40)
    ]
    # Synthetic texts, deliberately corrupted for this test.
    spam_docs = [Doc(doc_id, f"BUY{doc_id}!! " * 60) for doc_id in range(200, 260)]
    labels = [
        (doc.doc_id, int(doc in clean_docs), 0) for doc in (clean_docs + spam_docs)[::2]
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=clean_docs + spam_docs, labels=labels
    )
    encoded = to_dicts(
        corpus_pipeline.run(spark, corpus_dir, order_path=f"{corpus_dir}/order")
    )

    line_deduped = {
        doc_id: text for doc_id, text, *_ in expected_line_dedup(clean_docs)
    }
    deduped_ids = {
        doc_id
        for doc_id, *_, kept in expected_near_dedup(
            [Doc(*doc) for doc in line_deduped.items()], 5
        )
        if kept
    }
    model = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )
    assert all(
        row["piece_ids"] == model.encode(line_deduped[row["doc_id"]]) for row in encoded
    )
    doc_counts = Counter(row["doc_id"] for row in encoded)
    # Three 50-document sources split a budget of 225 at 5:2:1; the first is capped at two epochs and the others share the rest.
    assert doc_counts.keys() <= deduped_ids == set(range(150)) and all(
        doc_counts[doc_id] == 2 for doc_id in range(0, 150, 3)
    )
    assert Counter(doc_id % 3 for doc_id in doc_counts.elements()) == pytest.approx(
        {0: 100, 1: 250 / 3, 2: 125 / 3}, abs=1
    )
    order_rows = to_dicts(spark.read.parquet(f"{corpus_dir}/order"))
    assert Counter(row["doc_id"] for row in order_rows) == doc_counts
    assert len({(row["slot"], row["slot_offset"]) for row in order_rows}) == len(
        order_rows
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_handle_unfiltered_edge_cases(spark, stage):
    assert (
        stage(spark, create_test_df(spark, edge_case_documents()), "unused")
        .filter("doc_id = 9012")
        .count()
        >= 1
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).count() == 0
