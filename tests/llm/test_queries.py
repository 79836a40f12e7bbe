"""Tests for the predefined queries against the sample corpus."""

from statistics import mean

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from netlens.llm import equivalents, queries
from netlens.llm.__main__ import main
from netlens.llm.corpus import extract_document_urls, read_corpus
from netlens.llm.quality_classifier import classify_quality
from tests.llm.corpora import sha256
from tests.llm.test_secret_scan import find_strong_spans
from tests.support import assert_tables_equal, to_dicts, to_mapping, read_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            queries.exact_duplicates,
            equivalents.EXACT_DUPLICATES_SQL,
            id="exact_duplicates",
        ),
        pytest.param(
            queries.near_duplicates,
            equivalents.NEAR_DUPLICATES_SQL,
            id="near_duplicates",
        ),
        pytest.param(
            queries.common_lines, equivalents.COMMON_LINES_SQL, id="common_lines"
        ),
        pytest.param(
            queries.rule_verdicts, equivalents.RULE_VERDICTS_SQL, id="rule_verdicts"
        ),
        pytest.param(
            queries.filter_orders, equivalents.FILTER_ORDERS_SQL, id="filter_orders"
        ),
    ],
)
def test_query_matches_equivalent_sql(spark, sample_data, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "labels"):
            conn.read_parquet(f"{sample_data}/{name}.parquet").create_view(name)
        assert_tables_equal(query(spark, sample_data), pa.table(conn.sql(statement)))


def test_secret_digests_match_reference(spark, sample_data):
    expected = {
        doc["doc_id"]: find_strong_spans(doc["text"])
        for doc in read_rows(sample_data, "documents")
    }
    actual = to_dicts(queries.secret_spans(spark, sample_data))
    assert len(actual) == len(expected) and any(expected.values())
    for row in actual:
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in expected[row["doc_id"]]
        ]
        assert row["base_sha256"] == sha256(",".join(spans)) and set(spans) <= set(
            row["spans"].split(",")
        )
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_url_mix_and_encoding_queries_cover_all_input_rows(spark, sample_data):
    verdicts = to_mapping(
        queries.url_verdicts(spark, sample_data), "page_id", "verdict"
    )
    assert len(verdicts) == len(read_rows(sample_data, "pages")) and set(
        verdicts.values()
    ) == {"allow", "block"}

    n_docs = len(read_rows(sample_data, "documents"))
    n_rows, total_words, sampled_words = (
        queries.source_mix(spark, sample_data)
        .agg(F.count("*"), F.sum("size"), F.sum("taken"))
        .first()
    )
    assert (n_rows, sampled_words) == (n_docs, pytest.approx(1.5 * total_words, abs=20))
    assert (
        queries.nbest_pieces(spark, sample_data).filter("round_trip").count() == n_docs
    )


def test_classifier_agrees_with_held_out_labels(spark, sample_data):
    docs_df, labels_df, pages_df = (
        read_corpus(spark, sample_data, name)
        for name in ("documents", "labels", "pages")
    )
    predictions = to_mapping(
        classify_quality(
            docs_df,
            labels_df.filter("doc_id % 3 != 0"),
            extract_document_urls(pages_df),
        ),
        "doc_id",
        "kept",
    )
    held_out = [
        label for label in read_rows(sample_data, "labels") if label["doc_id"] % 3 == 0
    ]
    assert (
        mean(predictions[label["doc_id"]] for label in held_out if label["quality"])
        >= 0.97
    )
    assert (
        mean(predictions[label["doc_id"]] for label in held_out if not label["quality"])
        <= 0.1
    )


def test_query_runs_from_cli(spark, sample_data, tmp_path):
    main(
        [
            "exact_duplicates",
            "--data",
            sample_data,
            "--out",
            str(tmp_path / "groups.parquet"),
        ]
    )
    assert len(read_rows(str(tmp_path), "groups")) == len(
        read_rows(sample_data, "documents")
    )
