import codecs
import random
from collections import Counter
from statistics import mean

import numpy as np
import pytest

from netlens.llm.batches import mix64
from netlens.llm.corpus import SCHEMAS
from netlens.llm.quality_classifier import (
    CoTrainingSettings,
    _fit_logistic_regression,
    classify_quality,
    co_train,
)
from netlens.llm.quality_features import (
    TRIGRAM_SLOTS,
    extract_features,
    hash_trigram_features,
)
from tests.llm.corpora import (
    Doc,
    create_test_df,
    edge_case_documents,
    generate_text,
    count_rows,
    split_words,
)
from tests.support import to_dicts, to_mapping


def stuttered(text):
    """Create corrupted test text by repeating each of the first ten words eight times."""
    return " ".join(word for word in text.split()[:10] for _ in range(8))


def ornate(text):
    """Create corrupted test text by replacing some letters with symbols, preserving word lengths."""
    return text.replace("a", "#").replace("o", "$")


def rotated(text):
    """Create corrupted test text with ROT13, preserving the original's text statistics."""
    return codecs.encode(text, "rot13")


def scrambled(text):
    """Create corrupted test text with a random substitution cipher seeded by the text."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    cipher = "".join(random.Random(text).sample(letters, len(letters)))
    return text.translate(
        str.maketrans(letters + letters.upper(), cipher + cipher.upper())
    )


def test_distinguishes_letter_substituted_text_from_prose(spark):
    docs = [
        Doc(n, (str, rotated, str, scrambled)[n % 4](generate_text(n, 40 + n % 97)))
        for n in range(1200)
    ]
    labels_df = create_test_df(
        spark, [(doc_id, 1 - doc_id % 2, 0) for doc_id in range(600)], SCHEMAS["labels"]
    )
    held_out = to_dicts(
        classify_quality(create_test_df(spark, docs), labels_df).filter("doc_id >= 600")
    )
    assert mean(row["kept"] == (row["doc_id"] % 2 == 0) for row in held_out) > 0.99


@pytest.mark.parametrize(
    "text", ["a", "né 😀", generate_text(1, 30), generate_text(2, 30_000)], ids=len
)
def test_hashed_trigram_features_match_reference(text):
    padded_bytes = f" {' '.join(text.split())} ".encode()
    sketch = np.zeros(TRIGRAM_SLOTS)
    trigrams = Counter(
        padded_bytes[start : start + 3] for start in range(len(padded_bytes) - 2)
    )
    for trigram, count in trigrams.items():
        sign_hash, bucket = divmod(
            int(mix64(np.array([int.from_bytes(trigram)], np.uint64))[0]), TRIGRAM_SLOTS
        )
        sketch[bucket] += -count if sign_hash % 2 else count
    length_weight = trigrams.total() / (trigrams.total() + 100)
    expected = [length_weight, *(length_weight * sketch / np.linalg.norm(sketch))]
    assert hash_trigram_features(text.encode().split()) == pytest.approx(
        expected, abs=1 / 512
    )


def test_co_training_learns_unlabelled_spam_type(spark):
    """Only repeated-word spam is labelled. Its host also has symbol spam, a little of which appears on a good host."""
    doc_specs = (
        [(str, "good")] * 700
        + [(stuttered, "farm")] * 300
        + [(ornate, "farm")] * 200
        + [(ornate, "good")] * 6
    )
    docs = [
        Doc(doc_id, transform(generate_text(doc_id, 80)))
        for doc_id, (transform, _) in enumerate(doc_specs)
    ]
    urls = [
        (doc_id, f"https://www.{site}.test/{doc_id}")
        for doc_id, (_, site) in enumerate(doc_specs)
    ]
    labels_df = create_test_df(
        spark,
        [(doc_id, int(doc_id < 700), 0) for doc_id in range(400, 1000)],
        SCHEMAS["labels"],
    )
    features_df = extract_features(
        create_test_df(spark, docs),
        create_test_df(spark, urls, "doc_id long, url string"),
    )

    baseline, co_trained = (
        co_train(
            features_df, labels_df, CoTrainingSettings(exchanges=n, pseudo_labels=60)
        )
        for n in (0, 3)
    )
    assert co_trained.taught == {"content": 360, "metadata": 360}
    baseline_scores, co_trained_scores = (
        to_mapping(model.score(features_df), "doc_id", "content_score")
        for model in (baseline, co_trained)
    )
    assert all(
        baseline_scores[doc_id] > 0.5 > co_trained_scores[doc_id]
        for doc_id in range(1200, 1206)
    )
    assert all(co_trained_scores[doc_id] > 0.5 for doc_id in range(400))


def test_scores_are_calibrated_with_noisy_labels_and_uninformative_metadata(spark):
    rng = random.Random(2)
    texts = [
        (stuttered if doc_id % 4 == 0 else str)(generate_text(doc_id, 80))
        for doc_id in range(4000)
    ]
    docs = [
        Doc(doc_id, text, source=f"s{rng.randrange(9)}")
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int((doc_id % 4 != 0) != (rng.random() < 0.15)), 0)
        for doc_id in range(3000)
    ]
    report_df = classify_quality(
        create_test_df(spark, docs),
        create_test_df(spark, labels, SCHEMAS["labels"]),
        training=CoTrainingSettings(2500),
    )
    held_out = to_dicts(report_df.filter("doc_id >= 3000"))
    assert mean(row["kept"] == (row["doc_id"] % 4 != 0) for row in held_out) > 0.99
    assert mean(row["score"] for row in held_out if row["kept"]) == pytest.approx(
        0.85, abs=0.04
    )


def test_logistic_regression_fit_matches_gradient_descent():
    rng = np.random.default_rng(1)
    design_matrix = np.column_stack([np.ones(200), rng.standard_normal((200, 4))])
    labels = rng.logistic(size=200) < design_matrix @ [0.5, 2, -1, 0, 1]
    weights = np.zeros(5)
    for _ in range(3000):
        weights -= 0.01 * (
            design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ weights)) - labels)
            + 3 * weights
        )
    assert _fit_logistic_regression(
        design_matrix[:, 1:], labels, np.zeros(5), penalty=3
    ) == pytest.approx(weights, abs=1e-5)


def test_handles_edge_case_documents_and_labels(spark):
    docs = [
        Doc(n, (stuttered if n % 2 else str)(generate_text(n, 40))) for n in range(200)
    ] + edge_case_documents()
    labels = [(doc_id, 1 - doc_id % 2, None) for doc_id in range(200)]
    labels += [(1, 1, 0), (2, None, 0), (None, 0, 0), (9001, 1, 0)]
    urls = [(1, None), (2, "http://b.test/"), (2, "http://a.test/"), (None, "x")]
    urls = create_test_df(spark, urls, "doc_id long, url string")
    report_rows = to_dicts(
        classify_quality(
            create_test_df(spark, docs),
            create_test_df(spark, labels, SCHEMAS["labels"]),
            urls,
        )
    )

    assert Counter(
        (row["doc_id"], row["score"] == 0) for row in report_rows
    ) == Counter((doc.doc_id, not split_words(doc.text)) for doc in docs)
    kept_ids = {row["doc_id"] for row in report_rows if row["kept"]}
    assert kept_ids >= {*range(0, 200, 2), 9006, 9007} and not kept_ids & set(
        range(1, 200, 2)
    )
    assert len({row["score"] for row in report_rows if row["doc_id"] == 9007}) == 1


def test_keeps_all_documents_when_labels_are_empty(spark):
    empty_labels_df = create_test_df(spark, [], SCHEMAS["labels"])
    report_df = classify_quality(
        create_test_df(spark, [Doc(1, "some text")]), empty_labels_df
    )
    assert count_rows(report_df, "score", "kept") == {(0.5, True): 1}
    assert classify_quality(create_test_df(spark, []), empty_labels_df).count() == 0
