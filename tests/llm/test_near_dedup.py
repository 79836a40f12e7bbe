import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from netlens.llm import linkage
from netlens.llm.components import label_components
from netlens.llm.linkage import link_within_groups, split_into_parts
from netlens.llm.minhash import MinHash
from netlens.llm.near_dedup import find_near_duplicates
from netlens.llm.prefix_filter import rare_shingle_groups
from tests.llm.corpora import (
    Doc,
    connected_components,
    create_test_df,
    lower_ascii,
    edge_case_documents,
    generate_text,
    count_rows,
    split_words,
)
from tests.support import configured, to_mapping


def expected_near_dedup(docs, width):
    shingle_sets = []
    for doc in docs:
        words = split_words(lower_ascii(doc.text or ""))
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, 1))
                if words
            }
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    components = connected_components(range(len(docs)), edges)
    for i, doc in enumerate(docs):
        min_doc_id = min(
            (docs[j].doc_id for j in components[i] if docs[j].doc_id is not None),
            default=None,
        )
        yield doc.doc_id, len(shingle_sets[i]), min_doc_id, doc.doc_id == min_doc_id


def mutate_text(text, n_changes, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"changed{rng.randrange(3)}"
    return " ".join(words)


def make_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize(
    ("width", "blocks"), [(2, {"block_texts": 16, "block_shingles": 1500}), (5, {})]
)
def test_components_match_brute_force(spark, width, blocks):
    rng = random.Random(width)
    texts = [generate_text(seed, 60) for seed in range(40)]
    texts += [
        mutate_text(generate_text(seed % 20, 60), rng.randrange(4), rng).swapcase()
        for seed in range(60)
    ]
    texts += [
        mutate_text(generate_text(99, 100), rng.randrange(16 // width + 1), rng)
        for _ in range(200)
    ]
    texts += [
        make_numbered_words(1000 + 8 * step, 1100 + 8 * step) for step in range(30)
    ]
    texts += [
        make_numbered_words(0, 99 + width),
        make_numbered_words(0, 79 + width),
        make_numbered_words(200, 299 + width),
        make_numbered_words(200, 278 + width),
    ]
    rng.shuffle(texts)
    docs = [*map(Doc, range(len(texts)), texts), *edge_case_documents()]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        report_df = find_near_duplicates(
            create_test_df(spark, docs), MinHash(shingle_words=width), **blocks
        )
    assert count_rows(
        report_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == Counter(expected_near_dedup(docs, width))


def make_templated_page(page, n_unique_words):
    """Build a page of 100 template words plus unique words; with 25 unique words, Jaccard similarity is about 2/3."""
    return f"{make_numbered_words(0, 100)} {make_numbered_words(1000 * page + 1000, 1000 * page + 1000 + n_unique_words)}"


def test_finds_all_near_duplicates_among_templated_pages(spark):
    rng = random.Random(3)
    texts = [make_templated_page(page, rng.randrange(14, 60)) for page in range(300)]
    texts += [mutate_text(text, rng.randrange(1, 10), rng) for text in texts[:80]]
    texts += [
        make_templated_page(page, n_unique_words)
        for page, n_unique_words in enumerate((9, 10, 12, 13), start=300)
    ]
    docs = [*map(Doc, range(len(texts)), texts), *edge_case_documents()]
    report_df = find_near_duplicates(
        create_test_df(spark, docs),
        MinHash(shingle_words=2),
        block_texts=8,
        block_shingles=1500,
    )
    assert count_rows(
        report_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == Counter(expected_near_dedup(docs, 2))


def test_row_replication_scales_linearly_with_templated_pages(spark, monkeypatch):
    original_scan = linkage._scan
    scanned_rows = Counter()

    def counting_scan(tiles, details, **options):
        scanned_rows[n_pages, "text" in details.columns] += tiles.count()
        return original_scan(tiles, details, **options)

    monkeypatch.setattr(linkage, "_scan", counting_scan)
    for n_pages in (6000, 12_000):
        docs_df = create_test_df(
            spark, (Doc(page, make_templated_page(page, 25)) for page in range(n_pages))
        )
        assert (
            find_near_duplicates(docs_df, MinHash(shingle_words=2))
            .filter("kept")
            .count()
            == n_pages
        )
        assert scanned_rows[n_pages, True] < 1.2 * n_pages
    assert scanned_rows[12_000, False] < 2.5 * scanned_rows[6000, False]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_prefix_filter_groups_all_pairs_meeting_threshold(spark, percent):
    rng = random.Random(percent)
    word_sets = [set(rng.sample(range(16), rng.randrange(1, 15))) for _ in range(150)]
    texts_df = create_test_df(
        spark,
        ((n, " ".join(map(str, words))) for n, words in enumerate(word_sets)),
        "vertex long, text string",
    )
    members_df = texts_df.selectExpr("vertex % 2 AS group", "vertex")
    parts = [set() for _ in word_sets]
    for vertex, part in count_rows(
        rare_shingle_groups(members_df, texts_df, MinHash(1, percent)), "vertex", "part"
    ):
        parts[vertex].add(part)
    for (i, left), (j, right) in combinations(enumerate(word_sets), 2):
        if (i - j) % 2 or 100 * len(left & right) >= percent * len(left | right):
            assert bool(parts[i] & parts[j]) == ((i - j) % 2 == 0)


def test_large_group_is_not_split_when_splitting_costs_more(spark):
    large_groups_df = spark.range(60).selectExpr(
        "id DIV 20 AS group", "id AS vertex", "1L AS weight", "id AS component"
    )
    pairs_df = large_groups_df.filter("group = 0").selectExpr(
        "group", "vertex", "100 + vertex DIV 2 AS part"
    )
    overlapping_df = large_groups_df.filter("group = 1").selectExpr(
        "group", "vertex", "explode(sequence(200L, 205L)) AS part"
    )
    regrouped_df = split_into_parts(
        large_groups_df, lambda _: pairs_df.union(overlapping_df), block_weight=2
    )
    assert count_rows(regrouped_df, "vertex", "group") == Counter(
        (n, 100 + n // 2 if n < 20 else 1) for n in range(40)
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_estimates_are_unbiased_and_pairs_at_threshold_are_candidates(bits):
    minhash = MinHash(shingle_words=1, bits=bits)

    def build_sketches(shift):
        texts = [
            make_numbered_words(1000 * pair + shift, 1000 * pair + shift + 90).encode()
            for pair in range(2000)
        ]
        return minhash.sketch(
            np.stack([minhash.minima(minhash.shingles(text)) for text in texts])
        )

    (keys, signatures), (near_keys, near_signatures), (far_keys, far_signatures) = (
        build_sketches(0),
        build_sketches(10),
        build_sketches(500),
    )
    assert signatures.shape == (2000, 32 * bits)
    assert minhash.estimate(signatures, near_signatures).mean() == pytest.approx(
        0.8, abs=0.005
    )
    assert minhash.estimate(signatures, far_signatures).mean() == pytest.approx(
        0, abs=0.005
    )
    assert minhash.estimate(signatures, near_signatures).min() >= minhash.least_estimate
    assert (keys == near_keys).any(axis=1).all() and not (keys == far_keys).any()


def partition(labels):
    return set(connected_components(labels, labels.items()).values())


def test_large_duplicate_cluster_needs_linear_number_of_comparisons(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def build_matcher(rows):
        is_duplicate = rows["vertex"].to_numpy() >= 3

        def are_linked(left, right):
            comparisons.add(len(left))
            return is_duplicate[left] & is_duplicate[right]

        return are_linked

    members_df = spark.range(20_000).selectExpr(
        "7L AS group", "id AS vertex", "1 AS weight"
    )
    labels = to_mapping(
        link_within_groups(members_df, members_df.select("vertex"), build_matcher, 200),
        "vertex",
        "component",
    )
    assert set(labels) == set(range(3, 20_000)) and len(set(labels.values())) == 1
    assert comparisons.value < 5 * 20_000


def test_labels_connected_components_across_multiple_tasks(spark):
    rng = random.Random(5)
    edges = [(vertex, vertex + 1) for vertex in range(300)] + [
        (-1, 1000 + leaf) for leaf in range(300)
    ]
    edges += [tuple(rng.sample(range(2000, 2500), 2)) for _ in range(300)]
    components_df = label_components(
        spark.createDataFrame(edges, "left long, right long"), edges_per_task=200
    )
    expected = connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    assert partition(to_mapping(components_df, "vertex", "component")) == set(
        expected.values()
    )


def test_empty_input(spark):
    assert find_near_duplicates(create_test_df(spark, [])).count() == 0
