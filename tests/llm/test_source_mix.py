import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from netlens.llm.source_mix import assign_cyclic_weights, find_golden_stride, plan_mix
from tests.llm.corpora import (
    Doc,
    create_test_df,
    edge_case_documents,
    generate_text,
    count_rows,
    split_words,
)
from tests.support import to_multiset, configured, to_dicts

BLOCK_WORDS = 64


def make_corpus():
    rng = random.Random(4)
    sources = ["hot"] * 12 + ["a", "a", "B", "c", "d", "é", "😀", "\uffff", None]
    docs = [
        Doc(n, generate_text(n, rng.randrange(1, 300)), source=rng.choice(sources))
        for n in range(900)
    ]
    return [*docs, *edge_case_documents(), Doc(8000, " ", source="wordless")]


def expected_targets(docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        words_per_weight = (
            Fraction(3, 2) * sizes.total() - sum(capped.values())
        ) / sum(weights[s] for s in sizes if s not in capped)
        newly_capped = {
            s: 2 * size
            for s, size in sizes.items()
            if s not in capped and words_per_weight * weights[s] > 2 * size
        }
        if not newly_capped:
            return sizes, {
                source: capped.get(source, words_per_weight * weights[source])
                for source in sizes
            }
        capped |= newly_capped


def build_mix_plan(docs_df, seed=0):
    return plan_mix(
        docs_df,
        assign_cyclic_weights(docs_df, (5, 2, 1)),
        volume=1.5,
        max_epochs=2,
        block_words=BLOCK_WORDS,
        seed=seed,
    )


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(create_test_df(spark, make_corpus()))


def test_sampled_word_counts_match_source_targets(mix):
    sizes, targets = expected_targets(make_corpus())
    report_rows = to_dicts(mix.report())
    sampled_words = Counter()
    assert Counter((row["doc_id"], row["size"]) for row in report_rows) == Counter(
        (doc.doc_id, len(split_words(doc.text))) for doc in make_corpus()
    )
    for row in report_rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(float(targets[row["source"]]))
        epochs = row["target"] / max(row["source_size"], 1)
        assert (
            math.floor(epochs) * row["size"]
            <= row["taken"]
            <= math.ceil(epochs) * row["size"]
            <= 2 * row["size"]
        )
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_every_schedule_prefix_preserves_source_proportions(mix):
    blocks = defaultdict(list)
    for segment in to_dicts(mix.schedule.orderBy("slot", "slot_offset")):
        assert segment["slot_offset"] == sum(
            previous["n_words"] for previous in blocks[segment["slot"]]
        )
        blocks[segment["slot"]].append(segment)
    assert list(blocks) == list(range(len(blocks)))
    assert all(
        len({segment["source"] for segment in block}) == 1 for block in blocks.values()
    )

    for source in {block[0]["source"] for block in blocks.values()}:
        source_mask = np.array(
            [block[0]["source"] == source for block in blocks.values()]
        )
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 5
        source_blocks = [
            block for block in blocks.values() if block[0]["source"] == source
        ]
        assert all(
            sum(segment["n_words"] for segment in block) == BLOCK_WORDS
            for block in source_blocks[:-1]
        )
        epochs = [segment["epoch"] for block in source_blocks for segment in block]
        assert epochs == sorted(epochs)


def test_whole_documents_are_repeated_by_rounded_epoch_count(spark, mix):
    expected = Counter()
    for row in to_dicts(mix.report().filter("size > 0")):
        expected[row["doc_id"], row["size"]] += (
            row["taken"] + row["size"] // 2
        ) // row["size"]
    sampled_docs = to_dicts(
        mix.documents(create_test_df(spark, make_corpus())).select("doc_id", "text")
    )
    assert (
        Counter((row["doc_id"], len(split_words(row["text"]))) for row in sampled_docs)
        == +expected
    )


def test_documents_are_sorted_by_slot_within_partitions(spark, mix):
    slots_by_partition = defaultdict(list)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for row in to_dicts(
            mix.documents(create_test_df(spark, make_corpus())).select(
                F.spark_partition_id().alias("part"), "slot"
            )
        ):
            slots_by_partition[row["part"]].append(row["slot"])
    assert len(slots_by_partition) > 1 and all(
        slots == sorted(slots) for slots in slots_by_partition.values()
    )


def test_plan_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        rerun_report = to_multiset(
            build_mix_plan(create_test_df(spark, make_corpus()[::-1])).report()
        )
    assert (
        rerun_report
        == to_multiset(mix.report())
        != to_multiset(
            build_mix_plan(create_test_df(spark, make_corpus()), seed=1).report()
        )
    )


def test_skips_sources_without_positive_weight_and_enforces_max_epochs(spark):
    docs_df = create_test_df(
        spark,
        [Doc(doc_id, "w " * 10, source=source) for doc_id, source in enumerate("abcd")],
    )
    weight_rows = [("a", 1.0), ("a", 1.0), ("b", -1.0), ("c", None), ("z", 9.0)]
    weights_df = create_test_df(spark, weight_rows, "source string, weight double")
    report_df = plan_mix(docs_df, weights_df, volume=5, max_epochs=3).report()
    assert count_rows(report_df, "source", "taken") == Counter(
        [("a", 30), ("b", 0), ("c", 0), ("d", 0)]
    )


def test_stride_is_coprime_with_slot_count():
    assert all(
        math.gcd(find_golden_stride(n_slots), n_slots) == 1
        for n_slots in [*range(1, 500), 223_092_870, 10**12]
    )


def test_empty_input(spark):
    docs_df = create_test_df(spark, [])
    assert build_mix_plan(docs_df).report().count() == 0
