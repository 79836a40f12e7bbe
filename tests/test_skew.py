"""Test the operators that spread hot keys across tasks and limit broadcast size."""

from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from netlens.operators import ranking, trailing
from netlens.operators.graph import shortest_hops
from netlens.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    HotKeyLookup,
    KeyBloomFilter,
    Lookup,
)
from netlens.operators.trailing import add_trailing_counts
from netlens.plans.indexes import flow_result_page
from netlens.schemas import LONG, TEXT, TIME, make_struct
from tests.support import (
    ago,
    assert_tables_equal,
    configured,
    to_dicts,
    to_mapping,
    physical_plan,
    recorded_plans,
    table,
)

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table of 30,000 rows, a third of which have key 0."""
    return spark.range(0, 30_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    )


@pytest.fixture
def entries(spark):
    return (
        spark.range(8000)
        .groupBy((F.col("id") % 4000).alias("key"))
        .agg(F.max("id").alias("value"))
    )


def largest_partition_share(df):
    partition_sizes = Counter(
        row["task"] for row in to_dicts(df.withColumn("task", F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_small_lookup_is_broadcast_without_shuffling_facts(facts, entries):
    plan = physical_plan(Lookup(entries, ["key"]).attach(facts))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("kind", [Lookup, HotKeyLookup])
def test_lookup_over_broadcast_limit_uses_salted_join(spark, facts, entries, kind):
    with configured(spark, {BROADCAST_BYTES_SETTING: "1000", **NO_COALESCE_CONF}):
        joined_df = kind(entries, ["key"]).attach(facts)
        assert_tables_equal(
            joined_df, facts.join(entries, "key", "left").select("id", "key", "value")
        )
        assert "Broadcast" not in physical_plan(joined_df)
        assert largest_partition_share(joined_df) < 0.15


def test_salting_spreads_identical_rows_across_partitions(spark, facts, entries):
    with configured(spark, {BROADCAST_BYTES_SETTING: "1000", **NO_COALESCE_CONF}):
        assert (
            largest_partition_share(
                Lookup(entries, ["key"]).attach(facts.select("key"))
            )
            < 0.2
        )


def test_aqe_splits_partitions_still_skewed_after_salting(spark, facts, entries):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
    }
    with configured(
        spark, {BROADCAST_BYTES_SETTING: "1000", **NO_COALESCE_CONF, **skew_join_conf}
    ):
        counts = (
            Lookup(entries, ["key"])
            .attach(facts.select("key"))
            .groupBy("key")
            .agg(F.count("value").alias("n"))
        )
        assert to_mapping(counts, "key", "n")[0] == facts.filter("key = 0").count()
        assert "skew=true" in physical_plan(counts)


def test_row_numbers_are_consecutive_across_range_partitions(spark, facts):
    df = facts.select("id", F.nullif(F.col("key") % 7, F.lit(6)).alias("key"))
    with configured(spark, NO_COALESCE_CONF):
        actual = to_mapping(
            ranking.number_rows(df, [F.desc("id")], within=["key"]), "id", "row_pos"
        )
    next_pos, expected = Counter(), {}
    for row in sorted(to_dicts(df), key=lambda row: -row["id"]):
        expected[row["id"]] = next_pos[row["key"]]
        next_pos[row["key"]] += 1
    assert actual == expected


def test_all_pages_but_the_last_are_full(spark, facts):
    with configured(spark, NO_COALESCE_CONF):
        rows = to_dicts(ranking.paginate(facts, ["key", "id"], page_size=7000))
    sorted_rows = sorted(rows, key=lambda row: (row["key"], row["id"]))
    assert [(row["page_no"], row["page_pos"]) for row in sorted_rows] == [
        divmod(pos, 7000) for pos in range(30_000)
    ]


def test_page_can_be_fetched_at_any_offset(spark):
    result = ranking.OrderedResult(spark.range(120_000), [F.desc("id")])
    for offset in (0, 17, 119_995, 200_000):
        expected = [
            (119_999 - pos, pos) for pos in range(offset, min(offset + 10, 120_000))
        ]
        assert [tuple(row) for row in result.page(10, offset).collect()] == expected


def test_deduplication_does_not_shorten_early_page(spark):
    duplicates_df = spark.range(5000).select((F.col("id") % 100).alias("id"))
    page = ranking.OrderedResult(duplicates_df, ["id"], distinct=True).page(3, 4)
    assert [tuple(row) for row in page.collect()] == [(4, 4), (5, 5), (6, 6)]


def test_shortest_hops_does_not_shuffle_edges_on_each_hop(spark):
    edges = spark.range(1, 3000).selectExpr(
        "IF(id < 2000, 0, id - 1000) AS source", "id AS target"
    )
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), recorded_plans(spark) as plans:
        hops = to_mapping(
            shortest_hops(edges, spark.range(1).toDF("vertex")), "vertex", "hops"
        )
    assert Counter(hops.values()) == {0: 1, 1: 1999, 2: 1000}
    assert sum("Bucketed: true" in plan for plan in plans) == 3


def test_top_rows_per_key_applies_partial_limit_before_shuffle(facts):
    assert "Partial" in physical_plan(
        ranking.top_rows_per_key(facts, ["key"], ["id"], 1000)
    )


def test_trailing_counts_match_binary_search_per_probe(spark, either_join):
    rng, lookback = Random(3), timedelta(seconds=25)

    def make_rows(count):
        timestamps = (
            ago(seconds=rng.randrange(0, 300, 5), microseconds=n % 3 // 2)
            for n in range(count)
        )
        return [
            {"id": n, "key": rng.choice("aaaaaabcdefg"), "ts": ts}
            for n, ts in enumerate(timestamps)
        ]

    probes = [*make_rows(300), {"id": -1, "key": "z", "ts": ago()}]
    events = make_rows(200)
    schema = make_struct(id=LONG, key=TEXT, ts=TIME)
    times_by_key = defaultdict(list)
    for event in sorted(events, key=lambda event: event["ts"]):
        times_by_key[event["key"]].append(event["ts"])
    actual = to_dicts(
        add_trailing_counts(
            table(spark, schema, probes),
            table(spark, schema, events * 2),
            ["key"],
            lookback,
        )
    )
    assert sorted(row["id"] for row in actual) == sorted(
        probe["id"] for probe in probes
    )
    for row in actual:
        event_times = times_by_key[row["key"]]
        in_window = event_times[
            bisect_left(event_times, row["ts"] - lookback) : bisect_left(
                event_times, row["ts"]
            )
        ]
        expected = (
            len(in_window),
            min(in_window, default=None),
            max(in_window, default=None),
        )
        assert (row["events"], row["first_event"], row["last_event"]) == expected


@pytest.mark.parametrize(
    ("limit", "most_others"), [("100000", 900), ("500", 29_000), ("0", 29_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, limit, most_others):
    with configured(spark, {BROADCAST_BYTES_SETTING: limit}):
        filtered_df = KeyBloomFilter(spark.range(0, 30_000, 30), ["id"]).sift(
            spark.range(30_000).selectExpr("int(id) AS id")
        )
    counts_by_false_positive = Counter(
        row["id"] % 30 > 0 for row in to_dicts(filtered_df)
    )
    assert (
        counts_by_false_positive[False] == 1000
        and counts_by_false_positive[True] <= most_others
    )


def test_trailing_counts_avoid_shuffling_unmatched_events_and_split_hot_keys(
    spark, facts, monkeypatch
):
    monkeypatch.setattr(trailing, "ROWS_PER_TASK", 500)
    events = facts.withColumn("ts", F.timestamp_seconds("id"))
    with configured(spark, {BROADCAST_BYTES_SETTING: "5000"}), recorded_plans(
        spark
    ) as plans:
        actual = to_dicts(
            add_trailing_counts(
                events.filter("id % 100 = 0"), events, ["key"], timedelta(seconds=6000)
            )
        )
    assert len(actual) == 300 and not any(
        "SortMergeJoin" in plan and "posexplode" in plan for plan in plans
    )
    for row in actual:
        in_window = [
            n
            for n in range(max(row["id"] - 6000, 0), row["id"])
            if (n % 5000 if n % 3 else 0) == row["key"]
        ]
        bounds = [
            row[column].timestamp()
            for column in ("first_event", "last_event")
            if row[column]
        ]
        assert (row["events"], bounds) == (
            len(in_window),
            in_window[:1] + in_window[-1:],
        )
