"""Test related alert lists against a brute-force comparison of every seed with every alert."""

from collections import Counter
from datetime import timedelta
from random import Random

from netlens.operators import ranking
from netlens.operators.related import alert_seeds, list_related_alerts
from netlens.plans import alerting
from netlens.schemas import ALERTS, TIME, make_struct, string_fields
from netlens.sources.tables import read_table
from tests.plain import EPOCH, IP_COLUMNS, read_utc_rows
from tests.support import ago, to_multiset, to_mapping, recorded_plans, table

SEEDS_SCHEMA = make_struct(
    **string_fields("bucket", "alert_name", *IP_COLUMNS), since=TIME, until=TIME
)


def test_lists_all_related_alerts_in_each_seed_time_range(
    spark, awkward_data, either_join
):
    rng, alerts = Random(2), list(
        {row["alert_id"]: row for row in read_utc_rows(awkward_data, "alerts")}.values()
    )
    alerts.sort(key=lambda row: (-row["ts"].timestamp(), row["alert_id"]))
    seeds = []
    for i, alert in enumerate(alerts):
        since, until = sorted(row["ts"] for row in rng.sample(alerts, 2))
        since, until = rng.choice(
            [(since, until)] * 5 + [(None, until), (since, None), (until, since)]
        )
        seeds.append(alert | {"bucket": str(i), "since": since, "until": until})

    expected = Counter()
    for seed in seeds:
        same_ips = (
            row
            for row in alerts
            if all(row[column] == seed[column] for column in IP_COLUMNS if seed[column])
        )
        matches = (
            row
            for row in same_ips
            if row["alert_name"] == seed["alert_name"] is not None
        )
        in_range = (
            row
            for row in matches
            if (seed["since"] or EPOCH) <= row["ts"] < (seed["until"] or ago(days=-1))
        )
        expected.update(
            (seed["bucket"], row["alert_id"], pos, row["mitre_id"])
            for pos, row in enumerate(in_range)
        )

    seeds, alerts = table(spark, SEEDS_SCHEMA, seeds + seeds[:9]), read_table(
        spark, awkward_data, "alerts"
    )
    with recorded_plans(spark) as plans:
        assert (
            to_multiset(
                list_related_alerts(
                    seeds, alerts, "bucket", ["mitre_id"], timedelta(hours=12)
                )
            )
            == expected
        )
    assert len(expected) > 1000 and "NestedLoop" not in "".join(plans)


def test_list_lengths_match_related_alert_counts(spark, awkward_data):
    counts = to_mapping(
        alerting.related_alert_counts(spark, awkward_data), "alert_id", "related"
    )
    related_df = alerting.related_alert_search(spark, awkward_data, seed_every=1)
    lengths = to_mapping(related_df.groupBy("seed_id").count(), "seed_id", "count")
    assert lengths == {alert_id: count for alert_id, count in counts.items() if count}


def test_long_lists_are_numbered_without_sorting_seed_alert_pairs(spark, monkeypatch):
    sorted_row_counts = []
    number_chunks = ranking.number_chunks

    def number_chunks_spy(rows, *args, **kwargs):
        sorted_row_counts.append(rows.count())
        return number_chunks(rows, *args, **kwargs)

    monkeypatch.setattr(ranking, "number_chunks", number_chunks_spy)
    # Synthetic alerts: a single rule with no IP addresses, firing twice a minute.
    alerts = table(
        spark,
        ALERTS,
        (
            {"alert_id": n, "ts": ago(minutes=n // 2), "alert_name": "a"}
            for n in range(200)
        ),
    )
    related_df = list_related_alerts(alert_seeds(alerts), alerts, "seed_id", [])
    expected = (
        (seed, n, pos)
        for seed in range(200)
        for pos, n in enumerate(range(seed // 2 * 2 + 2, 200))
    )
    assert (
        to_multiset(related_df) == Counter(expected) and max(sorted_row_counts) <= 400
    )
