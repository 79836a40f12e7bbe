"""Compare queries with row-by-row reference implementations that are independent of their SQL."""

from collections import Counter, defaultdict
from datetime import UTC, datetime
from functools import cache
from statistics import fmean

import pytest

from netlens.operators import profiles
from netlens.operators.metrics import METRIC_NAMES
from netlens.plans import flows, hosts, metrics
from netlens.plans.catalog import QUERIES
from tests.plain_reports import ReferenceReports
from tests.support import (
    to_multiset,
    to_dicts,
    run_reference_query,
    physical_plan,
    recorded_plans,
)

get_reference_reports = cache(ReferenceReports)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(ReferenceReports, name)]
)
def test_query_matches_reference_implementation(spark, awkward_data, name):
    expected = Counter(getattr(get_reference_reports(awkward_data), name)())
    assert expected and to_multiset(QUERIES[name](spark, awkward_data)) == expected


@pytest.mark.parametrize("name", ["traffic_profile_audit", "ids_event_correlation"])
def test_query_without_sql_matches_reference_on_sample_data(spark, sample_data, name):
    assert to_multiset(QUERIES[name](spark, sample_data)) == Counter(
        getattr(get_reference_reports(sample_data), name)()
    )


def test_trends_aggregate_minute_aligned_metrics(spark, any_data):
    buckets = defaultdict(list)
    for row in to_dicts(run_reference_query("metric_minute_align", any_data)):
        for metric, minutes in (
            (name, width)
            for name in METRIC_NAMES
            for width in (5, 60)
            if row[name] is not None
        ):
            start = datetime.fromtimestamp(
                row["timestamp_ms"] // (minutes * 60_000) * minutes * 60, UTC
            )
            buckets[row["ip"], metric, minutes, start, row["hostname"]].append(
                row[metric]
            )
    actual = to_multiset(metrics.metric_trends(spark, any_data))
    assert Counter(row[:5] for row in actual.elements()) == Counter(set(buckets))
    for row in actual:
        values = buckets[row[:5]]
        assert row[5:] == (
            len(values),
            min(values),
            pytest.approx(fmean(values), rel=1e-12),
            max(values),
        )


def test_many_conversations_are_matched_to_profiles_without_shuffle(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(profiles, "_FEW_CONVERSATIONS", 10)
    matched_df = flows.flow_profile_match(spark, awkward_data)
    plan = physical_plan(matched_df)
    assert to_multiset(matched_df) == Counter(
        get_reference_reports(awkward_data).flow_profile_match()
    )
    assert (
        plan.count("FileScan") == 1
        and "hashpartitioning" not in plan
        and "Generate" not in plan
    )


def test_metric_sync_scans_samples_once(spark, sample_data):
    with recorded_plans(spark) as plans:
        metrics.metric_sync(spark, sample_data, runs=1)
    assert "".join(plans).count("ReadSchema: struct<itemid:bigint,clock:bigint") == 1
