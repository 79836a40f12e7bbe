"""Tests that flows are labelled with the subnet lookup version in effect at their event time."""

from collections import Counter
from datetime import timedelta
from functools import cache, partial

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F

from netlens.functions.times import TimeRange
from netlens.schemas import SUBNET_LOOKUP
from netlens.sources.memory import JobStateStore
from netlens.sources.subnet_versions import SubnetVersions
from netlens.sources.tables import read_table
from netlens.streaming.flows import (
    LABEL_FIELDS,
    open_labelled_flow_index,
    stream_labelled_flows,
)
from netlens.streaming.running import StreamSettings, stream_table
from tests.plain import IP_COLUMNS, network, networks_around, read_utc_rows
from tests.support import ago, to_multiset, read_rows, table
from tests.test_streaming import StreamFeeder

VERSION_START_TIMES = [None, ago(days=7), ago(minutes=30), ago(minutes=10)]


def labels_by(entries):
    """Return a function mapping an address to (name, privacy). `entries` must be in stored order."""
    name_by_network = {network(entry["cidr"]): entry["name"] for entry in entries}
    privacy_by_network = {
        network(entry["cidr"]): entry["privacy"]
        for entry in entries
        if entry["privacy"]
    }

    def match_longest_prefix(lookup, address):
        matches = sorted(
            networks_around(address) & lookup.keys(),
            key=lambda subnet: subnet.prefixlen,
        )
        return lookup[matches[-1]] if matches else None

    @cache
    def get_labels(address):
        return match_longest_prefix(name_by_network, address), (
            "Private"
            if match_longest_prefix(privacy_by_network, address) == "Private"
            else "Public"
        )

    return get_labels


@pytest.fixture(scope="module")
def editions(awkward_data):
    entries = read_rows(awkward_data, "subnet_lookup")
    return [entries[:12], entries, [], entries[5:25]]


@pytest.fixture(scope="module")
def wanted(awkward_data, editions):
    labellers = list(map(labels_by, editions))
    rows = Counter()
    for flow in read_utc_rows(awkward_data, "flows"):
        version_idx = sum(flow["ts"] >= start for start in VERSION_START_TIMES[1:])
        rows[
            flow["flow_id"],
            version_idx + 1,
            *(
                label
                for column in IP_COLUMNS
                for label in labellers[version_idx](flow[column])
            ),
        ] += 1
    return rows


def read_labelled_flows(spark, path):
    return to_multiset(
        open_labelled_flow_index(spark, path).read().select("flow_id", *LABEL_FIELDS)
    )


def test_running_stream_loads_new_versions_and_labels_late_flows_by_event_time(
    spark, awkward_data, tmp_path, editions, wanted
):
    def deliver_batch(df, name):
        df.write.parquet(str(tmp_path / name))
        (tmp_path / name).rename(input_dir / name)
        # The first call may return after a file listing that started before the batch arrived.
        query.processAllAvailable()
        query.processAllAvailable()

    flows_df = read_table(spark, awkward_data, "flows")
    path = str(tmp_path / "labelled")
    input_dir = tmp_path / "arrivals"
    publisher, reader = (
        SubnetVersions(spark, str(tmp_path / "versions")) for _ in range(2)
    )
    settings = StreamSettings(
        str(tmp_path / "checkpoint"), every=timedelta(milliseconds=100)
    )
    is_early = (F.col("ts") < VERSION_START_TIMES[2]) & (F.col("flow_id") < 450)
    input_dir.mkdir()
    query = stream_labelled_flows(
        stream_table(spark, str(input_dir), "flows"), reader, path, settings
    )
    try:
        for version_indices, condition, name in (
            ((0, 1), is_early, "early"),
            ((2, 3), ~is_early, "rest"),
        ):
            for version_idx in version_indices:
                publisher.publish(
                    table(spark, SUBNET_LOOKUP, editions[version_idx]),
                    VERSION_START_TIMES[version_idx],
                )
            deliver_batch(flows_df.filter(condition), name)
    finally:
        query.stop()
    assert read_labelled_flows(spark, path) == wanted


def test_replay_after_crash_produces_same_rows(
    spark, awkward_data, tmp_path, editions, wanted, either_join
):
    def fail_commit(*_, **__):
        raise RuntimeError("stopped")

    flows_df = read_table(spark, awkward_data, "flows")
    path = str(tmp_path / "labelled")
    versions = SubnetVersions(spark, str(tmp_path / "versions"))
    for entries, start in zip(editions, VERSION_START_TIMES):
        versions.publish(table(spark, SUBNET_LOOKUP, entries), start)
    feed = StreamFeeder(
        spark,
        tmp_path,
        "flows",
        partial(stream_labelled_flows, versions=versions, path=path),
    )
    with (
        pytest.MonkeyPatch.context() as patch,
        pytest.raises(StreamingQueryException, match="stopped"),
    ):
        patch.setattr(JobStateStore, "commit", fail_commit)
        feed.deliver(flows_df.filter(F.col("ts") >= VERSION_START_TIMES[2]))
    feed.deliver(flows_df.filter(F.col("ts") < VERSION_START_TIMES[2]))
    assert read_labelled_flows(spark, path) == wanted


def test_publish_is_atomic_and_requires_increasing_start_times(
    spark, tmp_path, editions
):
    versions = SubnetVersions(spark, str(tmp_path))
    lookup_df = table(spark, SUBNET_LOOKUP, editions[0])
    time_range = TimeRange.before(ago(minutes=5))
    with pytest.raises(LookupError, match="no version"):
        versions.during(time_range)
    versions.publish(lookup_df)
    cached_lookup = versions.during(time_range)
    with pytest.raises(PySparkException, match="disk full"):
        versions.publish(
            lookup_df.withColumn(
                "name", F.when(F.col("row_no") > 9, F.raise_error("disk full"))
            ),
            ago(),
        )
    versions.publish(lookup_df, ago())
    for start in (None, ago()):
        with pytest.raises(ValueError, match="needs a start"):
            versions.publish(lookup_df, start)
    assert [version.number for version in versions.published()] == [
        1,
        2,
    ] and versions.during(time_range) is cached_lookup
