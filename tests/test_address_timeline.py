"""Test that address lookups match a full scan and read only a small fraction of the data."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from netlens.functions.times import TimeRange, to_epoch_ms
from netlens.jobs import address_timeline
from netlens.jobs.address_timeline import AddressTimeline
from netlens.jobs.index_maintenance import maintain_index
from netlens.sources.tables import read_table
from tests.awkward import IPS
from tests.plain import read_utc_rows
from tests.support import ago, to_multiset, list_data_files


def bytes_read(spark):
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


@pytest.mark.parametrize("pushed_addresses", [1000, 2])
def test_lookup_returns_each_record_once_per_address(
    spark, awkward_data, tmp_path, monkeypatch, pushed_addresses
):
    monkeypatch.setattr(address_timeline, "_PUSHED_ADDRESSES", pushed_addresses)
    timeline = AddressTimeline.create(spark, str(tmp_path))
    flows = read_table(spark, awkward_data, "flows")
    timeline.add(flows.filter("flow_id < 600"))
    timeline.add(flows.filter("flow_id >= 300"))
    assert timeline.index.read().select("record_id").distinct().count() == 900

    query_ips = IPS[11:]
    time_range = TimeRange(ago(days=1), ago(minutes=5))
    expected = set()
    for flow in read_utc_rows(awkward_data, "flows"):
        client = flow["client_ip"]
        server = flow["server_ip"]
        for host in {client, server} & set(filter(None, query_ips)):
            side, peer = ("client", server) if host == client else ("server", client)
            if time_range.start <= flow["ts"] < time_range.end:
                record = (
                    flow["flow_id"],
                    flow["ts"],
                    "both" if client == server else side,
                    peer,
                )
                expected.add(
                    (host, "flow", *record, flow["server_port"], flow["protocol"])
                )
    assert (
        to_multiset(timeline.look_up(query_ips, time_range)) == Counter(expected)
        and timeline.look_up([]).collect() == []
    )


def test_lookup_skips_most_data_before_and_after_compaction(spark, tmp_path):
    def format_ip(host_id):
        return F.format_string("10.0.%d.%d", F.floor(host_id / 250), host_id % 250)

    def measure_read_ratio():
        total_bytes = sum(
            file.stat().st_size
            for name in timeline.index.folders()
            for file in list_data_files(tmp_path / name)
        )
        expected_count = flows.filter("'10.0.7.7' IN (client_ip, server_ip)").count()
        bytes_before = bytes_read(spark)
        assert len(timeline.look_up(["10.0.7.7"]).collect()) == expected_count
        return (bytes_read(spark) - bytes_before) / total_bytes

    # Synthetic flows, skewed so that a third go to one server.
    flows = spark.range(400_000).select(
        F.col("id").alias("flow_id"),
        F.timestamp_millis(to_epoch_ms(ago(days=1)) + F.col("id") * 100).alias("ts"),
        format_ip(F.pmod(F.xxhash64("id"), F.lit(5000))).alias("client_ip"),
        format_ip(
            F.when(F.col("id") % 3 > 0, F.pmod(F.hash("id"), F.lit(5000))).otherwise(53)
        ).alias("server_ip"),
        F.lit(443).alias("server_port"),
        F.lit("TCP").alias("protocol"),
    )
    timeline = AddressTimeline.create(spark, str(tmp_path))
    for batch in (0, 1):
        timeline.add(flows.filter(F.col("flow_id") % 2 == batch))
    assert 0 < measure_read_ratio() < 0.1
    (day_stats,) = maintain_index(
        timeline.index, ago(), timedelta(days=14), rows_per_file=100_000
    )
    assert (
        day_stats.rows_after == day_stats.rows_before
        and day_stats.files_after >= 8
        and measure_read_ratio() < 0.1
    )
