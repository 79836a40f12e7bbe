"""Tests for tailing logs that grow and rotate. All log lines, valid and corrupt, are synthetic."""

import bz2
import gzip
import io
import lzma
import os
import zipfile
from collections import Counter
from datetime import timedelta
from functools import partial
from random import Random
from threading import Event

import pyarrow as pa
import pytest

from netlens.cli import main
from netlens.jobs import log_follow
from netlens.jobs.log_follow import (
    FOLLOWED_EVENT_SCHEMA,
    FollowReport,
    FollowSettings,
    LogFollower,
    get_sensor_status,
)
from netlens.sources import log_archive, log_folder, memory
from netlens.sources.index import Index
from netlens.sources.log_folder import LogFolder
from netlens.sources.memory import JobStateStore
from tests.plain import EPOCH
from tests.support import to_multiset, list_data_files
from tests.test_event_ingest import make_alert_json


def zipped(*contents):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for i, content in enumerate(contents):
            archive.writestr(f"logs/{i}.json", content)
    return buffer.getvalue()


LIVE_LOG_NAME = "events.json"
COMPRESSORS = {
    ".gz": gzip.compress,
    ".bz2": bz2.compress,
    ".xz": lzma.compress,
    ".zst": partial(pa.compress, codec="zstd", asbytes=True),
    ".zip": zipped,
}


class FakeSensor:
    """Simulates a sensor that writes and rotates a live log, advancing its mtime on every write."""

    def __init__(self, logs_dir, name="a"):
        self.name = name
        self.folder = logs_dir / name
        self.written = []
        self.clock = 0
        self.folder.mkdir(parents=True)
        self.begin()

    def begin(self):
        self.written.append(b"")
        self.write(b"")

    def write(self, content):
        content = content.encode() if isinstance(content, str) else content
        with open(self.folder / LIVE_LOG_NAME, "ab") as file:
            file.write(content)
        self.written[-1] += content
        self.clock += 1
        os.utime(self.folder / LIVE_LOG_NAME, (self.clock, self.clock))

    def rotate(self):
        for generation in reversed(range(len(self.written))):
            for suffix in ("", *COMPRESSORS):
                if (
                    file := self.folder
                    / (
                        f"{LIVE_LOG_NAME}.{generation}{suffix}"
                        if generation
                        else LIVE_LOG_NAME
                    )
                ).exists():
                    file.rename(
                        self.folder / f"{LIVE_LOG_NAME}.{generation + 1}{suffix}"
                    )
        self.begin()

    def rotate_and_compress(self, suffix=".gz", on_progress=lambda: None):
        self.rotate()
        source = self.folder / f"{LIVE_LOG_NAME}.1"
        archive = self.folder / f"{LIVE_LOG_NAME}.1{suffix}"
        compressed = COMPRESSORS[suffix](source.read_bytes())
        for length in (0, len(compressed) // 2, len(compressed)):
            archive.write_bytes(compressed[:length])
            on_progress()
        os.utime(archive, ns=(source.stat().st_mtime_ns,) * 2)
        source.unlink()

    def copy_and_truncate(self, on_progress=lambda: None):
        content = self.written[-1]
        copy_path = self.folder / f"{LIVE_LOG_NAME}-{len(self.written):03d}"
        for length in (len(content) // 2, len(content)):
            copy_path.write_bytes(content[:length])
            on_progress()
        os.truncate(self.folder / LIVE_LOG_NAME, 0)
        self.begin()

    def lines(self):
        for file_no, content in enumerate(self.written, start=1):
            offset = 0
            for line in content.split(b"\n")[:-1]:
                yield file_no, offset, line
                offset += len(line) + 1


class LocalLogReader:
    """Tails the logs of a single sensor without Spark."""

    def __init__(self, logs_dir, split_bytes=7):
        self.folder = LogFolder(logs_dir.as_uri())
        self.split_bytes = split_bytes
        self.known = {}
        self.lines = []

    def run(self):
        for file in list(self.folder.changes("a", list(self.known.values()))):
            self.known[file.file_no] = file
            for start in range(file.start, file.end, self.split_bytes):
                for chunk in self.folder.lines(
                    file, start, min(start + self.split_bytes, file.end), step=700
                ):
                    self.lines += [(file.file_no, *line) for line in zip(*chunk)]
        return sorted(self.lines)


def make_follower(spark, base_dir, log_subpath="logs", **settings):
    index = Index.create(
        spark, str(base_dir / "index"), FOLLOWED_EVENT_SCHEMA, "timestamp_ms"
    )
    return LogFollower(
        spark,
        FollowSettings(
            str(base_dir / log_subpath), index.path, str(base_dir / "state"), **settings
        ),
    )


def assert_lines_ingested_exactly_once(job, *sensors):
    expected = [
        (sensor.name, *position)
        for sensor in sensors
        for *position, line in sensor.lines()
        if line.strip()
    ]
    ingested = (
        to_multiset(table.read().select("sensor", "file_no", "byte_offset"))
        for table in (job.index, job.quarantine)
    )
    assert sum(ingested, Counter()) == Counter(expected)


@pytest.mark.parametrize("seed", range(40))
def test_reads_complete_lines_exactly_once_across_random_writes_and_rotations(
    tmp_path, seed
):
    rng = Random(seed)
    sensor = FakeSensor(tmp_path)
    reader = LocalLogReader(tmp_path, rng.choice([1, 5, 4000]))
    # Odd seeds use so few distinct lines that files often share a prefix or are identical.
    payloads = (
        [b"", b"x"]
        if seed % 2
        else [rng.randbytes(rng.choice([3, 30, 1500])) for _ in range(500)]
    )
    for _ in range(60):
        if rng.random() < 0.15:
            sensor.rotate()
        sensor.write(rng.choice(payloads) + rng.choice([b"\n", b"\n", b""]))
        if rng.random() < 0.3:
            assert Counter(line[1:] for line in reader.run()) == Counter(
                line[1:] for line in sensor.lines()
            )
    assert seed % 2 or reader.run() == list(sensor.lines())


@pytest.mark.parametrize("seed", range(40))
def test_reads_lines_exactly_once_during_copy_or_compression(
    tmp_path, monkeypatch, seed
):
    monkeypatch.setattr(log_archive, "_WINDOW_BYTES", 512)
    rng = Random(seed)
    sensor = FakeSensor(tmp_path)
    reader = LocalLogReader(tmp_path, rng.choice([300, 100_000]))

    def maybe_read_and_verify(probability=0.2):
        if rng.random() < probability:
            assert Counter(line[1:] for line in reader.run()) == Counter(
                line[1:] for line in sensor.lines()
            )

    for _ in range(40):
        sensor.write(
            rng.randbytes(rng.choice([30, 1500])) + rng.choice([b"\n", b"\n", b""])
        )
        if rng.random() < 0.2:
            compress = partial(
                sensor.rotate_and_compress, rng.choice(list(COMPRESSORS))
            )
            (compress if seed % 2 else sensor.copy_and_truncate)(
                on_progress=maybe_read_and_verify
            )
        maybe_read_and_verify()
    maybe_read_and_verify(probability=1)


@pytest.mark.parametrize("suffix", COMPRESSORS)
def test_archive_is_read_only_when_complete_and_not_reread_after_rename(
    tmp_path, monkeypatch, suffix
):
    sensor = FakeSensor(tmp_path)
    reader = LocalLogReader(tmp_path)
    compressed = COMPRESSORS[suffix](b"one\ntwo\n")
    (archive := sensor.folder / f"{LIVE_LOG_NAME}.1{suffix}").write_bytes(
        compressed[:-3]
    )
    assert reader.run() == []
    archive.write_bytes(compressed)
    assert reader.run() == [(2, 0, b"one"), (2, 4, b"two")]

    monkeypatch.delattr(log_archive.Archive, "read_at")
    archive.rename(sensor.folder / f"{LIVE_LOG_NAME}.2{suffix}")
    assert (
        len(reader.run()) == 2 and reader.known[2].name == f"{LIVE_LOG_NAME}.2{suffix}"
    )


@pytest.mark.parametrize(
    "packed", [b"", b"not packed", zipped(), zipped(b"one\n", b"two\n")], ids=len
)
def test_damaged_archive_is_recorded_and_retried_only_after_delay(
    tmp_path, monkeypatch, packed
):
    def get_damaged():
        return {
            file.name: file.damaged_ns
            for file in reader.known.values()
            if file.damaged_ns
        }

    sensor = FakeSensor(tmp_path)
    reader = LocalLogReader(tmp_path)
    for name in ("1.zip", "2.zip"):
        (sensor.folder / name).write_bytes(packed)
    assert reader.run() == [] and (initial := get_damaged()).keys() == {
        "1.zip",
        "2.zip",
    }
    (sensor.folder / "1.zip").rename(sensor.folder / "3.zip")
    assert (
        reader.run() == []
        and get_damaged().keys() == {"2.zip", "3.zip"}
        and get_damaged()["2.zip"] == initial["2.zip"]
    )

    monkeypatch.setattr(log_folder, "RETRY_TIME", timedelta(0))
    (sensor.folder / "3.zip").write_bytes(zipped(b"mended\n"))
    assert (
        reader.run() == [(2, 0, b"mended")]
        and get_damaged().keys() == {"2.zip"}
        and get_damaged()["2.zip"] > initial["2.zip"]
    )


def test_status_reports_damaged_archives_and_incomplete_lines(spark, tmp_path):
    faulty_sensor = FakeSensor(tmp_path / "logs")
    healthy_sensor = FakeSensor(tmp_path / "logs", "b")
    faulty_sensor.write("cut")
    faulty_sensor.rotate()
    faulty_sensor.write("waits")
    (faulty_sensor.folder / "old.gz").write_bytes(gzip.compress(b"one\n")[:-3])
    job = make_follower(spark, tmp_path)
    assert job.run() == FollowReport(damaged_archives=1)
    (faulty_sensor.folder / f"{LIVE_LOG_NAME}.1").unlink()
    assert job.run() == FollowReport()

    main(
        [
            "log-status",
            "--state",
            job.settings.state_path,
            "--out",
            str(tmp_path / "status"),
        ]
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "status"))) == {
        ("a", 1, EPOCH + timedelta(seconds=faulty_sensor.clock), 5, 3, 1, "old.gz"): 1,
        ("b", 1, EPOCH + timedelta(seconds=healthy_sensor.clock), 0, 0, 0, None): 1,
    }
    with pytest.raises(FileNotFoundError):
        get_sensor_status(spark, str(tmp_path / "elsewhere"))


def test_file_truncated_mid_read_resumes_from_copy(tmp_path):
    sensor = FakeSensor(tmp_path)
    folder = LogFolder(tmp_path.as_uri())
    sensor.write("one\ntwo\n")
    chunks = folder.lines(*folder.changes("a", []), 0, 8, step=4)
    assert next(chunks) == ([0], [b"one"])
    sensor.copy_and_truncate()
    sensor.write("six\nten\n")
    assert list(chunks) == [([4], [b"two"])]


def test_suspected_copy_is_read_as_new_file_after_copy_timeout(tmp_path):
    sensor = FakeSensor(tmp_path)
    reader = LocalLogReader(tmp_path)
    sensor.write("one\n")
    (suspected_copy := sensor.folder / f"{LIVE_LOG_NAME}.1").write_text("one\n")
    assert len(reader.run()) == 1
    os.utime(suspected_copy, (suspected_copy.stat().st_mtime - 601,) * 2)
    assert len(reader.run()) == 2


def test_resumes_from_copy_after_copytruncate_rotation(tmp_path):
    sensor = FakeSensor(tmp_path)
    reader = LocalLogReader(tmp_path)
    sensor.write("one\ntw")
    reader.run()
    (sensor.folder / f"{LIVE_LOG_NAME}.1").write_text("one\ntwo\n")
    (sensor.folder / f"{LIVE_LOG_NAME}.2.gz").write_text("not text\n")
    (sensor.folder / LIVE_LOG_NAME).write_text("three, and longer than before\n")
    assert reader.run() == [
        (1, 0, b"one"),
        (1, 4, b"two"),
        (2, 0, b"three, and longer than before"),
    ]


def test_temporarily_missing_file_is_not_reread(tmp_path):
    sensor = FakeSensor(tmp_path)
    reader = LocalLogReader(tmp_path)
    sensor.write("one\n")
    reader.run()
    hidden_path = (sensor.folder / LIVE_LOG_NAME).rename(sensor.folder / ".moving")
    reader.run()
    hidden_path.rename(sensor.folder / LIVE_LOG_NAME)
    sensor.write("two\n")
    assert reader.run() == list(sensor.lines())


def test_removed_sensor_yields_no_lines_but_missing_log_root_raises(tmp_path):
    FakeSensor(tmp_path).write("one\n")
    (file,) = LogFolder(tmp_path.as_uri()).changes("a", [])
    assert not list(
        LogFolder(tmp_path.as_uri()).lines(
            file._replace(sensor="removed"), 0, 4, step=4
        )
    )
    with pytest.raises(FileNotFoundError):
        list(LogFolder((tmp_path / "not mounted").as_uri()).lines(file, 0, 4, step=4))


def test_run_reads_only_new_complete_lines_and_preserves_names_and_duplicates(
    spark, tmp_path
):
    ascii_sensor = FakeSensor(tmp_path / "logs")
    unicode_sensor = FakeSensor(tmp_path / "logs", "_site b+ż 50%20")
    job = make_follower(spark, tmp_path, split_bytes=300)
    split_line = f'{make_alert_json(9, 2)[:-1]}, "proto": "夜"}}\n'.encode()
    complete_lines = f"{make_alert_json(5)}\n" * 30 + "\n" + "{cut\r\n" * 3
    ascii_sensor.write(complete_lines)
    unicode_sensor.write(split_line[:-4])
    assert job.run() == FollowReport(
        processed=30, skipped=3, bytes_read=len(complete_lines)
    )

    unicode_sensor.write(split_line[-4:])
    unicode_sensor.rotate()
    unicode_sensor.write(
        new_lines := b"\xff\n" + f"{make_alert_json(86_400 * 3, 3)}\n".encode()
    )
    assert job.run() == FollowReport(
        processed=2, skipped=1, bytes_read=len(split_line + new_lines)
    )
    assert_lines_ingested_exactly_once(job, ascii_sensor, unicode_sensor)
    second_run_df = (
        job.index.read()
        .filter("run_no = 2")
        .select("file_no", "alert_signature_id", "proto")
    )
    assert to_multiset(second_run_df) == {(1, 2, "夜"): 1, (2, 3, None): 1}
    rejected_df = job.quarantine.read().select("log_file", "reason", "line")
    assert to_multiset(rejected_df) == {
        (LIVE_LOG_NAME, "malformed", "{cut\r"): 3,
        (LIVE_LOG_NAME, "malformed", chr(0xFFFD)): 1,
    }

    files_before = list_data_files(tmp_path)
    assert (
        make_follower(spark, tmp_path).run() == FollowReport()
        and list_data_files(tmp_path) == files_before
    )


def test_ingests_exactly_once_after_interrupt_at_any_step_and_rotation(spark, tmp_path):
    def interrupt_after(func, countdown):
        def wrapper(*args, **kwargs):
            func(*args, **kwargs)
            if not next(countdown):
                raise KeyboardInterrupt

        return wrapper

    sensor = FakeSensor(tmp_path / "logs")
    failure_points = (
        (JobStateStore, "commit", 0),
        (Index, "_write", 0),
        (Index, "append_once", 0),
        (Index, "append_once", 3),
    )
    for cls, method_name, calls_to_skip in failure_points:
        sensor.write(f"{make_alert_json(len(sensor.written))}\n[]\n" * 2)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(
                cls,
                method_name,
                interrupt_after(
                    getattr(cls, method_name), reversed(range(calls_to_skip + 1))
                ),
            )
            make_follower(spark, tmp_path).run()
        sensor.rotate()
    job = make_follower(spark, tmp_path)
    job.run()
    assert_lines_ingested_exactly_once(job, sensor)


def test_compression_before_or_during_run_loses_no_lines(spark, tmp_path):
    sensor = FakeSensor(tmp_path / "logs")
    sensor.write(f"{make_alert_json(1)}\n" * 9 + "[")
    make_follower(spark, tmp_path)._plan()
    for suffix in COMPRESSORS:
        sensor.write("]\n" + f"{make_alert_json(len(sensor.written))}\n" * 9)
        sensor.rotate_and_compress(suffix)
    job = make_follower(spark, tmp_path, split_bytes=300)
    report = job.run()
    assert (report.processed, report.bytes_read, report.bytes_lost) == (
        54,
        sum(map(len, sensor.written)),
        0,
    )
    assert_lines_ingested_exactly_once(job, sensor)


def test_reports_bytes_lost_between_planning_and_reading(spark, tmp_path):
    sensor = FakeSensor(tmp_path / "logs")
    sensor.write("[1]\n")
    make_follower(spark, tmp_path)._plan()
    (sensor.folder / LIVE_LOG_NAME).write_text("[22]\n")
    assert make_follower(spark, tmp_path).run() == FollowReport(
        invalid=1, bytes_read=5, bytes_lost=4
    )


def test_following_single_live_file_compacts_state_and_index(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(memory, "_MOST_ADDITIONS", 1)
    monkeypatch.setattr(log_follow, "_REMEMBERED_RUNS", 0)
    sensor = FakeSensor(tmp_path / "logs", "site b")
    stop_event = Event()
    (sensor.folder / "other.log").write_text("of another program\n")
    job = make_follower(
        spark, tmp_path, f"logs/site b/{LIVE_LOG_NAME}", runs_per_compaction=3
    )

    def write_between_runs(_seconds):
        if len(sensor.written) < 4:
            sensor.write(f"{make_alert_json(len(sensor.written))}\n")
            return sensor.rotate()
        return True

    monkeypatch.setattr(stop_event, "wait", write_between_runs)
    job.follow(timedelta(0), stop_event)
    assert_lines_ingested_exactly_once(job, sensor)
    assert job.positions().count() == 4 and len(job.index.folders()) == 2
    assert len(list((tmp_path / "state" / "positions").glob("[rm]*"))) <= 4
