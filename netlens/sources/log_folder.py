"""Track and read growing, rotating log files inside Spark tasks.

Spark's readers cannot start at a byte offset, so tasks open the files through PyArrow. This module is pickled by
value with each job; executors need PyArrow and access to the logs, but do not need the library installed.
"""

from __future__ import annotations

import hashlib
import sys
import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import timedelta
from fnmatch import fnmatchcase
from itertools import accumulate, count
from os.path import splitext
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from netlens.sources.log_archive import Archive, CorruptArchive, is_archive

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COPY_TIME = timedelta(minutes=10)
# A transient read failure looks like corruption, so even unchanged archives are retried periodically.
RETRY_TIME = timedelta(hours=1)

_FINGERPRINT_BYTES, _BLOCK_BYTES = 1024, 2**16

_Content = pa.NativeFile | Archive


class LogFile(NamedTuple):
    """State of a sensor's log file in one run. The byte range ``start`` to ``end`` holds the new complete lines.

    ``name`` is None once the file is deleted. ``fingerprint`` identifies the first ``size`` bytes. For an archive,
    the offsets, size and fingerprint refer to the decompressed content, and ``packed_size`` is the compressed size.

    A corrupt archive is recorded with a negative ``file_no`` and the failure time in ``damaged_ns``, and has no lines.
    """

    sensor: str
    file_no: int
    name: str | None = None
    size: int = 0
    modified_ns: int = 0
    fingerprint: str = ""
    start: int = 0
    end: int = 0
    packed_size: int | None = None
    damaged_ns: int | None = None


class LogFolder:
    """A directory with one subdirectory per sensor, containing plain or compressed logs that match ``pattern``.

    Copytruncate rotation temporarily exposes the same lines in two files. To avoid duplicates, a file whose content is
    a prefix of a file with a shorter name is skipped until ``copy_time`` after its last modification.
    """

    def __init__(
        self,
        uri: str,
        pattern: str = "*",
        only_sensor: str | None = None,
        copy_time: timedelta = COPY_TIME,
    ) -> None:
        self._system, self._root = fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://")
        )
        self._pattern = pattern
        self._only_sensor = only_sensor
        self._copy_time = copy_time

    def sensors(self) -> list[str]:
        if self._only_sensor is not None:
            return [self._only_sensor]
        entries = self._system.get_file_info(fs.FileSelector(self._root))
        return [
            entry.base_name for entry in entries if entry.type == fs.FileType.Directory
        ]

    def changes(self, sensor: str, known_files: list[LogFile]) -> Iterator[LogFile]:
        """Yield the sensor's files that were created, appended to, renamed, compressed or deleted.

        Names are unreliable after rotation, so files are matched to known files by content prefix. If the match is
        ambiguous, older files are matched first, each to the largest known candidate. A renamed archive is not
        decompressed again. An incomplete archive is recorded as corrupt and retried only once it changes or
        ``RETRY_TIME`` has elapsed.
        """
        listing = {
            (entry.base_name, entry.size, entry.mtime_ns)
            for entry in self._entries(sensor)
        }
        tracker = _CorruptArchiveTracker(
            sensor, [file for file in known_files if file.damaged_ns], listing
        )
        known_files, listing = [
            file for file in known_files if file.file_no > 0
        ], listing - tracker.waiting
        known_names = {file.name for file in known_files}
        known_stats = set(map(_stat_signature, known_files))
        listing -= {
            stat
            for stat in listing - known_stats
            if self._is_fresh_copy(sensor, stat, listing)
        }
        # Exclude deleted empty files, which would match as a prefix of any other file.
        unmatched = [
            file
            for file in known_files
            if _stat_signature(file) not in listing and (file.name or file.size)
        ]
        unmatched.sort(key=lambda file: (-file.size, file.name is None, file.file_no))
        file_numbers = count(max((file.file_no for file in known_files), default=0) + 1)

        for name, size, modified_ns in sorted(
            listing - known_stats, key=lambda s: (s[2], s[0] in known_names, s[0])
        ):
            packed_size = size if is_archive(name) else None
            renamed = (
                file
                for file in unmatched
                if (file.packed_size, file.modified_ns) == (size, modified_ns)
            )
            if packed_size and (previous := next(renamed, None)):
                unmatched.remove(previous)
                yield previous._replace(name=name, start=previous.end)
                continue
            record_corruption = tracker.noting(name, size, modified_ns)
            with suppress(FileNotFoundError), record_corruption, self._open(
                sensor, name
            ) as content:
                length = content.size()
                prefix_matches = (
                    file
                    for file in unmatched
                    if file.size <= length and _starts_with(content, file)
                )
                if previous := next(prefix_matches, None):
                    unmatched.remove(previous)
                updated = _refresh_file_state(
                    content, previous or LogFile(sensor, next(file_numbers))
                )
                yield updated._replace(
                    name=name, modified_ns=modified_ns, packed_size=packed_size
                )
        yield from (
            file._replace(name=None, start=file.end) for file in unmatched if file.name
        )
        yield from tracker.changes()

    def lines(
        self, file: LogFile, first: int, beyond: int, step: int
    ) -> Iterator[tuple[list[int], list[bytes]]]:
        """Yield the offsets and bytes of new lines that start in ``[first, beyond)``, in chunks of ``step`` bytes.

        The file is located even if it was rotated or compressed after being listed. If it is truncated mid-read,
        reading resumes from its copy. A deleted file yields nothing.
        """
        for name in self._likely_names(file):
            # The original file was intact when listed, so let decompression errors propagate and trigger a task retry.
            ignored_errors = (
                (FileNotFoundError,)
                if name == file.name
                else (FileNotFoundError, CorruptArchive)
            )
            with suppress(*ignored_errors), self._open(file.sensor, name) as content:
                is_same_file = _starts_with(content, file)
                while is_same_file and first < beyond:
                    offsets, lines = _read_lines_between(
                        content, first, min(first + step, beyond), file.end
                    )
                    if is_same_file := is_archive(name) or _starts_with(content, file):
                        yield offsets, lines
                        first += step
                if is_same_file:
                    return

    def _is_fresh_copy(
        self,
        sensor: str,
        stat: tuple[str, int, int],
        listing: set[tuple[str, int, int]],
    ) -> bool:
        name, size, modified_ns = stat
        if not size or not _is_recent(modified_ns, self._copy_time):
            return False
        for other, other_size, _ in listing:
            if (
                len(other) < len(name)
                and other_size >= size
                and not is_archive(other)
                and not is_archive(name)
            ):
                with suppress(FileNotFoundError), self._open(
                    sensor, name
                ) as copy, self._open(sensor, other) as source:
                    if source.size() >= size and _compute_fingerprint(
                        source, size
                    ) == _compute_fingerprint(copy, size):
                        return True
        return False

    def _likely_names(self, file: LogFile) -> Iterator[str]:
        yield file.name
        # List twice to catch a file that was renamed during the first listing.
        for _ in range(2):
            entries = sorted(
                self._entries(file.sensor), key=lambda entry: -entry.mtime_ns
            )
            yield from (
                entry.base_name
                for entry in entries
                if entry.size >= file.size or is_archive(entry.base_name)
            )

    def _entries(self, sensor: str) -> Iterator[fs.FileInfo]:
        """List a sensor's log files, excluding archives whose uncompressed source still exists.

        A missing sensor directory is tolerated, but an unreachable root directory raises an error.
        """
        root_exists = (
            self._system.get_file_info(self._root).type == fs.FileType.Directory
        )
        entries = self._system.get_file_info(
            fs.FileSelector(f"{self._root}/{sensor}", root_exists)
        )
        logs = {
            entry.base_name: entry
            for entry in entries
            if entry.is_file and self._is_log(entry.base_name)
        }
        return (
            entry
            for name, entry in logs.items()
            if not (is_archive(name) and splitext(name)[0] in logs)
        )

    def _is_log(self, name: str) -> bool:
        return fnmatchcase(name, self._pattern) and not name.startswith(".")

    @contextmanager
    def _open(self, sensor: str, name: str) -> Iterator[_Content]:
        with self._system.open_input_file(f"{self._root}/{sensor}/{name}") as raw_file:
            yield Archive(name, raw_file) if is_archive(name) else raw_file


class _CorruptArchiveTracker:
    """Tracks a sensor's corrupt archives during one run. ``waiting`` holds those not yet due for a retry."""

    def __init__(
        self,
        sensor: str,
        corrupt_files: list[LogFile],
        listing: set[tuple[str, int, int]],
    ) -> None:
        unchanged = (file for file in corrupt_files if _stat_signature(file) in listing)
        deferred = {
            file.file_no
            for file in unchanged
            if _is_recent(file.damaged_ns, RETRY_TIME)
        }
        self.waiting = {
            _stat_signature(file) for file in corrupt_files if file.file_no in deferred
        }
        self._blanks = (
            LogFile(sensor, file_no)
            for file_no in count(-1, -1)
            if file_no not in deferred
        )
        self._changes = {
            file.file_no: LogFile(sensor, file.file_no)
            for file in corrupt_files
            if file.file_no not in deferred
        }

    @contextmanager
    def noting(self, name: str, size: int, modified_ns: int) -> Iterator[None]:
        try:
            yield
        except CorruptArchive:
            record = next(self._blanks)._replace(
                name=name, packed_size=size, modified_ns=modified_ns
            )
            self._changes[record.file_no] = record._replace(damaged_ns=time.time_ns())

    def changes(self) -> list[LogFile]:
        """Return the new corruption records, plus tombstones for those that no longer apply."""
        return list(self._changes.values())


def _is_recent(time_ns: int, max_age: timedelta) -> bool:
    return abs(time.time_ns() - time_ns) < max_age.total_seconds() * 1e9


def _stat_signature(file: LogFile) -> tuple[str | None, int, int]:
    return file.name, file.packed_size or file.size, file.modified_ns


def _compute_fingerprint(content: _Content, size: int) -> str:
    """Hash the head and tail of the first ``size`` bytes."""
    length = min(size, _FINGERPRINT_BYTES)
    return hashlib.sha256(
        content.read_at(length, 0) + content.read_at(length, size - length)
    ).hexdigest()


def _starts_with(content: _Content, file: LogFile) -> bool:
    return (
        content.size() >= file.size
        and _compute_fingerprint(content, file.size) == file.fingerprint
    )


def _refresh_file_state(content: _Content, before: LogFile) -> LogFile:
    """Return the file's current state, scanning only the appended bytes, in reverse, for the last newline."""
    size, end = content.size(), before.end
    for block_start in reversed(range(before.size, size, _BLOCK_BYTES)):
        newline_pos = content.read_at(
            min(_BLOCK_BYTES, size - block_start), block_start
        ).rfind(b"\n")
        if newline_pos >= 0:
            end = block_start + newline_pos + 1
            break
    return before._replace(
        size=size,
        fingerprint=_compute_fingerprint(content, size),
        start=before.end,
        end=end,
    )


def _read_lines_between(
    content: _Content, first: int, beyond: int, end: int
) -> tuple[list[int], list[bytes]]:
    first = _find_line_start(content, first, beyond)
    beyond = _find_line_start(content, beyond, end) if first < beyond else first
    lines = content.read_at(beyond - first, first).split(b"\n")[:-1]
    return (
        list(accumulate((len(line) + 1 for line in lines), initial=first))[:-1],
        lines,
    )


def _find_line_start(content: _Content, offset: int, limit: int) -> int:
    """Return the position of the first line that starts at or after ``offset``, capped at ``limit``."""
    if offset == 0:
        return 0
    for block_start in range(offset - 1, limit, _BLOCK_BYTES):
        newline_pos = content.read_at(
            min(_BLOCK_BYTES, limit - block_start), block_start
        ).find(b"\n")
        if newline_pos >= 0:
            return block_start + newline_pos + 1
    return limit
