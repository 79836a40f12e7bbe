"""Read compressed rotated logs by uncompressed byte offset.

Like ``log_folder``, this module is pickled by value and shipped with the job.
"""

from __future__ import annotations

import bz2
import gzip
import lzma
import sys
import zipfile
import zlib
from functools import partial
from os.path import splitext
from typing import IO

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECOMPRESSORS = {
    ".gz": gzip.open,
    ".bz2": bz2.open,
    ".xz": lzma.open,
    ".zst": partial(pa.CompressedInputStream, compression="zstd"),
}
_ZIP, _WINDOW_BYTES = ".zip", 2**20
# A zip file that is encrypted or uses an unsupported compression method raises a RuntimeError.
_DECOMPRESSION_ERRORS = (
    OSError,
    EOFError,
    ValueError,
    RuntimeError,
    zlib.error,
    lzma.LZMAError,
    zipfile.BadZipFile,
)


class CorruptArchive(OSError):
    """Raised when an archive cannot be fully decompressed, possibly because it is still being written."""


def is_archive(name: str) -> bool:
    return splitext(name)[1] in (*_DECOMPRESSORS, _ZIP)


def _open_decompressed(name: str, packed: pa.NativeFile) -> IO[bytes] | pa.NativeFile:
    if not name.endswith(_ZIP):
        return _DECOMPRESSORS[splitext(name)[1]](packed.get_stream(0, packed.size()))
    zip_file = zipfile.ZipFile(packed)
    members = [member for member in zip_file.infolist() if not member.is_dir()]
    if len(members) != 1:
        raise zipfile.BadZipFile(f"a rotation is one file, not {len(members)}")
    return zip_file.open(members[0])


class Archive:
    """Reads a compressed file through a sliding window. Seeking to before the window restarts decompression."""

    def __init__(self, name: str, packed: pa.NativeFile) -> None:
        self._name = name
        self._packed = packed
        self._size = None
        self._rewind()

    def size(self) -> int:
        """Return the uncompressed size. The first call decompresses the whole file, which also checks its integrity."""
        if self._size is None:
            self.read_at(1, sys.maxsize)
            self._size = self._start + len(self._window)
        return self._size

    def read_at(self, length: int, offset: int) -> bytes:
        if offset < self._start:
            self._rewind()
        while self._start + len(self._window) < offset + length and (
            block := self._next_block()
        ):
            self._window += block
            bytes_to_discard = min(
                max(offset - _WINDOW_BYTES - self._start, 0), len(self._window)
            )
            del self._window[:bytes_to_discard]
            self._start += bytes_to_discard
        return bytes(self._window[offset - self._start : offset - self._start + length])

    def _rewind(self) -> None:
        self._stream, self._window, self._start = None, bytearray(), 0

    def _next_block(self) -> bytes:
        try:
            if self._stream is None:
                self._stream = _open_decompressed(self._name, self._packed)
            return self._stream.read(_WINDOW_BYTES)
        except _DECOMPRESSION_ERRORS as error:
            raise CorruptArchive(f"{self._name}: {error}") from error
