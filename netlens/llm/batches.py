"""Helpers for processing Arrow record batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_SIZE = 2 * 2**20


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous buffer, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_slice_ranges(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split items into ``(start, end)`` ranges. A range may exceed ``target_size`` by less than its last item."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``target_size`` bytes or list elements in ``column`` to bound task memory usage."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for start, end in iter_slice_ranges(
            lengths_to_offsets(length_fn(batch[column]).fill_null(0).to_numpy()),
            target_size,
        ):
            yield batch.slice(start, end - start)


def get_utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.binary()).to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
