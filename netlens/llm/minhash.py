"""Word shingling and b-bit MinHash sketches (Li and König, 2010). Runs on executors."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

from netlens.llm.batches import mix64

# For a pair exactly at the threshold: the maximum LSH false negative rate, and the estimation error allowed for.
_BAND_MISS_RATE = 1e-5
_MARGIN_STD_DEVS = 5
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Builds sketches for finding texts whose shingle sets have a Jaccard similarity of at least ``percent`` %.

    A shingle has ``shingle_words`` words. A signature keeps the low ``bits`` of each of ``hashes`` MinHash values.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes: int = 256
    bits: int = 2

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the threshold is from 1 to 100 percent"
            )
        if self.hashes < 64 or self.hashes % 64 or not 1 <= self.bits <= 8:
            raise ValueError(
                "a signature has a multiple of 64 hashes, of 1 to 8 bits each"
            )

    @cached_property
    def band_rows(self) -> int:
        """The most rows per LSH band, and so the fewest false positives, with a miss rate below ``_BAND_MISS_RATE``."""
        threshold = self.percent / 100
        valid_sizes = (
            n
            for n in range(1, self.hashes + 1)
            if (1 - threshold**n) ** (self.hashes // n) < _BAND_MISS_RATE
        )
        return max(valid_sizes, default=1)

    @cached_property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a pair qualifies for an exact comparison."""
        p_collision = 2.0**-self.bits
        p_match = p_collision + (1 - p_collision) * self.percent / 100
        return self.percent / 100 - _MARGIN_STD_DEVS * math.sqrt(
            p_match * (1 - p_match) / self.hashes
        ) / (1 - p_collision)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One multiplier per hash function. Each is odd, so multiplying by it permutes the 32-bit integers."""
        return mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles.

        A text with fewer than ``shingle_words`` words has one shingle, and a blank text has none.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = mix64(hashes) + word_hashes[offset : offset + len(hashes)]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle hash under each permutation."""
        values = (shingles >> 32).astype(np.uint32)[:, None] | np.uint32(1)
        minima = np.full(self.hashes, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            np.minimum(
                minima,
                (values[start : start + _SHINGLE_BATCH_SIZE] * self._multipliers).min(
                    axis=0
                ),
                out=minima,
            )
        return minima

    def sketch(self, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH band keys and signature of each row of ``minima``. Signatures are packed by bit plane."""
        # Minima are small odd numbers; mixing makes their low bits uniform and ties each to its permutation.
        mixed = mix64(minima + (np.arange(self.hashes, dtype=np.uint64) << 32))
        n_bands = self.hashes // self.band_rows
        band_keys = (
            mixed[:, : n_bands * self.band_rows]
            .reshape(-1, n_bands, self.band_rows)
            .sum(axis=2)
        )
        low_bytes = mixed.astype(np.uint8)
        planes = [np.packbits(low_bytes >> bit & 1, axis=1) for bit in range(self.bits)]
        return band_keys.view(np.int64), np.hstack(planes)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, correcting for chance collisions in the low bits."""
        planes = (
            (left ^ right)
            .view(np.uint64)
            .reshape(len(left), self.bits, self.hashes // 64)
        )
        match_rate = (
            1
            - np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
            / self.hashes
        )
        p_collision = 2.0**-self.bits
        return (match_rate - p_collision) / (1 - p_collision)
