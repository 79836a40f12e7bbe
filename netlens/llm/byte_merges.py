"""Task-local byte pair encoding (BPE) of pre-tokens using a ranked vocabulary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np

from netlens.llm.batches import lengths_to_offsets

PACKED_ID_DTYPE = np.dtype("<u4")

_WINDOW_BYTES = 4096
_LONGEST_WORD = 32
_CACHED_WORDS = 300_000
_NO_MERGE = 2**31 - 1


class PieceEncoder:
    """BPE encoder for pre-tokens. Short ones, the vast majority, are merged in batches and kept in a bounded cache."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks, self._known = ranks, {}
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = sorted(
            (ranks[a] << 32 | ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        )
        self._pairs, self._pair_ranks = map(
            np.array, zip(*pairs, (_NO_MERGE << 32, _NO_MERGE))
        )

    def encode(self, texts: Sequence[list[str]]) -> list[bytes]:
        """Return the packed token ids for each list of pre-tokens."""
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
        cache, words, long_pieces = self._known, {}, []
        for piece in set(chain.from_iterable(texts)).difference(cache):
            raw = piece.encode()
            if raw in self._ranks:
                cache[piece] = self._ranks[raw].to_bytes(
                    PACKED_ID_DTYPE.itemsize, "little"
                )
            elif len(piece) <= _LONGEST_WORD:
                words[piece] = raw
            else:
                tokens = merge_in_windows(raw, self._ranks, _WINDOW_BYTES)
                cache[piece] = np.fromiter(
                    map(self._ranks.get, tokens), PACKED_ID_DTYPE
                ).tobytes()
                long_pieces.append(piece)
        cache.update(zip(words, self._merge_together(list(words.values()))))
        packed = [b"".join(map(cache.__getitem__, pieces)) for pieces in texts]
        for piece in long_pieces:
            del cache[piece]
        return packed

    def _merge_together(self, words: list[bytes]) -> list[bytes]:
        """Run a vectorised ``merge_bytes`` over all words, applying one merge per unfinished word per iteration."""
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        # Each token's id is stored at its first byte; ``positions`` holds those indices for unfinished words.
        ids = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        positions, word_idx = np.arange(len(ids)), np.repeat(
            np.arange(len(words)), np.diff(offsets)
        )

        def get_pair_ranks(left: np.ndarray) -> np.ndarray:
            right = np.minimum(left + 1, len(positions) - 1)
            pairs = ids[positions[left]] << 32 | ids[positions[right]]
            pair_idx = self._pairs.searchsorted(pairs)
            can_merge = (
                (self._pairs[pair_idx] == pairs)
                & (word_idx[left] == word_idx[right])
                & (left < right)
            )
            return np.where(can_merge, self._pair_ranks[pair_idx], _NO_MERGE)

        ranks = get_pair_ranks(positions)
        while len(positions):
            starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
            min_rank, min_idx = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(positions)), starts),
                2**32,
            )
            merged = min_idx[min_rank < _NO_MERGE]
            active = np.repeat(
                min_rank < _NO_MERGE, np.diff(starts, append=len(word_idx))
            )
            ids[positions[merged]], ids[positions[merged + 1]], active[merged + 1] = (
                ranks[merged],
                -1,
                False,
            )
            ranks[merged] = ranks[merged - 1] = -1
            positions, word_idx, ranks = (
                positions[active],
                word_idx[active],
                ranks[active],
            )
            ranks[ranks < 0] = get_pair_ranks(np.flatnonzero(ranks < 0))
        packed = ids[ids >= 0].astype(PACKED_ID_DTYPE).tobytes()
        packed_offsets = (
            lengths_to_offsets(ids >= 0)[offsets] * PACKED_ID_DTYPE.itemsize
        )
        return [packed[start:end] for start, end in pairwise(packed_offsets.tolist())]


def merge_bytes(raw: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no pair forms a vocabulary token."""
    size, get_rank = len(raw), ranks.get
    # Tokens are indexed by start offset. An end of 0 marks a token that was merged into its left neighbour.
    ends = list(range(1, size + 2))
    previous = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(raw[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (rank := get_rank(raw[previous[start] : end])) is not None:
                heappush(heap, (rank, previous[start], end))
            if end < size and (rank := get_rank(raw[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
    return [raw[start:end] for start, end in zip(range(size), ends) if end]


def merge_in_windows(
    raw: bytes, ranks: Mapping[bytes, int], window_bytes: int
) -> list[bytes]:
    """Return the same tokens as ``merge_bytes``, using a heap that covers one window instead of the whole pre-token.

    A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is. Each window is therefore
    merged with an overlap of preceding tokens, and the result is valid if the first of those tokens is unchanged.
    """
    tokens = merge_bytes(raw[:window_bytes], ranks)
    for start in range(window_bytes, len(raw), window_bytes):
        overlap = 4
        while True:
            prefix_len = max(len(tokens) - overlap, 0)
            merged = merge_bytes(
                b"".join(tokens[prefix_len:]) + raw[start : start + window_bytes], ranks
            )
            if not prefix_len or merged[0] == tokens[prefix_len]:
                break
            overlap *= 2
        tokens[prefix_len:] = merged
    return tokens
