"""N-best segmentation of words whose lattice does not fit in memory, such as megabytes of dashes. Runs on executors.

The Viterbi pass processes the word one window at a time and stores only each window's initial forward scores.
The backward search uses those scores to recompute a window's edges on demand.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from functools import lru_cache, partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from netlens.llm.batches import lengths_to_offsets
from netlens.llm.piece_lattice import INFINITE_COST, WORD_END, Vocabulary

WINDOW_BYTES = 2**13

# Very long words usually repeat a short pattern, so many of their windows are identical.
_WINDOW_CACHE_SIZE = 16


class Segmentation(NamedTuple):
    score: int
    pieces: np.ndarray


class _Window(NamedTuple):
    """Edges with their ``loss`` relative to the best path to their end, and each node's best edge and forward score."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    loss: np.ndarray
    best_edge: np.ndarray
    forward: np.ndarray


class LongWord:
    """A single word's lattice, held in memory a few windows at a time. The window size does not affect scores."""

    def __init__(
        self, vocabulary: Vocabulary, word: bytes, window_bytes: int = WINDOW_BYTES
    ) -> None:
        self._word = word
        self._lengths = pc.binary_length(vocabulary.spellings).to_numpy()
        self._longest = int(self._lengths.max())
        self._cuts = sorted(
            {*map(self._character_at, range(0, len(word), window_bytes)), len(word)}
        )
        # A window holds the edges that end after its split point, so its nodes start one maximum piece length earlier.
        self._origins = [
            self._character_at(max(split_point - self._longest, 0))
            for split_point in self._cuts
        ]
        self._is_border = (
            self._merged_borders(vocabulary) if vocabulary.merge else np.empty(0, bool)
        )
        self._solve = lru_cache(_WINDOW_CACHE_SIZE)(partial(_solve_window, vocabulary))

        self._entries, self._best_score = [(0,)], 0
        for window_index, (origin, next_origin) in enumerate(pairwise(self._origins)):
            tail_scores = (
                self._window(window_index).forward[next_origin - origin :].tolist()
            )
            self._entries.append(
                tuple(
                    score - tail_scores[-1] if score > -INFINITE_COST else score
                    for score in tail_scores
                )
            )
            self._best_score += tail_scores[-1]

    def search(self, n_best: int) -> list[Segmentation]:
        """Return up to ``n_best`` segmentations, best first, using backward A* search from the last node.

        The forward scores are exact, so each path popped from the heap is completed along zero-loss edges.
        At most ``n_best`` of the edges that branch off it can ever be used, so only those are pushed onto the heap.
        """
        results, tiebreaker = [], count()
        heap = [(0, len(self._word), next(tiebreaker), np.empty(0, np.int32))]
        while heap and len(results) < n_best:
            path_loss, node, _, suffix = heapq.heappop(heap)
            reversed_pieces, branches = self._complete(node, suffix, n_best)
            results.append(
                Segmentation(self._best_score - path_loss, reversed_pieces[::-1].copy())
            )
            for loss, start, piece, n_shared in heapq.nsmallest(
                n_best - len(results), branches
            ):
                heapq.heappush(
                    heap,
                    (
                        path_loss + loss,
                        start,
                        next(tiebreaker),
                        np.append(reversed_pieces[:n_shared], piece),
                    ),
                )
        return results

    def _complete(
        self, node: int, suffix: np.ndarray, max_branches: int
    ) -> tuple[np.ndarray, list[tuple]]:
        """Return the completed path's pieces in reverse, and its ``max_branches`` lowest-loss branches per window."""
        chunks = [suffix]
        n_pieces = len(suffix)
        branches = []
        while node:
            window_index = bisect_left(self._cuts, node) - 1
            window = self._window(window_index)
            origin = self._origins[window_index]
            edges = []
            while node > self._cuts[window_index]:
                edges.append(window.best_edge.item(node - origin))
                node = origin + window.start.item(edges[-1])
            n_shared = np.full(len(window.forward), -1)
            n_shared[window.end[edges]] = np.arange(n_pieces, n_pieces + len(edges))
            n_shared = n_shared[window.end]
            n_shared[edges] = -1
            branch_edges = np.flatnonzero(n_shared >= 0)
            for edge in branch_edges[
                np.argsort(window.loss[branch_edges], kind="stable")[:max_branches]
            ]:
                start = origin + window.start.item(edge)
                branches.append(
                    (window.loss.item(edge), start, window.piece[edge], n_shared[edge])
                )
            chunks.append(window.piece[edges])
            n_pieces += len(edges)
        return np.concatenate(chunks), branches

    def _window(self, index: int) -> _Window:
        origin = self._origins[index]
        end = self._cuts[index + 1]
        return self._solve(
            self._word[origin:end],
            self._is_border[origin : end + 1].tobytes(),
            self._entries[index],
        )

    def _character_at(self, offset: int) -> int:
        while self._word[offset] & 0xC0 == 0x80:
            offset -= 1
        return offset

    def _merged_borders(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return a mask of the piece boundaries in the BPE encoding of the whole word.

        A piece sequence is a BPE encoding if and only if every adjacent pair is one. Each window is therefore encoded
        together with the last few preceding pieces, and the result is correct if the first of those is reproduced.
        """
        is_boundary = np.zeros(len(self._word) + 1, bool)
        for window_start, end in pairwise(self._cuts):
            for attempt in count(2):
                start = max(window_start - (self._longest << attempt), 0)
                while start and not (
                    is_boundary[start] and self._character_at(start) == start
                ):
                    start -= 1
                boundaries = start + lengths_to_offsets(
                    self._lengths[vocabulary.merge([self._word[start:end]])[:-1]]
                )
                if (
                    not start
                    or start + 1 + is_boundary[start + 1 : end].argmax()
                    == boundaries[1]
                ):
                    break
            is_boundary[start:end], is_boundary[boundaries] = False, True
        return is_boundary


def _solve_window(
    vocabulary: Vocabulary, text: bytes, borders: bytes, entry: tuple[int, ...]
) -> _Window:
    """Run the Viterbi forward pass over one window.

    ``entry`` holds the forward scores of the leading nodes; only edges that end after those nodes are included.
    ``borders`` is the mask of BPE piece boundaries, and is empty if the vocabulary has no merges.
    """
    start, end, piece = vocabulary.occurrences(
        np.frombuffer(text + bytes([WORD_END]), np.uint8)
    )
    order = np.argsort(end, kind="stable")[np.count_nonzero(end < len(entry)) :]
    start = start[order]
    end = end[order]
    piece = piece[order]
    score = vocabulary.scores[piece]
    if borders:
        is_boundary = np.frombuffer(borders, bool)
        boundary_rank = np.cumsum(is_boundary)
        score[
            is_boundary[start]
            & is_boundary[end]
            & (boundary_rank[end] == boundary_rank[start] + 1)
        ] = 0

    node_scores = [*entry, *[-INFINITE_COST] * (len(text) + 1 - len(entry))]
    for source, target, edge_score in zip(start.tolist(), end.tolist(), score.tolist()):
        node_scores[target] = max(node_scores[target], node_scores[source] + edge_score)
    forward = np.array(node_scores)
    loss = forward[end] - forward[start] - score
    best_edge = np.full(len(forward), -1)
    np.maximum.at(best_edge, end[loss == 0], np.flatnonzero(loss == 0))
    return _Window(start, end, piece, loss, best_edge, forward)
