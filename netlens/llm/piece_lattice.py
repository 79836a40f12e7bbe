"""Build and search the lattice of all word segmentations under a SentencePiece vocabulary. Runs on executors."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from netlens.llm.batches import lengths_to_offsets

# Scores are fixed-point log probabilities (integer millionths), so sums are exact in any order.
SCORE_UNIT = 1_000_000
INFINITE_COST = np.iinfo(np.int64).max // 2

# This byte never occurs in valid UTF-8, so no piece can span it.
WORD_END = 0xFF


@dataclass(frozen=True)
class Vocabulary:
    """Piece ``spellings`` and ``scores`` by id, the ids of the 256 byte-fallback pieces, and a trie of all other pieces.

    ``branches`` holds ``256 * node + byte`` for each trie transition. Transition n leads to node n + 1; 0 is the root.
    ``separates[a, b]`` is true if byte ``b`` never directly follows byte ``a`` within a character or a piece.

    ``merge``, if set, returns the BPE encoding of a list of words, with one byte piece after each word. A piece of that
    encoding has probability 1 (score 0) at its position, so a path is penalized only where it deviates from it.
    """

    spellings: pa.BinaryArray
    scores: np.ndarray
    byte_pieces: np.ndarray
    branches: pd.Index
    piece_at_node: np.ndarray
    separates: np.ndarray
    merge: Callable[[list[bytes]], np.ndarray] | None = None

    @classmethod
    def of(
        cls,
        spellings: Sequence[bytes],
        log_probabilities: np.ndarray,
        byte_pieces: Sequence[int],
    ) -> Vocabulary:
        """Build a vocabulary. Pieces with an empty spelling, such as control symbols, are never emitted."""
        transitions = {}
        piece_at_node = {}
        separates = np.tile(np.arange(256) & 0xC0 != 0x80, (256, 1))
        for pair in {pair for spelling in spellings for pair in pairwise(spelling)}:
            separates[pair] = False
        for piece in sorted(set(range(len(spellings))) - set(byte_pieces)):
            node = 0
            for byte in spellings[piece]:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            piece_at_node[node] = piece
        return cls(
            pa.array(spellings, pa.binary()),
            np.round(np.asarray(log_probabilities) * SCORE_UNIT).astype(np.int64),
            np.array(byte_pieces, np.int32),
            pd.Index(list(transitions), dtype=np.int64),
            np.array(
                [piece_at_node.get(node, -1) for node in range(len(transitions) + 1)],
                np.int32,
            ),
            separates,
        )

    def occurrences(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(start, end, piece)`` for every piece in ``data``, with byte fallback for unknown characters."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_widths = np.diff(char_starts, append=len(data))
        is_unknown = data[char_starts] != WORD_END
        matches = []
        active = np.arange(len(char_starts))
        nodes = np.zeros(len(char_starts), np.int64)
        for length in count(1):
            nodes = (
                self.branches.get_indexer(
                    256 * nodes + data[char_starts[active] + length - 1]
                )
                + 1
            )
            active = active[nodes > 0]
            nodes = nodes[nodes > 0]
            if not len(active):
                break
            pieces = self.piece_at_node[nodes]
            matched = active[pieces >= 0]
            pieces = pieces[pieces >= 0]
            matches.append(
                (char_starts[matched], char_starts[matched] + length, pieces)
            )
            is_unknown[matched[char_widths[matched] == length]] = False
        fallback_offsets = np.flatnonzero(np.repeat(is_unknown, char_widths))
        matches.append(
            (
                fallback_offsets,
                fallback_offsets + 1,
                self.byte_pieces[data[fallback_offsets]],
            )
        )
        return tuple(np.concatenate(column) for column in zip(*matches))

    def edge_scores(
        self, words: list[bytes], start: np.ndarray, end: np.ndarray, piece: np.ndarray
    ) -> np.ndarray:
        """Score each piece occurrence. Offsets refer to ``words`` concatenated with one separator byte after each."""
        if self.merge is None:
            return self.scores[piece]
        boundaries = lengths_to_offsets(
            pc.binary_length(self.spellings).to_numpy()[self.merge(words)]
        )
        merged_end = np.zeros(boundaries[-1], np.int64)
        merged_end[boundaries[:-1]] = boundaries[1:]
        return np.where(merged_end[start] == end, 0, self.scores[piece])


class Lattice:
    """The lattices of a batch of words, with a node before each byte and after each word, and an edge for each piece.

    ``best_pieces`` and ``best_scores`` describe each word's best segmentation, and ``margins`` holds the score gap to
    the second best.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.BinaryArray) -> None:
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        self._first_node = offsets[:-1]
        self._last_node = offsets[1:] - 1
        word_bytes = words.to_pylist()
        data = np.frombuffer(bytes([WORD_END]).join([*word_bytes, b""]), np.uint8)
        depth = np.arange(len(data)) - np.repeat(self._first_node, np.diff(offsets))

        start, end, piece = vocabulary.occurrences(data)
        order = np.argsort(depth[end] * len(data) + end, kind="stable")
        self._start = start[order]
        self._end = end[order]
        self._piece = piece[order]
        self._score = vocabulary.edge_scores(
            word_bytes, self._start, self._end, self._piece
        )
        self._arrivals = np.bincount(self._end, minlength=len(data))
        self._first_arrival = np.zeros(len(data), np.int64)
        first_in_edges = np.flatnonzero(np.diff(self._end, prepend=-1))
        self._first_arrival[self._end[first_in_edges]] = first_in_edges

        self._forward = self._forward_scores(depth)
        self.best_scores = self._forward[self._last_node]
        self.best_pieces, self.margins = self._trace_back()

    def _forward_scores(self, depth: np.ndarray) -> np.ndarray:
        """Compute the Viterbi score of every node, advancing all words by one byte position per iteration."""
        forward = np.where(depth == 0, 0, -INFINITE_COST)
        for start, end in pairwise(
            np.unique(lengths_to_offsets(np.bincount(depth[self._end]))).tolist()
        ):
            np.maximum.at(
                forward,
                self._end[start:end],
                forward[self._start[start:end]] + self._score[start:end],
            )
        return forward

    def _trace_back(self) -> tuple[pa.ListArray, np.ndarray]:
        """Backtrack to find each word's best segmentation and its margin over the second best.

        The second-best path branches off the best one at a single edge, so the margin is the minimum loss of such edges.
        """
        loss = self._forward[self._end] - self._forward[self._start] - self._score
        zero_loss_edges = np.flatnonzero(loss == 0)
        best_edge = np.full(len(self._forward), -1)
        np.maximum.at(best_edge, self._end[zero_loss_edges], zero_loss_edges)
        on_path = np.zeros(len(self._forward), bool)
        nodes = self._last_node
        while len(nodes := nodes[best_edge[nodes] >= 0]):
            on_path[nodes] = True
            nodes = self._start[best_edge[nodes]]

        loss[best_edge[on_path]] = INFINITE_COST
        min_branch_loss = np.full(len(self._forward), INFINITE_COST)
        np.minimum.at(min_branch_loss, self._end, loss)
        margins = np.minimum.reduceat(
            np.where(on_path, min_branch_loss, INFINITE_COST), self._first_node
        )
        lengths = np.add.reduceat(on_path, self._first_node, dtype=np.int64)
        return (
            pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), self._piece[best_edge[on_path]]
            ),
            margins,
        )

    def search(self, words: np.ndarray) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield every segmentation of a word sequence, best first, as its score and its pieces per word.

        Uses backward A* search from the last node. A node's forward score is an exact heuristic for the rest of the
        path, so every expanded path is completed.
        """
        prefix_scores = [0, *accumulate(self.best_scores[words].tolist())]
        first_nodes = self._first_node[words].tolist()
        last_nodes = self._last_node[words].tolist()
        tiebreaker = count()
        heap = [
            (
                -prefix_scores[-1],
                len(words) - 1,
                last_nodes[-1],
                next(tiebreaker),
                0,
                None,
            )
        ]
        while heap:
            _, word_index, node, _, suffix_score, path = heapq.heappop(heap)
            if node == first_nodes[word_index]:
                if word_index == 0:
                    yield suffix_score, _path_to_pieces(path, len(words))
                    continue
                word_index, node = word_index - 1, last_nodes[word_index - 1]
            first_edge = self._first_arrival.item(node)
            for edge in range(first_edge, first_edge + self._arrivals.item(node)):
                start = self._start.item(edge)
                score = suffix_score + self._score.item(edge)
                priority = prefix_scores[word_index] + self._forward.item(start) + score
                extended_path = (word_index, self._piece.item(edge), path)
                heapq.heappush(
                    heap,
                    (
                        -priority,
                        word_index,
                        start,
                        next(tiebreaker),
                        score,
                        extended_path,
                    ),
                )


def _path_to_pieces(path: tuple | None, n_words: int) -> list[list[int]]:
    pieces = [[] for _ in range(n_words)]
    while path:
        word_index, piece, path = path
        pieces[word_index].append(piece)
    return pieces
