"""Compute a symmetric matrix's leading eigenpairs by spectrum slicing (Parlett, The Symmetric Eigenvalue Problem).

By Sylvester's law of inertia, ``A - shift*I = LDL^T`` has as many positive eigenvalues as ``D``, so one factorisation
counts the eigenvalues above a shift. Bisection on these counts isolates an eigenvalue, Rayleigh quotient iteration
converges to it cubically, and two more counts verify that it is the k-th largest.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

# Eigenvalues below this fraction of the matrix norm are dominated by rounding error.
ZERO_TOLERANCE = 1e-11

# The Bunch-Kaufman pivot threshold, which minimises the bound on element growth during factorisation.
_PIVOT_THRESHOLD = (1 + math.sqrt(17)) / 8
_RAYLEIGH_STEPS, _ATTEMPTS = 12, 64


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Count the eigenvalues greater than ``shift`` using the pivots of a Bunch-Kaufman LDL^T factorisation."""
    size = len(matrix)
    # The columns of L and LD computed so far, each stored as a row.
    lower = np.zeros((size, size))
    scaled = np.zeros((size, size))
    remaining, n_eliminated, n_positive = np.ones(size, bool), 0, 0

    def compute_schur_column(index: int) -> np.ndarray:
        values = matrix[index] - scaled[:n_eliminated, index] @ lower[:n_eliminated]
        values[index] -= shift
        return values * remaining

    while n_eliminated < size:
        indices, columns = _select_pivot(compute_schur_column, int(remaining.argmax()))
        pivot = columns[:, indices]
        new_rows = slice(n_eliminated, n_eliminated + len(indices))
        # A 2x2 pivot is chosen only if its determinant is negative, so it has one eigenvalue of each sign.
        n_positive += len(indices) == 2 or bool(pivot[0, 0] > 0)
        if pivot.any():
            lower[new_rows], scaled[new_rows] = np.linalg.solve(pivot, columns), columns
        remaining[indices], n_eliminated = False, new_rows.stop
    return n_positive


def _select_pivot(
    get_column: Callable[[int], np.ndarray], first_index: int
) -> tuple[list[int], np.ndarray]:
    """Select the next 1x1 or 2x2 pivot and return its indices and columns."""

    def find_max_off_diagonal(column: np.ndarray, index: int) -> tuple[int, float]:
        magnitudes = np.abs(column)
        magnitudes[index] = 0
        return int(magnitudes.argmax()), magnitudes.max()

    column = get_column(first_index)
    other_index, max_off_diagonal = find_max_off_diagonal(column, first_index)
    if abs(column[first_index]) >= _PIVOT_THRESHOLD * max_off_diagonal:
        return [first_index], column[None]
    other_column = get_column(other_index)
    _, other_max_off_diagonal = find_max_off_diagonal(other_column, other_index)
    if (
        abs(column[first_index]) * other_max_off_diagonal
        >= _PIVOT_THRESHOLD * max_off_diagonal**2
    ):
        return [first_index], column[None]
    if abs(other_column[other_index]) >= _PIVOT_THRESHOLD * other_max_off_diagonal:
        return [other_index], other_column[None]
    return [first_index, other_index], np.stack([column, other_column])


def leading_eigenpairs(
    matrix: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``max_pairs`` of the largest eigenvalues in descending order, with unit eigenvectors as rows.

    Only eigenvalues that are positive beyond rounding error are returned. Repeated eigenvalues get orthogonal
    eigenvectors. The largest-magnitude entry of each eigenvector is positive.
    """
    values, vectors = [], np.empty((0, len(matrix)))
    if scale := np.abs(matrix).max(initial=0):
        slicer = _SpectrumSlicer(matrix / scale)
        for k in range(
            1, min(max_pairs, slicer.count_above(ZERO_TOLERANCE * slicer.norm)) + 1
        ):
            value, vector = slicer.eigenpair(k, vectors)
            values.append(value * scale)
            vectors = np.vstack(
                [vectors, vector * np.sign(vector[np.abs(vector).argmax()])]
            )
    # Eigenvalues that are equal up to rounding error may have been found in any order.
    return np.minimum.accumulate(np.array(values)), vectors


class _SpectrumSlicer:
    """Solver for the k-th largest eigenpair. Counts are cached, so each search also brackets later eigenvalues."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.matrix = matrix
        self.norm = float(np.linalg.norm(matrix))
        self.tolerance = 4 * len(matrix) * np.finfo(float).eps * self.norm
        self._counts = {2 * self.norm: 0}
        self._random = np.random.default_rng(0)

    def count_above(self, shift: float) -> int:
        if shift not in self._counts:
            self._counts[shift] = count_above(self.matrix, shift)
        return self._counts[shift]

    def eigenpair(self, k: int, prev_vectors: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the k-th largest eigenpair, given the preceding k - 1 eigenvectors in ``prev_vectors``."""
        for _ in range(_ATTEMPTS):
            low, high = self._isolate(k)
            pair = self._rayleigh_iteration(low, high, prev_vectors)
            if pair is not None and self._has_number(pair[0], k):
                return pair
            self.count_above((low + high) / 2)
        raise ArithmeticError(f"eigenvalue {k} could not be certified")

    def _isolate(self, k: int) -> tuple[float, float]:
        """Bisect until the interval contains only the k-th largest eigenvalue or its width is within tolerance."""
        while True:
            low = max(shift for shift, n_above in self._counts.items() if n_above >= k)
            high = min(shift for shift in self._counts if shift > low)
            if (
                self._counts[low] - self._counts[high] == 1
                or high - low <= self.tolerance
            ):
                return low, high
            self.count_above((low + high) / 2)

    def _rayleigh_iteration(
        self, low: float, high: float, prev_vectors: np.ndarray
    ) -> tuple[float, np.ndarray] | None:
        """Run Rayleigh quotient iteration from the interval's midpoint, accepting only shifts within the interval."""
        identity = np.eye(len(self.matrix))
        shift = (low + high) / 2
        vector = self._random.standard_normal(len(self.matrix))
        prev_converged = False
        for _ in range(_RAYLEIGH_STEPS):
            try:
                vector = np.linalg.solve(self.matrix - shift * identity, vector)
            except np.linalg.LinAlgError:
                shift += self.tolerance / 4
                continue
            # Orthogonalise twice, because one pass leaves rounding errors when most of the vector cancels out.
            for _ in range(2):
                vector -= prev_vectors.T @ (prev_vectors @ vector)
            vector /= np.linalg.norm(vector)
            quotient = float(vector @ self.matrix @ vector)
            converged = (
                np.linalg.norm(self.matrix @ vector - quotient * vector)
                <= self.tolerance
            )
            if converged and prev_converged:
                return quotient, vector
            shift = quotient if low <= quotient <= high else shift
            prev_converged = converged
        return None

    def _has_number(self, value: float, k: int) -> bool:
        margin = 2 * self.tolerance
        return self.count_above(value + margin) < k <= self.count_above(value - margin)
