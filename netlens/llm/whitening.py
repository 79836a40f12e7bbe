"""PCA whitening: project embeddings onto their leading principal components and scale to unit variance.

Spark aggregates the mean and covariance over all vectors. Only these are collected to the driver, which computes the
leading eigenpairs by spectrum slicing, so driver cost depends on the dimension rather than the number of vectors.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName, column, fill_null
from netlens.llm.batches import slice_batches
from netlens.llm.spectrum import leading_eigenpairs
from netlens.sources import files

# Sums of squares could overflow above _LARGEST_ENTRY. _LARGEST_STEP keeps integers exactly representable as doubles.
_LARGEST_ENTRY, _LARGEST_STEP = 1e100, 2.0**52


def is_valid_vector(vector: ColumnOrName) -> Column:
    """Check that a vector is non-empty and all elements are finite with magnitude at most 1e100. Never null."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) <= _LARGEST_ENTRY)
    return fill_null(all_finite & (F.size(vector) > 0), False)


def quantise(vector: ColumnOrName, steps: int, offset: int = 0) -> Column:
    """Quantise each element to the long ``floor(steps * x) + offset``; null unless ``abs(steps * x) < 2**52``."""

    def quantise_element(element: Column) -> Column:
        scaled = element.cast("double") * steps
        return F.when(F.abs(scaled) < _LARGEST_STEP, F.floor(scaled) + offset)

    return F.transform(vector, quantise_element)


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted to ``n`` vectors. ``components`` holds unit-norm rows in descending variance order."""

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file so later batches and search queries are projected into the same space."""
        fields = {
            name: np.asarray(value).tolist() for name, value in vars(self).items()
        }
        files.create_text(spark, path, json.dumps(fields))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a saved model without loss of precision. Supports models with no components."""
        fields = json.loads(files.read_text(spark, path))
        mean = np.array(fields["mean"])
        variances = np.array(fields["variances"])
        components = np.array(fields["components"]).reshape(len(variances), len(mean))
        return cls(fields["n"], mean, components, variances, fields["total_variance"])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whitened(self, vector: ColumnOrName) -> Column:
        """Return the whitened vector, or null if it is invalid or has the wrong dimension. Requires no shuffle."""

        def project(vectors: pa.Array) -> pa.Array:
            projected = self._project(_as_matrix(vectors, len(self.mean)))
            end_offsets = np.cumsum(
                vectors.is_valid().to_numpy(zero_copy_only=False)
            ) * len(self.components)
            offsets = pa.array(np.concatenate([[0], end_offsets]), pa.int32())
            return pa.ListArray.from_arrays(
                offsets, projected.ravel(), mask=vectors.is_null()
            )

        return F.arrow_udf(project, "array<double>")(
            F.when(_is_valid_with_dimension(vector, len(self.mean)), column(vector))
        )

    def identity_error(self, df: DataFrame, vector_col: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        Measures rounding error on the training vectors and drift on new ones. Returns 0 if there are no components.
        """
        if not len(self.components):
            return 0.0
        covariance = _covariance(
            _select_valid_vectors(df, vector_col, len(self.mean)),
            len(self.mean),
            self._project,
        )
        return float(np.abs(covariance - np.eye(len(self.components))).max())

    def _project(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.mean) @ self.components.T / np.sqrt(self.variances)


def fit_whitening(
    df: DataFrame, vector_col: str = "embedding", n_components: int = 16
) -> WhiteningModel:
    """Fit up to ``n_components`` from the population covariance of the valid vectors, centring before multiplying.

    Null or empty vectors and those with null or non-finite elements are skipped. The dimension is the most common
    vector length (the largest on ties), and vectors of other lengths are also skipped. Duplicates are counted;
    deduplicate the input to count them once. Components with equal variance are orthogonal. Zero-variance directions
    cannot be scaled and are dropped, so an empty input or a single vector yields no components. Other columns are
    ignored. ``df`` is scanned three times.
    """
    if n_components < 1:
        raise ValueError("at least one component is needed")
    length_counts = (
        df.filter(is_valid_vector(vector_col))
        .select(F.size(vector_col).alias("length"))
        .groupBy("length")
        .count()
    )
    n, dimension = length_counts.agg(F.max(F.struct("count", "length"))).first()[0] or (
        0,
        0,
    )
    if not n:
        return WhiteningModel(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    vectors = _select_valid_vectors(df, vector_col, dimension)
    mean = np.array(dimension_sums(vectors, "vector", "double")) / n
    covariance = _covariance(vectors, dimension, lambda matrix: matrix - mean)
    variances, components = leading_eigenpairs(covariance, n_components)
    # A standard deviation below the floating-point precision of the inputs is just rounding error.
    above_tolerance = np.sqrt(variances) > np.finfo(float).eps * np.linalg.norm(mean)
    return WhiteningModel(
        n,
        mean,
        components[above_tolerance],
        variances[above_tolerance],
        float(np.trace(covariance)),
    )


def dimension_sums(df: DataFrame, vector_col: str, data_type: str) -> list:
    """Return the element-wise sum of equal-length vectors, after casting to the Spark type ``data_type``."""
    elements = df.select(F.posexplode(vector_col).alias("dimension", "entry"))
    sums = elements.groupBy("dimension").agg(F.sum(F.col("entry").cast(data_type)))
    return [total for _, total in sorted(sums.collect())]


def scaled_squared_distance(vector: ColumnOrName, n: int, sums: list[int]) -> Column:
    """Return exactly ``n**2`` times the squared distance of a vector of longs from ``sums / n``; null on overflow."""
    mean_parts = [divmod(total, n) for total in sums]
    quotients, remainders = (
        F.lit([parts[i] for parts in mean_parts]).cast("array<long>") for i in (0, 1)
    )

    def square_deviation(element: Column, index: Column) -> Column:
        scaled = F.try_multiply(
            F.try_subtract(element, F.get(quotients, index)), F.lit(n)
        )
        deviation = F.try_subtract(scaled, F.get(remainders, index))
        return F.try_multiply(deviation, deviation)

    return F.aggregate(
        F.transform(vector, square_deviation), F.lit(0).cast("long"), F.try_add
    )


def _is_valid_with_dimension(vector: ColumnOrName, dimension: int) -> Column:
    return is_valid_vector(vector) & (F.size(vector) == dimension)


def _select_valid_vectors(df: DataFrame, vector_col: str, dimension: int) -> DataFrame:
    return df.filter(_is_valid_with_dimension(vector_col, dimension)).select(
        F.col(vector_col).alias("vector")
    )


def _as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert the non-null vectors to a matrix of doubles with one row per vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(vectors) - vectors.null_count, dimension)
    )


def _covariance(
    vectors: DataFrame, dimension: int, centre_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the covariance of the vectors after applying ``centre_fn``.

    Each task emits the upper triangle of its Gram matrix, and Spark sums them. Prepending a 1 to each vector makes
    the matrix also capture the count and the residual mean, which is corrected for at the end.
    """
    gram_size = 1 + centre_fn(np.empty((0, dimension))).shape[1]

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((gram_size, gram_size))
        for batch in slice_batches(batches, "vector"):
            augmented = np.insert(
                centre_fn(_as_matrix(batch["vector"], dimension)), 0, 1, axis=1
            )
            gram += augmented.T @ augmented
        if gram.any():
            upper_triangle = gram[np.triu_indices(gram_size)]
            yield pa.record_batch(
                {"cell": np.arange(len(upper_triangle)), "value": upper_triangle}
            )

    sums = (
        vectors.mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    upper_triangle = sums.toArrow().sort_by("cell")["value"].to_numpy()
    moments = np.zeros((gram_size, gram_size))
    if len(upper_triangle):
        moments[np.triu_indices(gram_size)] = upper_triangle / upper_triangle[0]
    return (moments + np.triu(moments, 1).T)[1:, 1:] - np.outer(
        moments[0, 1:], moments[0, 1:]
    )
