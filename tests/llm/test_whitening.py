"""Test spectrum slicing and whitening against NumPy's full eigendecomposition, using synthetic vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from netlens.llm import queries
from netlens.llm.spectrum import count_above, leading_eigenpairs
from netlens.llm.whitening import WhiteningModel, fit_whitening, scaled_squared_distance
from tests.llm.corpora import create_test_df
from tests.support import to_dicts, to_mapping, read_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 0.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
]


def make_symmetric_matrix(eigenvalues, seed=0):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (len(eigenvalues), len(eigenvalues))
        )
    )
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2


def test_inertia_counts_eigenvalues_above_shift():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 8, 30) * 20:
        # Small integer entries and a zero diagonal exercise every pivot type.
        upper = np.triu(rng.integers(-2, 3, (size, size)), rng.integers(2)).astype(
            float
        )
        matrix = upper + upper.T
        eigenvalues = np.linalg.eigvalsh(matrix)
        for shift in (0.0, 1.0, *rng.normal(0, 3, 3)):
            assert (
                (eigenvalues > shift + 1e-9).sum()
                <= count_above(matrix, shift)
                <= (eigenvalues > shift - 1e-9).sum()
            )


@pytest.mark.parametrize(
    "spectrum",
    [
        [4.0],
        list(np.linspace(120, 40, 64)),
        [5, 5, 5, 2, 2, 1],
        [1] * 12,
        [3, 3 - 1e-9, 3 - 2e-9, 3 - 1e-13, 3 - 1e-15, 1],
        [1e6, 1, 1e-3, 0, 0],
        [7e-200, 1e-200],
        [0, 0],
    ],
)
def test_eigenpairs_are_accurate_and_sorted_even_when_clustered(spectrum):
    expected = np.array(
        [value for value in sorted(spectrum, reverse=True) if value][:16], float
    )
    for matrix in (
        np.diag(np.array(spectrum, float)),
        *(make_symmetric_matrix(spectrum, seed) for seed in range(8)),
    ):
        eigenvalues, eigenvectors = leading_eigenpairs(matrix, 16)
        tolerance = 1e-13 * max(spectrum)
        np.testing.assert_allclose(eigenvalues, expected, rtol=0, atol=tolerance)
        np.testing.assert_allclose(
            eigenvectors @ matrix,
            eigenvalues[:, None] * eigenvectors,
            rtol=0,
            atol=tolerance,
        )
        np.testing.assert_allclose(
            eigenvectors @ eigenvectors.T, np.eye(len(expected)), rtol=0, atol=1e-13
        )
        assert list(eigenvalues) == sorted(eigenvalues, reverse=True)


def test_fits_and_whitens_only_valid_vectors_of_most_common_dimension(spark):
    valid_vectors = (
        np.random.default_rng(2).standard_normal((40, 3))
        @ make_symmetric_matrix([9, 3, 1])
        + 1e6
    )
    valid_vectors = np.vstack([valid_vectors, valid_vectors[:5]])
    df = create_test_df(
        spark,
        enumerate(
            [*valid_vectors.tolist(), *INVALID_VECTORS, [1.0, 2.0], [1e200, 0.0, 0.0]]
        ),
        VECTORS_SCHEMA,
    )
    df = df.withColumns(
        dict.fromkeys(["vector", "length", "count", "cell", "value"], F.lit("extra"))
    )
    model = fit_whitening(df, n_components=2)

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(valid_vectors.T, bias=True))
    assert model.n == 45 and model.explained == pytest.approx(
        eigenvalues[:0:-1] / eigenvalues.sum()
    )
    actual = to_mapping(
        df.select("vec_id", model.whitened("embedding").alias("whitened")),
        "vec_id",
        "whitened",
    )
    expected = (
        (valid_vectors - valid_vectors.mean(axis=0))
        @ eigenvectors[:, :0:-1]
        / np.sqrt(eigenvalues[:0:-1])
    )
    whitened = np.array([actual.pop(vec_id) for vec_id in range(45)])
    np.testing.assert_allclose(
        whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-8
    )
    assert list(actual.values()) == [None] * 7
    assert (
        model.identity_error(df)
        < 1e-10
        < 0.1
        < model.identity_error(df.filter("vec_id < 3"))
    )


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        (INVALID_VECTORS, 0),
        ([[1.0, 2.0]], 0),
        ([[0.1, 0.7]] * 3000, 0),
        ([[0.0, 0.0], [1.0, 1.0], [3.0, 3.0]], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    df = create_test_df(spark, enumerate(vectors), VECTORS_SCHEMA)
    model = fit_whitening(df)
    assert len(model.components) == components and model.identity_error(df) < 1e-12
    assert all(
        len(whitened or ()) == components
        for (whitened,) in df.select(model.whitened("embedding")).collect()
    )


@pytest.mark.parametrize(
    "vectors", [[], [[1.0, 2.0]], [[0.1, 0.7], [1 / 3, -2.0], [5.0, 1e-9]]], ids=len
)
def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path, vectors):
    model = fit_whitening(create_test_df(spark, enumerate(vectors), VECTORS_SCHEMA))
    new_df = create_test_df(spark, [(1, [0.3, 4.0])], VECTORS_SCHEMA)
    model.save(spark, str(tmp_path / "fit.json"))
    loaded_model = WhiteningModel.load(spark, str(tmp_path / "fit.json"))
    np.testing.assert_equal(vars(loaded_model), vars(model))
    before, after = new_df.select(
        model.whitened("embedding"), loaded_model.whitened("embedding")
    ).first()
    assert before == after


def test_scaled_squared_distance_is_exact_or_null_on_long_overflow(spark):
    df = create_test_df(
        spark,
        [(1, [10**15, 7]), (2, [10**15 + 1, 7]), (3, [0, 7])],
        "vec_id long, x array<long>",
    )
    deviation = scaled_squared_distance(
        "x", 10**9, [10**24 + 3, 7 * 10**9]
    ).alias("deviation")
    assert to_mapping(df.select("vec_id", deviation), "vec_id", "deviation") == {
        1: 9,
        2: (10**9 - 3) ** 2,
        3: None,
    }


def assert_query_equals_numpy(spark, data_dir):
    def is_valid_vector(vector):
        return vector and all(
            entry is not None and math.isfinite(entry) for entry in vector
        )

    rows = [
        row
        for row in read_rows(data_dir, "embeddings")
        if is_valid_vector(row["embedding"])
    ]
    quantized = {
        row["vec_id"]: np.floor(64 * np.array(row["embedding"])).astype(np.int64)
        + 10**6
        for row in rows
    }
    distinct = np.unique(list(quantized.values()), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(len(eigenvalues))]
    )

    actual = to_dicts(queries.whitened_embeddings(spark, data_dir))
    components = range(1, min(16, len(eigenvalues)) + 1)
    assert sorted((row["vec_id"], row["component"]) for row in actual) == [
        (i, c) for i in quantized for c in components
    ]
    for row in actual:
        x = quantized[row["vec_id"]]
        index = row["component"] - 1
        assert (row["n"], row["deviation"]) == (n, ((n * x - sums) ** 2).sum())
        assert (
            abs(
                row["whitened"]
                - (x - sums / n)
                @ eigenvectors[:, index]
                / math.sqrt(eigenvalues[index])
            )
            < 1e-8
        )
        assert (
            math.isclose(row["explained"], eigenvalues[index] / eigenvalues.sum())
            and row["identity_error"] < 1e-10
        )


def test_query_matches_numpy_on_sample_data(spark, sample_data):
    assert_query_equals_numpy(spark, sample_data)


def test_query_fits_on_deduplicated_quantized_vectors_and_drops_invalid(
    spark, tmp_path
):
    def write_embeddings(vectors):
        columns = [
            pa.array(range(len(vectors)), pa.int64()),
            pa.array(vectors, pa.list_(pa.float32())),
        ]
        pq.write_table(
            pa.table(columns, ["vec_id", "embedding"]), tmp_path / "embeddings.parquet"
        )
        return str(tmp_path)

    random_vectors = np.random.default_rng(3).uniform(-1, 1, (30, 3)).tolist()
    assert_query_equals_numpy(
        spark,
        write_embeddings(
            [
                *random_vectors,
                *[[0.5, 0.5, -0.0], [0.501, 0.5, 0.0]] * 20,
                *INVALID_VECTORS,
            ]
        ),
    )
    assert queries.whitened_embeddings(spark, write_embeddings([])).collect() == []
    assert (
        queries.whitened_embeddings(
            spark, write_embeddings([[0.5, 0.5], [3e38, 0.5]])
        ).collect()
        == []
    )
