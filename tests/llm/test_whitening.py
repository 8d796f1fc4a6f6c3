"""Test whitening against exact integer sums and NumPy's eigensolver."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendcast.llm import eigen, jobs, whitening
from tests.llm.support import (
    create_df,
    collect_records,
    read_stored_rows,
    with_conflicting_columns,
)

EMBEDDING_COLUMNS = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1e200, 0.0, 0.0],
    [1.0, 2.0],
]


@pytest.mark.parametrize(
    ("vectors", "dimension"), [(500, 64), (9, 40), (50, 7), (3, 1), (400, 150)]
)
def test_eigendecomposition_matches_numpy(vectors, dimension):
    points = np.random.default_rng(dimension).normal(
        size=(vectors, dimension)
    ) * np.geomspace(1, 100, dimension)
    scatter = points.T @ points
    eigenvalues, eigenvectors = eigen.eigendecompose(scatter)
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(scatter)[::-1][:vectors], rtol=1e-9
    )
    np.testing.assert_allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(eigenvalues)), atol=1e-13
    )
    np.testing.assert_allclose(
        eigenvectors.T * eigenvalues @ eigenvectors,
        scatter,
        atol=1e-12 * eigenvalues[0],
    )


def test_cholesky_factor_is_triangular_in_pivot_order():
    points = np.random.default_rng(0).normal(size=(30, 6)) * [1, 50, 2, 400, 9, 0.1]
    factor = eigen.pivoted_cholesky(points.T @ points)
    np.testing.assert_allclose(factor.T @ factor, points.T @ points)
    assert not np.tril(factor[:, [3, 1, 4, 2, 0, 5]], -1).any()


def test_repeated_eigenvalues_have_orthonormal_eigenvectors():
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))[0]
    eigenvalues, eigenvectors = eigen.eigendecompose(
        rotation * [2.0, 2, 2, 7, 0] @ rotation.T
    )
    np.testing.assert_allclose(eigenvalues, [7, 2, 2, 2])
    np.testing.assert_allclose(eigenvectors @ eigenvectors.T, np.eye(4), atol=1e-14)


def test_whiten_embeddings_matches_numpy_reference(spark, sample_dir, tmp_path):
    rows = read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding")
    rows += [(1000 + i, rows[0][1]) for i in range(250)]
    input_rows = [
        *rows,
        *((2000 + i, vector) for i, vector in enumerate(INVALID_EMBEDDINGS)),
    ]
    pq.write_table(
        create_df(spark, EMBEDDING_COLUMNS, input_rows).toArrow(),
        tmp_path / "embeddings.parquet",
    )
    result = jobs.whiten_embeddings(spark, tmp_path)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    table = result.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(len(rows), 16)
        for name in table.column_names
    }

    quantised = (
        np.floor(64 * np.array([vector for _, vector in sorted(rows)])).astype(np.int64)
        + 1_000_000
    )
    distinct = np.unique(quantised, axis=0)
    count, sums = len(distinct), distinct.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        (count * distinct - sums).T @ (count * distinct - sums) / count**3
    )
    whitened = (
        (count * quantised - sums) / count @ eigenvectors / np.sqrt(eigenvalues)
    )[:, :-17:-1]
    assert (actual["n"] == count).all() and (
        actual["component"] == np.arange(1, 17)
    ).all()
    assert (
        actual["deviation"].T == ((count * quantised - sums) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(
        actual["whitened"],
        whitened * np.sign(actual["whitened"][0] * whitened[0]),
        atol=1e-10,
    )
    np.testing.assert_allclose(
        actual["explained"][0], eigenvalues[:-17:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert 0 < actual["identity_error"].min() == actual["identity_error"].max() < 1e-12


def test_whiten_handles_large_mean_invalid_vectors_and_conflicting_columns(spark):
    coplanar_points = (
        np.random.default_rng(2).integers(-50, 50, (200, 2)) @ [[1.0, 0, 1], [0, 1, 1]]
        + 1e12
    )
    rows = [
        *enumerate(coplanar_points.tolist()),
        (0, coplanar_points[0].tolist()),
        *((None, vector) for vector in INVALID_EMBEDDINGS),
    ]
    df = with_conflicting_columns(
        create_df(spark, EMBEDDING_COLUMNS, rows), "vector", "Whitened"
    )
    model = whitening.fit_whitening(df)
    result = collect_records(whitening.whiten(df, model))
    assert [row["whitened"] is None for row in result] == [
        vec_id is None for vec_id, _ in rows
    ]
    assert {(row["vector"], "Whitened" in row) for row in result} == {("mine", False)}
    distinct = np.array(
        list(
            {
                tuple(row["embedding"]): row["whitened"]
                for row in result
                if row["whitened"]
            }.values()
        )
    )
    assert model.count == len(distinct) and model.explained.sum() == pytest.approx(1)
    np.testing.assert_allclose(distinct.mean(axis=0), 0, atol=1e-12)
    np.testing.assert_allclose(np.cov(distinct.T, bias=True), np.eye(2), atol=1e-12)


@pytest.mark.parametrize("vectors", [[], [None], [[0.5, 0.25]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    pq.write_table(
        create_df(spark, EMBEDDING_COLUMNS, enumerate(vectors)).toArrow(),
        tmp_path / "embeddings.parquet",
    )
    assert collect_records(jobs.whiten_embeddings(spark, tmp_path)) == []


def test_deviation_is_null_on_int64_overflow(spark):
    quantised_df = whitening.quantise(
        create_df(spark, EMBEDDING_COLUMNS, [(1, [0.0]), (2, [1e12]), (3, [2e12])]),
        steps_per_unit=1,
    )
    deviation_expr = whitening.scaled_squared_distance(
        "embedding", whitening.fit_whitening(quantised_df)
    )
    assert quantised_df.selectExpr(deviation_expr).collect() == [(None,), (0,), (None,)]
