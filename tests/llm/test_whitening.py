"""Whitening against NumPy's dense eigenvalues; all vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from hitwave.llm.jacobi_davidson import largest_eigenpairs
from hitwave.llm.whitening import whiten


@pytest.mark.parametrize("size", [1, 5, 40, 200])
def test_eigenpairs_reach_double_precision(size):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
    matrix = (turn * np.sort(rng.gamma(1, 1, size))) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = largest_eigenpairs(lambda x: matrix @ x, size, 8)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=1e-13, atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * values[0]


def test_components_of_shifted_whole_numbers(spark):
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(300, 12)) * np.linspace(90, 10, 12)).astype(int) + 10**5
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    rows += [(900, None, ""), (901, [], ""), (902, [None] * 12, ""), (903, [1, 2], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<long>, component string").repartition(4)
    found = whiten(table).orderBy("vec_id", "component").toPandas()
    assert found["vec_id"].tolist() == np.repeat(np.arange(300), 8).tolist() and set(found["n"]) == {300}
    centred = vectors - vectors.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    values, directions = values[::-1], directions[:, ::-1]
    expected = (centred @ directions / np.sqrt(values))[:, :8]
    whitened = found["whitened"].to_numpy().reshape(-1, 8)
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(found["explained"][:8], values[:8] / values.sum(), rtol=1e-12)
    assert found["deviation"][::8].tolist() == np.square(300 * vectors - vectors.sum(axis=0)).sum(axis=1).tolist()
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-12


def test_fewer_directions_than_components_and_no_rows(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (2, [2.0, 4.0, 6.0]), (3, [float("nan"), 0.0, 0.0]), (4, [float("inf"), 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = whiten(table).collect()
    assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 6)) for r in found) == [(1, 1, 0.707107), (1, 1, 0.707107), (2, 1, 1.414214)]
    assert {r["deviation"] for r in found} == {None}
    assert whiten(table.filter("vec_id = 1")).count() == 0 and whiten(table.filter("vec_id > 2")).count() == 0
