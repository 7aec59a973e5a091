"""Exact eigenvalues and whitened vectors against numpy and plain sums."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shiftcast.llm import exact_spectrum as X
from shiftcast.llm.whitening import whiten


def spectrum(matrix: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    primes = X.primes_for(X.coefficient_bound(matrix))
    polynomial = X.joined(dict(zip(primes, X.polynomials_modulo(matrix, primes).tolist())))
    roots = X.largest_roots(polynomial, len(matrix))
    vectors = np.concatenate([X.eigenvectors(matrix, root, times) for root, times in roots], axis=1)
    return np.array([root / 2**X.ROOT_BITS for root, times in roots for _ in range(times)]), vectors


@pytest.mark.parametrize("size", [1, 2, 3, 8, 20])
def test_eigenvalues_equal_those_of_numpy(size):
    random = np.random.default_rng(size)
    factor = random.integers(-1000, 1000, (size, size + 2))
    matrix = (factor @ factor.T).tolist()
    values, vectors = spectrum(matrix)
    assert values == pytest.approx(np.linalg.eigvalsh(np.array(matrix, float))[::-1], rel=1e-9)
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-14
    assert np.abs(np.array(matrix) @ vectors - vectors * values).max() <= 1e-13 * values[0]


def test_repeated_zero_and_close_eigenvalues():
    """Known eigenvalues in a basis turned by a whole-number reflection: H'DH / 4 with H'H = 4 * identity."""
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]])
    for wanted in ([8, 8, 8, 0], [4 * 10**12 + 4, 4 * 10**12, 4, 4], [0, 0, 0, 0]):
        matrix = (turn @ np.diag(wanted) @ turn // 4).tolist()
        values, vectors = spectrum(matrix)
        assert values.tolist() == wanted
        assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-14
        assert np.abs(vectors @ np.diag(wanted) @ vectors.T - np.array(matrix)).max() <= 1e-14 * max(1, wanted[0])


def test_the_polynomial_is_exact():
    matrix = [[2, 1, 0], [1, 3, 1], [0, 1, 4]]
    primes = X.primes_for(X.coefficient_bound(matrix))
    assert X.joined(dict(zip(primes, X.polynomials_modulo(matrix, primes).tolist()))) == [1, -9, 24, -18]


def test_whitened_vectors_have_equal_variance(spark):
    random = np.random.default_rng(4)
    made = (random.normal(size=(500, 10)) @ random.normal(scale=0.3, size=(10, 10))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(made)] + [(7, made[7].tolist(), "x"), (900, made[1].tolist()[:5], "x")]
    odd = [(1000, None, "x"), (1001, [float("nan")] * 10, "x"), (1002, [float("inf")] + [0.0] * 9, "x"), (1003, [None] + [1.0] * 9, "x")]
    found = whiten(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, whitened string").repartition(3), components=6).toPandas()

    numbers = np.array([[math.floor(64 * c) for c in v + [0.0] * (10 - len(v))] for _, v, _ in rows])
    n, sums = len(rows), numbers.sum(axis=0)
    assert len(found) == 6 * n and set(found["n"]) == {n}
    deviation = {i: int(((n * x - sums) ** 2).sum()) for (i, _, _), x in zip(rows, numbers)}
    assert dict(zip(found["vec_id"], found["deviation"])) == deviation
    values, vectors = np.linalg.eigh(np.cov(numbers.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    plain = (numbers - sums / n) @ vectors / np.sqrt(values)
    for component, own in found.groupby("component"):
        whitened = own.drop_duplicates("vec_id").set_index("vec_id")["whitened"]
        expected = np.array([x for (i, _, _), x in zip(rows, plain[:, component - 1]) if i != 7 or x is not None])
        got = np.array([whitened[i] for i, _, _ in rows])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-9
        assert own["explained"].iloc[0] == pytest.approx(values[component - 1] / values.sum(), rel=1e-12)
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-10


def test_vectors_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = whiten(same).collect()
    assert len(found) == 6 and all(r["whitened"] is None and r["explained"] is None and r["deviation"] == 0 for r in found)
    assert whiten(same.limit(0)).isEmpty() and whiten(same.selectExpr("vec_id", "cast(null as array<double>) as embedding")).isEmpty()


def test_very_large_entries_stay_exact(spark):
    rows = [(i, [2.0**40 * i, float(-i)]) for i in range(5)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert all(r["deviation"] is None or r["vec_id"] == 2 for r in found) and found[0]["identity_error"] < 1e-6
