import numpy as np
import pytest

from prizeflow.llm.whitening import bidiagonal, directions, identity_error, learn_whitening, squared_singular_values, whitened


@pytest.mark.parametrize("size", [1, 2, 5, 40])
@pytest.mark.parametrize("shape", ["random", "equal", "graded", "one direction", "two alike"])
def test_singular_values_and_directions(size, shape):
    rng = np.random.default_rng(size)
    a = rng.normal(size=(3 * size + 5, size))
    if shape == "equal":
        a = np.vstack([np.eye(size)] * 3)
    if shape == "graded":
        a *= 10.0 ** -rng.uniform(0, 8, size)
    if shape == "one direction":
        a[:] = a[:, :1]
    if shape == "two alike":
        a[:, 0] = a[:, -1]
    diagonal, upper, turned = bidiagonal(np.linalg.qr(a, mode="r"))
    squares = squared_singular_values(diagonal, upper)
    expected = np.linalg.svd(a, compute_uv=False) ** 2
    assert np.allclose(squares, expected, rtol=1e-9, atol=1e-14 * expected[0])
    kept = squares[squares > 1e-20 * squares[0]]
    axes = turned @ directions(diagonal, upper, kept)
    y = a @ axes / np.sqrt(kept)
    assert np.abs(axes.T @ axes - np.eye(len(kept))).max() < 1e-12
    assert np.abs(y.T @ y - np.eye(len(kept))).max() < 1e-6


def test_whitened_vectors_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    odd = [None, [], [1.0, 2.0], [float("nan")] * 6, [1.0] * 5 + [None], [float("inf")] + [0.0] * 5]
    rows = [(k, v, "x") for k, v in enumerate(vectors + odd + vectors[:3])]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>, whitened string").repartition(5)
    model = learn_whitening(df, "v", 4)
    result = whitened(df, "v", model)
    found = {r["vec_id"]: r for r in result.collect()}
    every = [k for k, v, _ in rows if v in vectors]
    x = [[int(np.floor(1024 * c)) + 100_000 for c in rows[k][1]] for k in every]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    assert sorted(found) == every and model.count == n and list(model.sums) == sums
    assert all(found[k]["deviation"] == sum((n * c - s) ** 2 for c, s in zip(v, sums)) for k, v in zip(every, x))
    values, axes = np.linalg.eigh(np.cov(np.array(x, float).T, bias=True))
    expected = (np.array(x) - np.array(sums) / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    y = np.array([found[k]["whitened"] for k in every])
    assert np.allclose(np.abs(y), np.abs(expected), atol=1e-8)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum()) and identity_error(result) < 1e-9


def test_equal_or_missing_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, v array<double>")
    model = learn_whitening(same, "v", 8)
    rows = whitened(same, "v", model)
    assert [(list(r["whitened"]), r["deviation"]) for r in rows.collect()] == [([], 0)] * 2 and identity_error(rows) == 0
    assert learn_whitening(spark.createDataFrame([(1, None)], "vec_id long, v array<double>"), "v", 8) is None
    assert learn_whitening(spark.createDataFrame([], "vec_id long, v array<double>"), "v", 8) is None
