"""Whitening against a plain version with a library's eigenvectors, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from bookpulse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_eigenvectors_equal_a_librarys(size):
    rng = np.random.default_rng(size)
    basis = np.linalg.qr(rng.normal(size=(size, size)))[0]
    for values in (np.arange(size) + 1.0, rng.exponential(size=size) ** 4, np.r_[np.zeros(size // 2), np.ones(size - size // 2)]):
        a = basis @ np.diag(values) @ basis.T
        found, vectors = whitening.eigen((a + a.T) / 2)
        assert np.allclose(found, np.sort(values)[::-1], atol=1e-12 * values.max())
        assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-12)
        assert np.allclose(a @ vectors, vectors * found, atol=1e-12 * values.max())


def test_polar_factor_is_orthogonal():
    a = np.random.default_rng(0).normal(size=(9, 9))
    u = whitening.polar_factor(a + a.T)
    assert np.allclose(u @ u, np.eye(9), atol=1e-13)
    assert np.linalg.eigvalsh(u @ (a + a.T)).min() > 0


def test_equals_a_plain_version(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(rng.normal(size=(60, 5)) * [5, 4, 3, 2, 1])]
    rows += [(100 + i, rows[0][1]) for i in range(30)]  # copies count once
    odd = [(200, None), (201, []), (202, [1.0, None, 1.0, 1.0, 1.0]), (203, [float("nan")] * 5), (204, [float("inf")] * 5), (205, [1.0])]
    docs = spark.createDataFrame([(*row, "clash") for row in rows + odd], SCHEMA).repartition(3)
    found = whitening.whiten(docs, 3).collect()

    x = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) + 1_000_000 for i, v in rows}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 3 * len(rows)
    for row in found:
        value, vector = values[-row["component"]], vectors[:, -row["component"]]
        expected = (x[row["vec_id"]] - sums / n) @ vector / np.sqrt(value)
        assert abs(abs(row["whitened"]) - abs(expected)) < 1e-9
        assert row["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[row["vec_id"]], sums))
        assert (row["n"], round(row["explained"], 9)) == (n, round(value / values.sum(), 9))
        assert row["identity_error"] < 1e-9


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.where("false")).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0], "") for i in range(4)], SCHEMA)
    assert {row["component"] for row in whitening.whiten(line).collect()} == {1}
