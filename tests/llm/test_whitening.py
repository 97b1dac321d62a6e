"""Whitening against a plain eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from paramjoin.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, component int"


def vectors(seed: int, n: int, d: int) -> np.ndarray:
    pick = np.random.default_rng(seed)
    return (pick.normal(size=(n, d)) * np.linspace(0.05, 1, d)).astype(np.float32)


def exact(x: np.ndarray):
    """Whole numbers, covariance and eigenpairs by falling eigenvalue."""
    whole = np.floor(x.astype(float) * whitening.SCALE).astype(np.int64) + whitening.SHIFT
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    return whole, values[::-1], directions[:, ::-1]


@pytest.mark.parametrize("repeats", [1, 3])
def test_rank_one_updates_keep_an_eigendecomposition(repeats):
    pick = np.random.default_rng(3)
    rows = np.repeat(pick.normal(size=(40, 12)) * 10.0 ** pick.integers(-6, 4, 12), repeats, axis=0)
    rows[5] = 0
    rows[7, 2:] = 0
    values, directions, total = np.zeros(12), np.eye(12), np.zeros((12, 12))
    for row in rows:
        values, directions = whitening.rank_one(values, directions, row)
        total += np.outer(row, row)
        size = np.abs(total).max() + 1e-300
        assert np.abs((directions * values) @ directions.T - total).max() < 1e-12 * size
        assert np.abs(directions.T @ directions - np.eye(12)).max() < 1e-12
        assert (np.diff(values) >= 0).all()


def test_merged_spectra_are_those_of_all_vectors():
    x = np.floor(vectors(1, 500, 7) * 1000).astype(np.int64)
    parts = []
    for own in np.split(x, [3, 4, 200]):
        sums = own.sum(axis=0)
        parts.append(whitening.join(whitening.empty(7), len(own), sums, own - sums / len(own)))
    got = whitening.merge(parts)
    want = np.linalg.eigvalsh(np.cov(x.T, bias=True) * len(x))
    assert got.n == 500 and (got.sums == x.sum(axis=0)).all() and got.values == pytest.approx(want, rel=1e-10)


def test_whitened_vectors_match_a_plain_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    x = vectors(2, 300, 10)
    odd = [(-1, None, 0), (-2, [float("nan")] * 10, 0), (-3, [None] + [0.0] * 9, 0), (-4, [1.0], 0), (-5, [float("inf")] * 10, 0), (-6, [1e30] * 10, 0)]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)] + odd, SCHEMA).repartition(7)
    rows = whitening.whiten(table).select("row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error").toPandas()
    whole, values, directions = exact(x)
    assert len(rows) == 300 * 8 and set(rows["n"]) == {300} and rows["identity_error"].nunique() == 1
    assert rows["identity_error"][0] < 1e-9
    for k, own in rows.groupby("component"):
        own = own.sort_values("vec_id")
        want = (whole - whole.mean(axis=0)) @ directions[:, k - 1] / np.sqrt(values[k - 1])
        assert own["whitened"].to_numpy() * np.sign(own["whitened"].iloc[0] * want[0]) == pytest.approx(want, abs=1e-9)
        assert own["explained"].iloc[0] == pytest.approx(values[k - 1] / values.sum(), rel=1e-10)
        deviations = [sum((300 * int(c) - int(s)) ** 2 for c, s in zip(v, whole.sum(axis=0))) for v in whole]
        assert own["deviation"].tolist() == deviations


def test_few_equal_or_no_vectors(spark):
    one = whitening.whiten(spark.createDataFrame([(1, [0.5, 0.25], 0)] * 3, SCHEMA)).collect()
    assert len(one) == 6 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in one)
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], 0) for i in range(4)], SCHEMA)).collect()
    assert [r.whitened is None for r in sorted(line, key=lambda r: r.component)] == [False] * 4 + [True] * 4
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None, 0), (2, [], 0)], SCHEMA)).count() == 0
