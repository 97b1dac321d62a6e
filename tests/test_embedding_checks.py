"""Checks of wide vectors against separate calculations, one vector at a time."""

from __future__ import annotations

import numpy as np
import pytest

from paramjoin.operators.moments import group_moments
from paramjoin.plans import embedding_checks as checks


@pytest.fixture(scope="module")
def vectors(spark):
    pick = np.random.default_rng(8)
    d = 9
    rows = [(i, (pick.normal(size=d) + 2 * (i % 3)).astype(np.float32).astype(float), None if i % 11 == 0 else i % 3) for i in range(120)]
    odd = [(200, None, 1), (201, [1.0], 1), (202, [float("nan")] * d, 1), (203, [None] * d, 1)]
    table = spark.createDataFrame([(i, x.tolist(), label) for i, x, label in rows] + odd, "vec_id bigint, embedding array<float>, label int")
    return d, rows, table


def log_normal(x, mean, cov):
    away = x - mean
    return -0.5 * (away @ np.linalg.solve(cov, away) + np.linalg.slogdet(cov)[1] + len(x) * np.log(2 * np.pi))


def by_label(rows, odd):
    own = [(x, label) for i, x, label in rows if i % 2 == odd and label is not None]
    return {c: np.array([x for x, label in own if label == c]) for c in range(3)}, len(own)


def test_restored_entries_are_conditional_means(vectors):
    d, rows, table = vectors
    groups, n = by_label(rows, 1)
    cov = sum((x - x.mean(axis=0)).T @ (x - x.mean(axis=0)) for x in groups.values()) / n + checks.RIDGE * np.eye(d)
    want = {}
    for i, x, _ in rows:
        h = np.floor(np.abs(x) * 10_000) % 5 == 0
        if i % 2 or not h.any():
            continue
        o = ~h
        scores = np.array([np.log(len(g) / n) + log_normal(x[o], g.mean(axis=0)[o], cov[np.ix_(o, o)]) for g in groups.values()])
        share = np.exp(scores - np.logaddexp.reduce(scores))
        fill = sum(s * (g.mean(axis=0)[h] + cov[np.ix_(h, o)] @ np.linalg.solve(cov[np.ix_(o, o)], x[o] - g.mean(axis=0)[o]))
                   for s, g in zip(share, groups.values()))
        want |= {(i, int(pos)): (x[pos], v) for pos, v in zip(np.flatnonzero(h), fill)}
    got = {(r.vec_id, r.pos): (r.actual, r.imputed) for r in checks.imputation_check(table, d).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def test_labels_are_judged_by_the_other_half(vectors):
    d, rows, table = vectors
    models = {}
    for odd in (0, 1):
        groups, n = by_label(rows, odd)
        models[odd] = {c: (np.log(len(g) / n), g.mean(axis=0), np.cov(g.T, bias=True) + checks.RIDGE * np.eye(d)) for c, g in groups.items()}
    got = {r.vec_id: r for r in checks.label_check(table, d).collect()}
    assert len(got) == len(rows)
    for i, x, label in rows:
        scores = {c: m + log_normal(x, mean, cov) for c, (m, mean, cov) in models[1 - i % 2].items()}
        best = max(scores, key=scores.get)
        assert (got[i].label, got[i].best_label) == (label, best)
        assert got[i].doubt == (None if label is None else pytest.approx(scores[best] - scores[label], abs=1e-8))


def test_no_labelled_vectors(vectors):
    d, _, table = vectors
    unlabelled = table.withColumn("label", table.label * None)
    assert checks.imputation_check(unlabelled, d).count() == 0
    assert {(r.best_label, r.doubt) for r in checks.label_check(unlabelled, d).collect()} == {(None, None)}


@pytest.mark.parametrize("d", [2, 100])
def test_moments_of_wide_vectors_with_large_means(spark, d):
    pick = np.random.default_rng(d)
    x, keys = pick.normal(size=(500, d)) + 1e7, [None if i % 5 == 0 else i % 2 for i in range(500)]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in zip(keys, x)], "k int, v array<double>").repartition(9)
    for r in group_moments(rows, "k", "v", d).collect():
        own = x[[k == r.k for k in keys]]
        assert r.n == len(own) and np.allclose(r["mean"], own.mean(axis=0), rtol=1e-14)
        assert np.allclose(r.scatter, np.cov(own.T, bias=True) * len(own), atol=1e-5)
