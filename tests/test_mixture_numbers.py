"""Mixture jobs against a separate calculation per point, for few and for many dimensions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paramjoin.plans import gmm, gmm_sampling


def made_up(spark, d: int, n: int = 60, clusters: int = 3):
    """Made-up models and points: gaps in most points, one complete, one empty, one repeated."""
    rng = np.random.default_rng(d)
    models = []
    for c in range(clusters):
        a = rng.normal(size=(d, d))
        models.append((c * 5, float(c + 1) / 6, rng.normal(size=d), a @ a.T / d + np.eye(d)))
    points = []
    for i in range(n):
        x = rng.normal(size=d) * 2
        x[rng.random(d) < 0.3] = 0.0
        points.append((i, int(rng.integers(clusters)) * 5, x))
    points[0] = (0, 0, np.ones(d))
    points[1] = (1, 0, np.zeros(d))
    rows = [(i, m, [None if v == 0 and j % 2 else float(v) for j, v in enumerate(x)]) for i, m, x in points]
    rows += [rows[3], (n, None, rows[4][2]), (n + 1, 99, rows[4][2]), (n + 2, 0, None), (n + 3, 0, [1.0])]
    return (points, models, spark.createDataFrame(rows, "point_id long, membership int, data array<double>"),
            spark.createDataFrame([(c, w, m.tolist(), s.tolist()) for c, w, m, s in models], gmm_sampling.MODEL_SCHEMA))


def log_density(x, mean, cov):
    away = x - mean
    return -0.5 * (away @ np.linalg.inv(cov) @ away + len(x) * math.log(2 * math.pi) + np.linalg.slogdet(cov)[1])


@pytest.mark.parametrize("d", [6, 100])
def test_densities_and_posteriors(spark, d):
    points, models, rows, params = made_up(spark, d)
    got = {(r.point_id, r.cluster_id): (r.n_observed, r.log_weight)
           for r in gmm.pair_log_density(rows, params, d).collect()}
    resp = {(r.point_id, r.cluster_id): r.resp for r in gmm.responsibilities(rows, params, d).collect()}
    total = {r.point_id: r.loglik for r in gmm.log_likelihood(rows, params, d).collect()}
    assert len(got) == len(resp) == 3 * len(total) == 3 * (len(points) - 1 + 2)
    for i, _, x in points:
        seen = np.flatnonzero(x)
        if not len(seen):
            continue
        exp = [math.log(w) + log_density(x[seen], m[seen], s[np.ix_(seen, seen)]) for _, w, m, s in models]
        assert np.isclose(total[i], np.logaddexp.reduce(exp))
        for (c, *_), value in zip(models, exp, strict=True):
            assert got[i, c][0] == len(seen) and np.isclose(got[i, c][1], value)
            assert np.isclose(resp[i, c], math.exp(value - np.logaddexp.reduce(exp)), atol=1e-12)


@pytest.mark.parametrize("d", [6, 100])
def test_conditional_means(spark, d):
    points, models, rows, params = made_up(spark, d)
    got = {r.point_id: r for r in gmm.impute_mean(rows, params, d).collect()}
    assert sorted(got) == [i for i, *_ in points]
    by_id = {c: (m, s) for c, _, m, s in models}
    for i, member, x in points:
        mean, cov = by_id[member]
        seen, gone = x != 0, x == 0
        exp = x.copy()
        if seen.any() and gone.any():
            # the precision matrix gives the same conditional mean by another way
            prec = np.linalg.inv(cov)
            exp[gone] = mean[gone] - np.linalg.inv(prec[np.ix_(gone, gone)]) @ prec[np.ix_(gone, seen)] @ (x - mean)[seen]
        assert got[i].n_missing == gone.sum() and np.allclose(got[i].data, exp)
        assert np.array_equal(np.array(got[i].data)[seen], x[seen])


def test_conditional_draws_have_the_conditional_law(spark):
    mean, cov = [1.0, -2.0, 3.0], [[2.0, 0.8, 0.3], [0.8, 1.5, -0.4], [0.3, -0.4, 1.0]]
    params = spark.createDataFrame([(7, 1.0, mean, cov)], gmm_sampling.MODEL_SCHEMA)
    rows = spark.range(20_000).selectExpr("id point_id", "7 membership", "array(2.0D, null, 0.0D) data")
    got = np.array([r.data for r in gmm.impute_draw(rows, params, d=3).collect()])
    assert (got[:, 0] == 2.0).all()
    cov = np.array(cov)
    centre = np.array(mean)[1:] + cov[1:, 0] / cov[0, 0]
    spread = cov[1:, 1:] - np.outer(cov[1:, 0], cov[0, 1:]) / cov[0, 0]
    assert np.allclose(got[:, 1:].mean(axis=0), centre, atol=0.05)
    assert np.allclose(np.cov(got[:, 1:].T), spread, atol=0.06)


def test_membership_draws_follow_the_posterior(spark):
    _, _, rows, params = made_up(spark, 6, n=3000)
    expected = {r.cluster_id: (r.s, r.v) for r in gmm.responsibilities(rows, params)
                .groupBy("cluster_id").agg({"resp": "sum"}).selectExpr("cluster_id", "`sum(resp)` s", "0 v").collect()}
    drawn = {r.new_membership: r["count"] for r in gmm.membership_draw(rows, params).groupBy("new_membership").count().collect()}
    for cluster, (total, _) in expected.items():
        assert abs(drawn[cluster] - total) < 5 * math.sqrt(total)


def test_blocks_of_models_change_nothing(spark):
    _, _, rows, params = made_up(spark, 6)
    unique = gmm.distinct_points(rows).select("point_id", "membership", "data")
    one, many = gmm.model_blocks(params), gmm.model_blocks(params, block_bytes=1)
    assert (len(one), len(many)) == (1, 3)
    for use in (lambda b: gmm.posteriors(gmm.with_scores(unique, b)), lambda b: gmm.filled_points(unique, b, seed=5)):
        a, b = (sorted(map(tuple, use(blocks).collect())) for blocks in (one, many))
        assert len(a) == len(b) and all(np.allclose(x[-1], y[-1]) and x[:2] == y[:2] for x, y in zip(a, b, strict=True))


def test_a_draw_computes_the_posterior_once(spark):
    _, _, rows, params = made_up(spark, 6)
    drawn = gmm.with_scores(gmm.distinct_points(rows), gmm.model_blocks(params)).select(gmm.drawn_cluster(1))
    assert drawn._jdf.queryExecution().optimizedPlan().toString().count("array_max(") == 1
