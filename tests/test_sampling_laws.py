"""Statistical laws of the seeded samplers and the quality bound of the
mixture fit, checked on the small test tables."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paramjoin.plans import gmm, gmm_sampling, lda
from paramjoin.sources.tables import read_table
from tests.conftest import table_dir


@pytest.fixture(scope="module")
def base(data_root):
    return table_dir(data_root, "sf0.001")


def _params(spark, base):
    return {r["cluster_id"]: r for r in read_table(spark, base, "gmm_params").collect()}


def test_mvn_draws_moments(spark, base):
    n = 10_000
    params = _params(spark, base)
    draws = gmm_sampling.mvn_draws(read_table(spark, base, "gmm_params"), n=n).toPandas()
    assert len(draws) == n * len(params)
    for cid, g in draws.groupby("cluster_id"):
        x = np.stack(g["x"].to_numpy())
        mu, cov = np.array(params[cid]["mean"]), np.array(params[cid]["cov"])
        assert np.all(np.abs(x.mean(axis=0) - mu) <= 5 * np.sqrt(np.diag(cov) / n))
        s = np.cov(x, rowvar=False, bias=True)
        tol = 5 * np.sqrt((np.outer(np.diag(cov), np.diag(cov)) + cov ** 2) / n)
        assert np.all(np.abs(s - cov) <= tol)


def test_mvn_draws_repeatable(spark, base):
    p = read_table(spark, base, "gmm_params")
    a = gmm_sampling.mvn_draws(p, n=50, seed=3).orderBy("cluster_id", "draw").collect()
    b = gmm_sampling.mvn_draws(p, n=50, seed=3).orderBy("cluster_id", "draw").collect()
    assert a == b


def test_inverse_wishart_mean(spark, base):
    n, m = 2_000, 20
    params = _params(spark, base)
    draws = gmm_sampling.inverse_wishart_draws(read_table(spark, base, "gmm_params"),
                                               n=n, dof=m).toPandas()
    for cid, g in draws.groupby("cluster_id"):
        w = np.stack([np.array([list(r) for r in v]) for v in g["w"]])
        assert np.all(np.isfinite(w))
        assert np.allclose(w, np.transpose(w, (0, 2, 1)))
        assert np.all(np.linalg.eigvalsh(w) > 0)
        psi = np.array(params[cid]["cov"])
        d = psi.shape[0]
        se = w.std(axis=0, ddof=1) / math.sqrt(n)
        assert np.all(np.abs(w.mean(axis=0) - psi / (m - d - 1)) <= 5 * se)


def test_inverse_wishart_rejects_low_dof(spark, base):
    with pytest.raises(ValueError):
        gmm_sampling.inverse_wishart_draws(read_table(spark, base, "gmm_params"), n=2, dof=9)


def test_fit_is_not_worse_than_start(spark, base):
    pts, prm = read_table(spark, base, "gmm_points"), read_table(spark, base, "gmm_params")
    rows, start, final = gmm_sampling.em_fit(pts, prm, max_iter=30)
    assert final >= start - 1e-3
    fitted = gmm_sampling.fit(spark, pts, prm, max_iter=30).collect()
    assert abs(sum(r["mix_prob"] for r in fitted) - 1.0) < 1e-9
    for r in fitted:
        c = np.array(r["cov"])
        assert np.allclose(c, c.T) and np.all(np.linalg.eigvalsh(c) > 0)
    # the fitted model scores the complete points at least as well, by the
    # independent scoring path of the library
    complete = gmm.complete_points(pts)
    fitted_df = spark.createDataFrame(fitted)
    ll_fit = gmm.log_likelihood(complete, fitted_df).agg(F.avg("loglik")).first()[0]
    ll_start = gmm.log_likelihood(complete, prm).agg(F.avg("loglik")).first()[0]
    assert ll_fit >= ll_start - 1e-3


def test_posteriors_and_sweeps_give_valid_models(spark, base):
    pts, prm = read_table(spark, base, "gmm_points"), read_table(spark, base, "gmm_params")
    for df in (gmm_sampling.mean_posterior(pts, prm), gmm_sampling.cov_posterior(pts, prm)):
        rows = df.collect()
        assert len(rows) == prm.count()
        for r in rows:
            c = np.array(r["cov"])
            assert np.all(np.isfinite(r["mean"])) and np.all(np.linalg.eigvalsh(c) > 0)
    model, _ = gmm_sampling.gibbs_iterations(pts, prm, iterations=2)
    rows = model.collect()
    assert abs(sum(r["mix_prob"] for r in rows) - 1.0) < 1e-9
    assert all(np.all(np.linalg.eigvalsh(np.array(r["cov"])) > 0) for r in rows)


def test_multinomial_counts_keep_totals_and_expected_shares(spark, data_root):
    tables = [read_table(spark, table_dir(data_root, "sf0.001"), t) for t in ("lda_blocks", "lda_docs", "lda_topic_rows")]
    drawn = {}
    for r in lda.multinomial_counts(*tables).collect():
        drawn.setdefault((r.doc_id, r.word_id), {})[r.topic_id] = r.n
    expected, variance, total = np.zeros(20), np.zeros(20), np.zeros(20)
    for r in lda.word_topic_weights(*tables).collect():
        w = np.array(r.weights)
        own = drawn.pop((r.doc_id, r.word_id), {})
        assert sum(own.values()) == (r["count"] if w.sum() > 0 else 0)
        assert all(w[t] > 0 and n > 0 for t, n in own.items())
        if w.sum() > 0:
            p = w / w.sum()
            expected += r["count"] * p
            variance += r["count"] * p * (1 - p)
            total[list(own)] += list(own.values())
    assert not drawn and (np.abs(total - expected) <= 5 * np.sqrt(variance)).all()


def test_token_draws_do_not_depend_on_how_many_are_held_at_a_time(monkeypatch):
    rows = pa.record_batch([pa.array([1, 1, 2]), pa.array([5, 6, 5], pa.int32()), pa.array([400, 0, 3]),
                            pa.array([[0.2, 0.0, 0.8], [1.0, 1.0, 1.0], [0.0, 0.0, 0.0]])],
                           names=["doc_id", "word_id", "count", "weights"])
    draw = lambda: pa.Table.from_batches(lda._token_batches(3, 3)(iter([rows]))).to_pydict()
    want = draw()
    monkeypatch.setattr(lda, "MATRIX_CELLS", 7)
    assert len(want["token"]) == 403 and draw() == want
