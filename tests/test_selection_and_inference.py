"""Penalty choice, topic inference and completed copies against separate calculations."""

from __future__ import annotations

import numpy as np
import pytest

from paramjoin.plans import gmm, gmm_sampling, lda, penalties
from paramjoin.sources.tables import read_table
from tests.conftest import table_dir


def test_penalties_match_fits_to_the_points_themselves(spark):
    pick = np.random.default_rng(3)
    rows = []
    for i in range(90):
        x = pick.normal(size=8)
        rows.append((i, "ab"[i % 2], x.tolist(), float(x @ np.arange(8) * (i % 2) + pick.normal() + 5), 1))
    rows += [(500, "one", [0.0] * 8, 1.0, 1), (0, "a", [0.0] * 8, 1e9, 0), (501, "a", [None] * 8, 1.0, 1), (502, "a", [1.0] * 8, float("nan"), 1)]
    points = spark.createDataFrame(rows, "sample_id long, segment string, x array<double>, y double, ingested_at int")
    got = {(r.segment, r.penalty): r for r in penalties.select_penalties(points).collect()}
    assert {s for s, _ in got} == {"a", "b"}

    def fit(x, y, p):
        mx, my = x.mean(axis=0), y.mean()
        w = np.linalg.solve((x - mx).T @ (x - mx) / len(x) + p * np.eye(8), (x - mx).T @ (y - my) / len(x))
        return w, my - mx @ w

    for s in "ab":
        own = [r for r in rows[:90] if r[1] == s]
        x, y, fold = np.array([r[2] for r in own]), np.array([r[3] for r in own]), np.array([r[0] % 5 for r in own])
        errors = {}
        for p in penalties.PENALTIES:
            w, b = fit(x, y, p)
            r = got[s, p]
            assert r.n_points == 45 and np.allclose([*r.w, r.b], [*w, b])
            errors[p] = sum(((x[fold == f] @ w + b - y[fold == f]) ** 2).sum() for f in range(5) for w, b in [fit(x[fold != f], y[fold != f], p)]) / 45
            assert r.cv_mse == pytest.approx(errors[p], rel=1e-8)
        assert [p for p in penalties.PENALTIES if got[s, p].chosen] == [min(errors, key=errors.get)]


def test_inferred_shares_reach_the_greatest_likelihood():
    pick = np.random.default_rng(5)
    for topics in (2, 20):
        probs = pick.dirichlet([0.1] * 60, topics).T
        true = pick.dirichlet([0.3] * topics)
        counts = pick.multinomial(300, probs @ true)
        keep = counts > 0
        found = lda.best_shares(counts[keep].astype(float), probs[keep])
        value = lambda p: counts[keep] @ np.log(probs[keep] @ p) / 300
        others = [true, *pick.dirichlet([0.5] * topics, 2000)]
        assert found.min() >= 0 and np.isclose(found.sum(), 1) and value(found) >= max(map(value, others)) - 0.001


def test_every_document_with_known_words_is_inferred(spark, data_root):
    base = table_dir(data_root, "odd")
    blocks, rows = read_table(spark, base, "lda_blocks"), read_table(spark, base, "lda_topic_rows")
    sizes = {r.doc_id: r["sum(count)"] for r in lda.doc_word_counts(blocks).groupBy("doc_id").sum("count").collect()}
    got = lda.infer_documents(blocks, rows).collect()
    assert {r.doc_id for r in got} == set(sizes) and all(r.n_tokens <= sizes[r.doc_id] for r in got)
    assert all(abs(sum(r.doc_probs) - 1) < 1e-9 and min(r.doc_probs) >= 0 for r in got)


def test_words_reach_the_inference_in_bounded_batches(spark, data_root):
    base = table_dir(data_root, "odd")
    blocks, rows = read_table(spark, base, "lda_blocks"), read_table(spark, base, "lda_topic_rows")
    inferred = lda.infer_documents(blocks.where("doc_id % 10 = 0"), rows)
    assert "collect_list(struct(count" not in inferred._jdf.queryExecution().toString()
    whole = {r.doc_id: r for r in inferred.collect()}
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    try:
        cut = lda.infer_documents(blocks.where("doc_id % 10 = 0"), rows).collect()
    finally:
        spark.conf.set(setting, usual)
    assert len(cut) == len(whole) > 0
    assert all(r.n_tokens == whole[r.doc_id].n_tokens and np.allclose(r.doc_probs, whole[r.doc_id].doc_probs) for r in cut)


def test_copies_keep_what_was_observed_and_differ_elsewhere(spark, data_root):
    base = table_dir(data_root, "odd")
    points, params = read_table(spark, base, "gmm_points"), read_table(spark, base, "gmm_params")
    rows = gmm_sampling.multiple_imputation(points, params, copies=3).collect()
    given = {r.point_id: r.data for r in gmm.distinct_points(points).where("n_missing < 6").collect()}
    assert len(rows) == 3 * len(given)
    drawn = {}
    for r in rows:
        for i, (a, b) in enumerate(zip(given[r.point_id], r.data)):
            assert a == b if a else b != 0
            if not a:
                drawn.setdefault((r.point_id, i), set()).add(b)
    assert all(len(v) == 3 for v in drawn.values())
    expected = {r.cluster_id: r[1] for r in gmm.responsibilities(points, params).groupBy("cluster_id").sum("resp").collect()}
    for cluster, total in expected.items():
        assert abs(sum(r.membership == cluster for r in rows) - 3 * total) < 5 * np.sqrt(3 * total)
