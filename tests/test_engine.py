"""The generic engine call reproduces the dedicated jobs, and the join
strategies of the model join agree on small, hand-built rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paramjoin.operators import model_join as model_join_module
from paramjoin.operators.latest import latest_one
from paramjoin.operators.model_join import fits_broadcast, model_join
from paramjoin.operators.param_join import DELTA, param_join_apply
from paramjoin.plans import engine, gmm, lda, linreg, method_comparison
from paramjoin.sources.tables import read_table
from tests.conftest import table_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_regression_matches_segment_gradient(spark, data_root, folder):
    base = table_dir(data_root, folder)
    pts, prm = read_table(spark, base, "lr_points"), read_table(spark, base, "lr_params")
    got = {r["datum_id"]: r["result"] for r in engine.regression_gradients(pts, prm).collect()}
    latest = latest_one(pts, ["sample_id"], "ingested_at")
    exp = {r["sample_id"]: r["gradient"] for r in linreg.segment_gradient(latest, prm).collect()}
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert np.allclose(got[k], v, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mixture_matches_responsibilities(spark, data_root, folder):
    base = table_dir(data_root, folder)
    pts, prm = read_table(spark, base, "gmm_points"), read_table(spark, base, "gmm_params")
    got = {r["datum_id"]: r["result"] for r in engine.mixture_posteriors(pts, prm).collect()}
    exp = {}
    for r in gmm.responsibilities(pts, prm).orderBy("point_id", "cluster_id").collect():
        exp.setdefault(r["point_id"], []).append(r["resp"])
    assert got.keys() == exp.keys()
    for k, v in exp.items():
        assert np.allclose(got[k], v, rtol=1e-9, atol=1e-12)


def test_topic_expectations_keep_token_totals(spark, data_root):
    base = table_dir(data_root, "sf0.001")
    blocks, docs = read_table(spark, base, "lda_blocks"), read_table(spark, base, "lda_docs")
    rows_t = read_table(spark, base, "lda_topic_rows")
    got = {(r["datum_id"], r["block_id"]): r["result"]
           for r in engine.topic_expectations(blocks, docs, rows_t).collect()}
    # per block: tokens of the words whose topic weights are not all zero,
    # from the separate weights job
    w = lda.word_topic_weights(blocks, docs, rows_t)
    exp = (w.where(F.aggregate("weights", F.lit(0.0), lambda a, v: a + v) > 0)
            .groupBy("doc_id", (F.col("word_id") / 100).cast("int").alias("block"))
            .agg(F.sum("count").alias("n")).collect())
    assert exp
    for r in exp:
        res = got[(r["doc_id"], r["block"])]
        assert all(v >= 0 for v in res)
        assert abs(sum(res) - r["n"]) < 1e-6 * max(1, r["n"])


def test_strategies_agree_on_built_rows(spark):
    # made-up rows for the test: a NULL key, a hot key with repeated models,
    # a datum without a model and a model without data
    data = spark.createDataFrame(
        [(1, "a", 1.0), (2, "a", 2.0), (3, "b", 3.0), (4, None, 4.0), (5, "z", 5.0), (6, "a", 6.0)],
        "id int, k string, v double")
    models = spark.createDataFrame(
        [(10, "a", 0.5), (11, "a", 2.0), (12, "b", 1.0), (13, None, 9.0), (14, "q", 7.0)],
        "mid int, mk string, w double")

    def run(strategy):
        return param_join_apply(
            data, models, datum_cols=["id"], data_key="k", model_key="mk",
            prepare=lambda m: m.withColumn("w2", F.col("w") * 2),
            apply=lambda: F.array(F.col("v") * F.col("w2")),
            combine=[F.sum(DELTA).alias("s"), F.count(F.lit(1)).alias("n")],
            strategy=strategy).orderBy("id").collect()

    expect = [(1, 5.0, 2), (2, 10.0, 2), (3, 6.0, 1), (6, 30.0, 2)]
    for strategy in ("broadcast", "shuffle", "auto", "naive"):
        assert [(r["id"], r["s"], r["n"]) for r in run(strategy)] == expect, strategy


@pytest.mark.parametrize("block_bytes", [8, 100, 1 << 20])
def test_keyless_join_with_many_models(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(model_join_module, "BLOCK_BYTES", block_bytes)
    data = spark.createDataFrame([(i % 7,) for i in range(20)] + [(None,)], "id int")
    models = spark.createDataFrame([(i % 9, [float(i)]) for i in range(12)], "mid int, w array<double>")
    few = model_join(data, models)
    many = model_join(data, models, max_broadcast_rows=2)
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))
    assert many.count() == 21 * 12
    some = model_join(data, models, max_broadcast_rows=2, condition=F.col("id") < F.col("mid"))
    assert sorted(map(str, some.collect())) == sorted(map(str, few.where("id < mid").collect()))
    with pytest.raises(ValueError):
        model_join(data, models, strategy="broadcast", max_broadcast_rows=2)


def test_posteriors_of_wide_points(spark):
    rng = np.random.default_rng(1)
    d = 40
    a = rng.normal(size=(2, d, d))
    params = spark.createDataFrame([(c, 0.5, rng.normal(size=d).tolist(), (m @ m.T / d + np.eye(d)).tolist()) for c, m in enumerate(a)],
                                   "cluster_id int, mix_prob double, mean array<double>, cov array<array<double>>")
    x = rng.normal(size=(30, d)) * (rng.random((30, d)) < 0.7)
    points = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(x)], "point_id bigint, membership int, data array<double>")
    got = {r.datum_id: r.result for r in engine.mixture_posteriors(points, params, d).collect()}
    exp = {i: [None, None] for i in range(30)}
    for r in gmm.responsibilities(points, params, d).collect():
        exp[r.point_id][r.cluster_id] = r.resp
    assert got.keys() == exp.keys() and all(np.allclose(got[i], exp[i], atol=1e-12) for i in exp)


def test_keys_come_from_the_models_before_they_are_prepared(spark):
    data = spark.createDataFrame([(1, "a")], "id int, k string")
    models = spark.createDataFrame([(1, "a")], "mid int, mk string")
    rename = lambda m: m.withColumn("mk", F.lit("other"))
    joined = param_join_apply(data, models, datum_cols=["id"], data_key="k", model_key="mk", prepare=rename, apply=lambda: F.array("mk"))
    assert [tuple(r) for r in joined.collect()] == [(1, ["other"])]
    with pytest.raises(ValueError):
        param_join_apply(data, models, datum_cols=["id"], data_key="k", model_key="mk", prepare=lambda m: m.select("mid"), apply=lambda: F.array("mid"))


def test_methods_agree_and_count_their_preparations(spark, data_root):
    base = table_dir(data_root, "odd")
    rows = method_comparison.method_comparison_job(spark, base).collect()
    params = {r.cluster_id: r for r in read_table(spark, base, "gmm_params").collect()}
    own = {}
    for r in gmm.complete_points(read_table(spark, base, "gmm_points")).collect():
        if r.membership in params:
            away = np.array(r.data) - params[r.membership].mean
            own.setdefault(r.membership, []).append(away @ np.linalg.solve(np.array(params[r.membership].cov), away))
    assert len(rows) == 3 * len(own)
    for r in rows:
        n = len(own[r.cluster_id])
        assert (r.n_points, r.n_prepared) == (n, n if r.method == "naive" else 1)
        assert np.isclose(r.mean_d2, np.mean(own[r.cluster_id]))


def test_wide_models_are_not_broadcast(spark):
    models = spark.range(20).select("id", F.array_repeat(F.lit(1.0), 1000).alias("w"), F.array(F.array_repeat(F.lit(1.0), 5)).alias("m"))
    assert fits_broadcast(models) and fits_broadcast(models, max_bytes=20 * 8048)
    assert not fits_broadcast(models, max_bytes=20 * 8048 - 1) and not fits_broadcast(models, limit=19)
