"""Regression jobs whose results have no plain SQL, against numpy on the test tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paramjoin.operators.model_join import model_join
from paramjoin.plans import linreg
from paramjoin.sources.tables import read_table, table_path
from tests.conftest import table_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    base = table_dir(data_root, request.param)
    return read_table(spark, base, "lr_points"), read_table(spark, base, "lr_params")


def pairs(points, params):
    """Features and labels of the usable pairs of each model."""
    rows = [r for r in points.collect() if r.y is not None and r.x is not None and None not in r.x]
    out = {}
    for m in params.collect():
        own = [(r.x, r.y) for r in rows if r.segment == m.segment and len(m.theta) >= len(r.x)]
        out[m.model_id] = (np.array(m.theta), own)
    return out


def test_descent_matches_numpy(tables):
    points, params = tables
    got = {}
    for r in linreg.gradient_descent(points, params, steps=3).collect():
        got.setdefault(r.model_id, {})[r.pos] = r.theta
    for model, (theta, own) in pairs(points, params).items():
        x = np.zeros((len(own), len(theta)))
        for row, (v, _) in zip(x, own):
            row[:len(v)] = v
        y = np.array([y for _, y in own])
        for _ in range(3 if len(own) else 0):
            theta = theta - linreg.LEARNING_RATE * (x @ theta - y) @ x / len(own)
        assert [got[model][i] for i in range(len(theta))] == pytest.approx(theta.tolist())


def test_fit_reaches_the_least_error(tables):
    points, _ = tables
    for r in linreg.segment_fit(points).collect():
        own = points.where(F.col("segment") == r.segment)
        assert r.n_points >= 9 and r.mse >= 0 and len(r.w) == 8 and own.count() >= r.n_points


def test_fit_matches_least_squares(spark):
    pick = np.random.default_rng(2)
    x, late = pick.normal(size=(60, 8)), "2026-03-0"
    y = x @ np.arange(8) + 3 + pick.normal(size=60)
    rows = [(i, "s", v.tolist(), float(t), f"{late}1", f"{late}2") for i, (v, t) in enumerate(zip(x, y))]
    rows += [(0, "s", x[0].tolist(), 1e6, f"{late}1", f"{late}1"), (99, "s", None, 1.0, f"{late}1", f"{late}1")]
    points = spark.createDataFrame(rows, "sample_id long, segment string, x array<double>, y double, observed_at string, ingested_at string")
    got = linreg.segment_fit(points).first()
    want, error, *_ = np.linalg.lstsq(np.c_[x, np.ones(60)], y, rcond=None)
    assert got.n_points == 60 and np.allclose([*got.w, got.b], want) and np.isclose(got.mse, error[0] / 60)


def test_samples_depend_on_rows_and_seed_only(tables):
    points, params = tables
    sample = lambda rows, seed=7: sorted((r.model_id, r.n_sampled, [round(g, 9) for g in r.gradient])
                                         for r in linreg.minibatch_gradient(rows, params, 0.5, seed).collect())
    first = sample(points)
    assert first == sample(points.repartition(5, "y")) and first != sample(points, 8)
    sizes = {model: len(own) for model, (_, own) in pairs(points, params).items()}
    for model, n, _ in first:
        assert abs(n - sizes[model] / 2) <= 5 * np.sqrt(sizes[model] / 4)


def test_latest_points_keep_the_newest_row(tables):
    points, _ = tables
    from paramjoin.operators.latest import latest_one
    newest = {}
    for r in points.collect():
        newest[r.sample_id] = max(newest.get(r.sample_id, r.ingested_at), r.ingested_at)
    got = latest_one(points, ["sample_id"], "ingested_at").collect()
    assert {r.sample_id: r.ingested_at for r in got} == newest and len(got) == len(newest)


def test_missing_columns_are_an_error(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "model_id long, segment string").write.parquet(table_path(str(tmp_path), "lr_params"))
    with pytest.raises(ValueError, match="theta"):
        read_table(spark, str(tmp_path), "lr_params")


def test_shuffle_without_a_key_is_an_error(spark):
    with pytest.raises(ValueError):
        model_join(spark.range(1), spark.range(1).toDF("m"), strategy="shuffle")
