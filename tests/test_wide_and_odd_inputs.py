"""Regression on very wide points, lines with odd endings, models prepared once, and sweeps that keep every point."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from paramjoin.operators.param_join import param_join_apply
from paramjoin.plans import gmm_sampling, linreg, text_lines
from paramjoin.sources.tables import read_table
from paramjoin.sources.text_points import parse_lines

WIDTH = 10_000


@pytest.fixture(scope="module")
def wide(spark):
    pick = np.random.default_rng(1)
    x, theta = pick.random((12, WIDTH)), pick.random((2, WIDTH + 1))
    y = pick.random(12)
    points = spark.createDataFrame([(i, "s", x[i].tolist(), float(y[i])) for i in range(12)],
                                   "sample_id bigint, segment string, x array<double>, y double")
    params = spark.createDataFrame([(i, "s", theta[i].tolist()) for i in range(2)],
                                   "model_id bigint, segment string, theta array<double>")
    return points, params, x, y, theta[:, :WIDTH]


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle"])
def test_segment_gradient_at_ten_thousand_features(wide, strategy):
    points, params, x, y, theta = wide
    want = sum((x @ t - y)[:, None] * x for t in theta)
    for r in linreg.segment_gradient(points, params, strategy).collect():
        assert r.n_models == 2 and np.allclose(r.gradient, want[r.sample_id])


def test_batch_gradient_at_ten_thousand_features(wide):
    points, params, x, y, theta = wide
    for r in linreg.batch_gradient(points, params).collect():
        assert r.n_points == 12 and np.allclose(r.gradient, (x @ theta[r.model_id] - y) @ x)


def test_gradient_with_more_models_than_the_broadcast_limit(wide, monkeypatch):
    points, params, x, y, theta = wide
    monkeypatch.setattr(linreg, "DEFAULT_MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(linreg.model_width, "__defaults__", (1,))
    want = sum((x @ t - y)[:, None] * x for t in theta)
    got = linreg.segment_gradient(points, params).collect()
    assert len(got) == 12 and all(np.allclose(r.gradient, want[r.sample_id]) for r in got)


def test_one_step_fit_at_ten_thousand_features(spark, wide):
    _, _, x, y, _ = wide
    lines = spark.createDataFrame(
        [("f", i, f"{i}|{','.join(map(repr, x[i].tolist()))}|{float(y[i])!r}") for i in range(12)],
        "file_name string, line_no bigint, value string")
    got = {r.j: r.w for r in text_lines.one_step_fit(lines, WIDTH).collect()}
    assert np.allclose([got[j] for j in range(WIDTH)], y @ x / 12)
    assert text_lines.one_step_fit(lines.where("false"), WIDTH).collect() == []


def test_line_endings_are_no_part_of_a_number(spark):
    ends = ["", "\r", "\n", " ", "\u0085"]
    lines = spark.createDataFrame([("f", i, f"1|1.5,2|3{e}") for i, e in enumerate(ends)]
                                  + [("f", 9, "1\r|1.5,2|3"), ("f", 10, "1|1.5,2\n|3")],
                                  "file_name string, line_no bigint, value string")
    got = {r.line_no: r.reason for r in parse_lines(lines, 2).collect()}
    assert got == {0: None, 1: "bad_label", 2: "bad_label", 3: "bad_label", 4: "bad_label", 9: "bad_id",
                   10: "bad_feature"}


def test_each_model_is_prepared_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def doubled(batches):
        for batch in batches:
            calls.add(len(batch))
            yield batch.assign(v=batch.v * 2)

    models = spark.createDataFrame([(i, float(i)) for i in range(5)], "k bigint, v double")
    data = spark.createDataFrame([(i, i % 5) for i in range(50)], "id bigint, key bigint")
    got = param_join_apply(data, models, datum_cols=["id"], data_key="key", model_key="k",
                           prepare=lambda m: m.mapInPandas(doubled, m.schema), apply=lambda: F.array("v"),
                           combine=[F.sum("delta").alias("total")]).collect()
    assert {r.id: r.total for r in got} == {i: 2.0 * (i % 5) for i in range(50)} and calls.value == 5


def test_sweeps_fill_the_same_gaps_anew_and_keep_every_point(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    points, params = read_table(spark, base, "gmm_points"), read_table(spark, base, "gmm_params")
    before = {r.point_id: r.data for r in points.collect() if r.data is not None and len(r.data) == 6}
    runs = [{r.point_id: r for r in gmm_sampling.gibbs_iterations(points, params, iterations=n)[1].collect()}
            for n in (1, 2)]
    assert before.keys() == runs[0].keys() == runs[1].keys()
    filled = changed = 0
    for i, data in before.items():
        gaps = [k for k, v in enumerate(data) if v is None or v == 0.0]
        for run in runs:
            assert run[i].membership is not None
            assert all(run[i].data[k] == v for k, v in enumerate(data) if k not in gaps)
        if 0 < len(gaps) < 6:
            filled += len(gaps)
            changed += sum(runs[0][i].data[k] != runs[1][i].data[k] for k in gaps)
    assert filled and changed == filled
