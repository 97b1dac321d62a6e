"""The command line: generated lines read back, and both join methods give
the gradient -y * x of the all-zero start model for every line."""

from __future__ import annotations

import os
import tempfile

import numpy as np

from paramjoin import cli


def test_lr_methods_agree_with_direct_formula(spark, capsys):
    root = tempfile.mkdtemp(prefix="cli-")
    lines = os.path.join(root, "lines")
    assert cli.main(["generate_lr_data", "500", lines, "--features", "4"]) == 0
    outs = {}
    for method in ("local", "global"):
        out = os.path.join(root, method)
        assert cli.main(["lr", method, lines, "--features", "4", "--out", out]) == 0
        outs[method] = {r["id"]: r["gradient"] for r in spark.read.parquet(out).collect()}
    assert len(outs["local"]) == 500 and outs["local"].keys() == outs["global"].keys()
    parsed = spark.read.text(lines).collect()
    for row in parsed:
        i, xs, y = row["value"].split("|")
        want = -float(y) * np.array([float(v) for v in xs.split(",")])
        assert np.allclose(outs["local"][int(i)], want)
        assert np.allclose(outs["global"][int(i)], want)
    assert cli.main(["lr_read_time", lines, "--features", "4"]) == 0
    assert "valid: 500" in capsys.readouterr().out
    assert cli.main(["mllib_lr", lines, "--features", "4"]) == 0
    fit = [float(line.split("=")[1]) for line in capsys.readouterr().out.splitlines() if line.startswith("w[")]
    assert np.allclose(fit, -np.mean(list(outs["local"].values()), axis=0))


def test_global_method_shuffles_points_and_model(spark, tmp_path):
    spark.createDataFrame([("1|1,2|3",)], "value string").write.text(str(tmp_path / "lines"))
    plan = cli.lr_gradients(cli.read_lines(spark, str(tmp_path / "lines")), "global", 2)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "NestedLoop" not in plan
