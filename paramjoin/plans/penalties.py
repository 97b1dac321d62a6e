"""Choose each segment's regression penalty by cross-validation.

One pass sums the products of features and labels per segment and fold. Every
fit and every held-out error follows from those sums, so the points are never
read again, however many penalties are tried.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.functions.arrays import all_finite, no_null_elements
from paramjoin.operators.latest import latest_all
from paramjoin.session import stored
from paramjoin.sources.tables import read_table

PENALTIES = (0.0001, 0.001, 0.01, 0.1, 1.0)
FOLDS, FEATURES = 5, 8
SCHEMA = "segment string, penalty double, n_points bigint, cv_mse double, w array<double>, b double, chosen boolean"


def ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    """Weights, intercept and -1 that minimise mean squared error plus penalty, from summed products of (x, 1, y)."""
    k = len(sums) - 1
    means = sums / sums[k - 1, k - 1]
    system = means[:k, :k] + penalty * np.diag([1.0] * (k - 1) + [0.0])
    return np.r_[np.linalg.lstsq(system, means[:k, k], rcond=None)[0], -1.0]


def select_penalties(points: DataFrame, penalties: Sequence[float] = PENALTIES, folds: int = FOLDS, d: int = FEATURES) -> DataFrame:
    """One row per segment and penalty: error on held-out folds, the fit to all points, and whether it was chosen:
    the greatest penalty of the least error. Segments with points in one fold only give no row."""
    good = F.col("segment").isNotNull() & F.col("y").isNotNull() & all_finite(F.array("y")) \
        & (F.size("x") == d) & no_null_elements("x") & all_finite("x")
    rows = latest_all(points, ["sample_id"], "ingested_at").where(good)
    z = [*(F.get("x", i) for i in range(d)), F.lit(1.0), F.col("y")]
    upper = np.triu_indices(d + 2)
    sums = rows.groupBy("segment", F.pmod("sample_id", F.lit(folds)).alias("fold")) \
        .agg(F.array(*(F.sum(z[i] * z[j]) for i, j in zip(*upper))).alias("sums"))

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        parts = np.zeros((len(group), d + 2, d + 2))
        for part, cells in zip(parts, group["sums"]):
            part[upper] = cells
            part += np.triu(part, 1).T
        whole, out = parts.sum(axis=0), []
        n = whole[d, d]
        for penalty in penalties if len(parts) > 1 else ():
            error = sum(v @ part @ v for part in parts for v in [ridge(whole - part, penalty)]) / n
            fit = ridge(whole, penalty)
            out.append((group["segment"].iloc[0], penalty, int(n), max(error, 0.0), fit[:d], fit[d]))
        table = pd.DataFrame(out, columns=["segment", "penalty", "n_points", "cv_mse", "w", "b"])
        least = table["cv_mse"].min() if out else 0.0
        close = table["cv_mse"] <= least + 1e-9 * (1 + least)
        return table.assign(chosen=table["penalty"] == table["penalty"][close].max())

    return sums.groupBy("segment").applyInPandas(choose, SCHEMA)


def select_penalties_job(spark: SparkSession, base: str) -> DataFrame:
    return stored(select_penalties(read_table(spark, base, "lr_points")), "lr_penalty_selection")
