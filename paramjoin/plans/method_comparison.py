"""One model-to-data job by all three join methods: distances of mixture points from their cluster.

``naive`` joins the models as they are and inverts a covariance for every pair,
``global`` inverts each once and shuffles models and points by key, ``local``
inverts each once and ships the models to the points. The inversions are counted
by the rows that they make, so a task that runs again doesn't count twice.
"""

from __future__ import annotations

import logging
import time
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.operators.model_join import model_join
from paramjoin.plans.gmm import DIM, complete_points
from paramjoin.session import stored
from paramjoin.sources.tables import read_table

log = logging.getLogger(__name__)
METHODS = {"naive": "naive", "global": "shuffle", "local": "broadcast"}


def _inverse(covs: pa.Array) -> pa.Array:
    """The inverse of every row's matrix, with a count of one."""
    if not len(covs):
        return pa.array([], pa.struct({"cells": pa.list_(pa.float64()), "times": pa.int64()}))
    found = [np.linalg.inv(np.array(cov, float)).ravel() for cov in covs.to_pylist()]
    return pa.StructArray.from_arrays([pa.array(found), pa.array([1] * len(found), pa.int64())], ["cells", "times"])


def with_inverse(models: DataFrame) -> DataFrame:
    """Adds ``inverse``: the inverted ``cov`` of each row and that it was inverted once."""
    return models.withColumn("inverse", F.arrow_udf(_inverse, "struct<cells:array<double>,times:bigint>")("cov"))


def compare_methods(points: DataFrame, params: DataFrame, d: int = DIM) -> DataFrame:
    """(method, cluster_id, n_points, n_prepared, mean_d2) for every method and cluster with complete points."""
    points = stored(complete_points(points, d).select("point_id", "membership", "data"))
    raw = params.select("cluster_id", "mean", "cov")
    away = F.zip_with("data", "mean", lambda x, m: x - m)
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, v: s + v)
    d2 = dot("away", F.transform(F.sequence(F.lit(0), F.lit(d - 1)), lambda i: dot(F.slice("inverse.cells", i * d + 1, d), F.col("away"))))
    results = []
    for method, strategy in METHODS.items():
        begun = time.perf_counter()
        models = raw if method == "naive" else stored(with_inverse(raw))
        pairs = model_join(points, models, data_key="membership", model_key="cluster_id", strategy=strategy,
                           prepare=with_inverse if method == "naive" else None)
        found = pairs.withColumn("away", away).groupBy("cluster_id").agg(
            F.count("*").alias("n_points"), F.sum("inverse.times").alias("n_prepared"), F.avg(d2).alias("mean_d2"))
        if method != "naive":
            times = models.groupBy("cluster_id").agg(F.sum("inverse.times").alias("n_prepared"))
            found = found.drop("n_prepared").join(times, "cluster_id")
        results.append(stored(found.select(F.lit(method).alias("method"), "cluster_id", "n_points", "n_prepared", "mean_d2")))
        log.info("%s: %.3f seconds", method, time.perf_counter() - begun)
    return reduce(DataFrame.unionAll, results)


def method_comparison_job(spark: SparkSession, base: str) -> DataFrame:
    return compare_methods(read_table(spark, base, "gmm_points"), read_table(spark, base, "gmm_params"))
