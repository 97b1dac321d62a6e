"""Gaussian-mixture jobs: model preparation, imputation, densities,
responsibilities, membership draws, sufficient statistics and updates.

A coordinate of a point is missing when it is NULL or exactly 0.0.

Points meet the mixture inside their own task, on Arrow batches: the models
are broadcast in blocks of bounded size, and the points of a batch that miss
the same coordinates share one factorisation per component. So any number of
dimensions works, and only patterns that occur are ever prepared. Points are
de-duplicated by point_id (repeats are exact copies), which is the one shuffle
of the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paramjoin.functions.arrays import format_vector, once
from paramjoin.functions.random import categorical, dirichlet_draw, element_keys, np_normal, row_key, uniform
from paramjoin.operators.moments import group_moments
from paramjoin.operators.quarantine import first_failure, write_split
from paramjoin.session import job_dir
from paramjoin.sources.tables import read_table

DIM = 6
#: Models reach the tasks in blocks of at most this many bytes.
MODEL_BLOCK_BYTES = 16 << 20
#: Scores leave a task in batches of at most this many (point, component) pairs.
SCORED_PAIRS = 1 << 16
LOG_2PI = math.log(2.0 * math.pi)


# --------------------------------------------------------------------------- point helpers

def is_missing(v: Column) -> Column:
    return v.isNull() | (v == 0.0)


def with_pattern(points: DataFrame, d: int = DIM) -> DataFrame:
    """Add ``pattern`` ('1' = missing) and ``n_missing`` to points of length d."""
    pat = F.array_join(F.transform("data", lambda v: F.when(is_missing(v), "1").otherwise("0")),
                       "")
    return (points.withColumn("pattern", pat)
                  .withColumn("n_missing", F.size(F.filter("data", is_missing)).cast("int")))


def distinct_points(points: DataFrame, d: int = DIM) -> DataFrame:
    """One row per point_id with data of length d, plus pattern columns."""
    pts = points.where(F.col("data").isNotNull() & (F.size("data") == d))
    return with_pattern(pts.dropDuplicates(["point_id"]), d)


def complete_points(points: DataFrame, d: int = DIM) -> DataFrame:
    """One row per point_id with all d coordinates present."""
    return distinct_points(points, d).where(F.col("n_missing") == 0)


# --------------------------------------------------------------------------- model preparation

_PREP_SCHEMA = ("cluster_id int, mix_prob double, mean array<double>, "
                "cov array<array<double>>, inv_cov array<array<double>>, determinant double")


def _prepare_batches(batches):
    for pdf in batches:
        out = []
        for rec in pdf.itertuples(index=False):
            cov = rec.cov
            if cov is None or any(r is None for r in cov) or \
                    any(v is None for r in cov for v in r) or \
                    any(len(r) != len(cov) for r in cov):
                raise ValueError(f"cluster {rec.cluster_id}: covariance is not a full square matrix")
            s = np.array([list(r) for r in cov], dtype=float)
            sign, logdet = np.linalg.slogdet(s)
            if sign == 0 or not np.isfinite(logdet) or \
                    np.linalg.cond(s) > 1.0 / np.finfo(float).eps:
                raise ValueError(f"cluster {rec.cluster_id}: covariance is singular")
            inv = np.linalg.inv(s)
            out.append((rec.cluster_id, rec.mix_prob, rec.mean, cov,
                        [row.tolist() for row in inv], float(np.linalg.det(s))))
        yield pd.DataFrame(out, columns=["cluster_id", "mix_prob", "mean", "cov", "inv_cov",
                                         "determinant"])


def prepare_models(params: DataFrame) -> DataFrame:
    """Inverse covariance and determinant per cluster; fails naming a cluster
    whose covariance is malformed or singular."""
    return params.mapInPandas(_prepare_batches, _PREP_SCHEMA)


# --------------------------------------------------------------------------- models in tasks

class ModelBlock(NamedTuple):
    """Some components of a mixture, by cluster id."""
    ids: np.ndarray
    log_mix: np.ndarray
    means: np.ndarray
    covs: np.ndarray


def model_blocks(params: DataFrame, d: int = DIM, block_bytes: int = MODEL_BLOCK_BYTES) -> list[Broadcast]:
    """The mixture in blocks of bounded size, each broadcast on its own.

    The driver holds one block at a time, so neither the number of components
    nor their width is limited; points meet the blocks one after the other.
    """
    sc = params.sparkSession.sparkContext
    rows = params.select("cluster_id", "mix_prob", "mean", "cov").toLocalIterator()
    blocks = []
    while part := list(islice(rows, max(1, block_bytes // (8 * d * (d + 2))))):
        part.sort(key=lambda r: r["cluster_id"])
        for r in part:
            if np.shape(r["mean"]) != (d,) or np.shape(r["cov"]) != (d, d):
                raise ValueError(f"cluster {r['cluster_id']}: mean and covariance must have {d} dimensions")
        mix = np.array([r["mix_prob"] or 0.0 for r in part])
        blocks.append(sc.broadcast(ModelBlock(
            np.array([r["cluster_id"] for r in part]), np.log(mix, where=mix > 0, out=np.full(len(mix), -np.inf)),
            np.array([r["mean"] for r in part], float), np.array([r["cov"] for r in part], float))))
    return blocks


def _matrix(data: pa.Array, d: int) -> np.ndarray:
    """Points as rows; a missing coordinate is 0."""
    return data.flatten().fill_null(0.0).to_numpy(zero_copy_only=False).reshape(-1, d)


def _alike(keys: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each group of equal rows."""
    of = np.unique(keys, axis=0, return_inverse=True)[1].ravel()
    return np.split(np.argsort(of, kind="stable"), np.cumsum(np.bincount(of))[:-1])


def log_weights(models: ModelBlock, x: np.ndarray) -> np.ndarray:
    """Log of weight times density at the observed coordinates, per point and component.

    Points with the same coordinates missing share one factorisation.
    """
    out = np.empty((len(x), len(models.ids)))
    for rows in _alike(np.packbits(x != 0, axis=1)):
        seen = x[rows[0]] != 0
        factor = np.linalg.cholesky(models.covs[:, seen][:, :, seen])
        away = x[rows][:, seen].T - models.means[:, seen, None]
        const = models.log_mix - 0.5 * seen.sum() * LOG_2PI - np.log(np.diagonal(factor, axis1=1, axis2=2)).sum(axis=1)
        out[rows] = (const[:, None] - 0.5 * (np.linalg.solve(factor, away) ** 2).sum(axis=1)).T
    return out


def conditional_fill(mean: np.ndarray, cov: np.ndarray, x: np.ndarray, keys: np.ndarray | None) -> np.ndarray:
    """Points with the same coordinates missing, filled by conditional means, or by draws given keys."""
    gone = x[0] == 0
    if gone.all() or not gone.any():
        return x
    slope = np.linalg.solve(cov[~gone][:, ~gone], cov[~gone][:, gone])
    filled = mean[gone] + (x[:, ~gone] - mean[~gone]) @ slope
    if keys is not None:
        rest = cov[gone][:, gone] - cov[gone][:, ~gone] @ slope
        z = np_normal(element_keys(keys[:, None], np.flatnonzero(gone)[None, :]), 0)
        filled += z @ np.linalg.cholesky((rest + rest.T) / 2).T
    x[:, gone] = filled
    return x


# --------------------------------------------------------------------------- scoring

def _scorer(block: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = block.value
        k, d = models.means.shape
        step = max(1, SCORED_PAIRS // k)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                weights = log_weights(models, _matrix(part["data"], d))
                pairs = pa.StructArray.from_arrays(
                    [pa.array(np.tile(models.ids, len(weights)), pa.int32()), pa.array(weights.ravel())],
                    ["cluster_id", "log_weight"])
                offsets = pa.array(np.arange(len(weights) + 1) * k, pa.int32())
                yield pa.record_batch([*part.columns, pa.ListArray.from_arrays(offsets, pairs)],
                                      names=[*part.schema.names, "scores"])
    return run


def with_scores(points: DataFrame, blocks: list[Broadcast]) -> DataFrame:
    """``points`` (unique, ``data`` of the models' length) plus ``scores``, the
    (cluster_id, log_weight) of every component by cluster id, and ``total``,
    the log of their summed weights. A point without any observed coordinate
    scores by the mixing weights alone."""
    kind = T.ArrayType(T.StructType().add("cluster_id", "integer").add("log_weight", "double"))
    schema = T.StructType([*points.schema.fields, T.StructField("scores", kind)])
    if not blocks:
        return points.limit(0).select("*", F.lit(None).cast(kind).alias("scores"), F.lit(None).cast("double").alias("total"))
    scored = reduce(DataFrame.unionAll, [points.mapInArrow(_scorer(b), schema) for b in blocks])
    if len(blocks) > 1:
        scored = scored.groupBy("point_id").agg(
            *(F.first(c).alias(c) for c in points.columns if c != "point_id"),
            F.sort_array(F.flatten(F.collect_list("scores"))).alias("scores")).select(*points.columns, "scores")
    top = F.array_max(F.transform("scores", lambda e: e["log_weight"]))
    return scored.withColumn("total", once(top, lambda top: top + F.log(
        F.aggregate("scores", F.lit(0.0), lambda acc, e: acc + F.exp(e["log_weight"] - top)))))


def observed_points(points: DataFrame, d: int = DIM) -> DataFrame:
    """The points of length d with at least one observed coordinate."""
    return with_pattern(points.where(F.size("data") == d), d).where(F.col("n_missing") < d).select(
        "point_id", "membership", "data", (F.lit(d) - F.col("n_missing")).cast("int").alias("n_observed"))


def pair_log_density(points: DataFrame, params: DataFrame, d: int = DIM) -> DataFrame:
    scored = with_scores(observed_points(points.dropDuplicates(["point_id"]), d), model_blocks(params, d))
    return scored.select("point_id", "n_observed", F.explode("scores").alias("e")).select(
        "point_id", "e.cluster_id", "n_observed", "e.log_weight")


def posteriors(scored: DataFrame) -> DataFrame:
    """Posterior probability of every component, from the output of :func:`with_scores`."""
    return scored.select("point_id", "total", F.explode("scores").alias("e")).select(
        "point_id", "e.cluster_id", F.exp(F.col("e.log_weight") - F.col("total")).alias("resp"))


def responsibilities(points: DataFrame, params: DataFrame, d: int = DIM) -> DataFrame:
    """Posterior probability of every component for every point."""
    return posteriors(with_scores(observed_points(points.dropDuplicates(["point_id"]), d), model_blocks(params, d)))


def log_likelihood(points: DataFrame, params: DataFrame, d: int = DIM) -> DataFrame:
    return with_scores(observed_points(points.dropDuplicates(["point_id"]), d), model_blocks(params, d)).select(
        "point_id", "n_observed", F.col("total").alias("loglik"))


def drawn_cluster(seed: int) -> Column:
    """A cluster drawn from the posterior probabilities of a scored point."""
    resp = once(F.col("total"), lambda total: F.transform("scores", lambda e: F.exp(e["log_weight"] - total)))
    k = categorical(resp, uniform(seed, "membership", F.col("point_id")))
    return F.get(F.col("scores"), k)["cluster_id"].cast("int")


def membership_draw(points: DataFrame, params: DataFrame, seed: int = 11, d: int = DIM) -> DataFrame:
    """New cluster per point, drawn from its posterior component probabilities."""
    return with_scores(observed_points(points.dropDuplicates(["point_id"]), d), model_blocks(params, d)).select(
        "point_id", F.col("membership").alias("old_membership"), drawn_cluster(seed).alias("new_membership"))


# --------------------------------------------------------------------------- imputation

def _filler(block: Broadcast, draw: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = block.value
        d = models.means.shape[1]
        for batch in batches:
            member = batch["membership"].to_numpy()
            at = np.minimum(np.searchsorted(models.ids, member), len(models.ids) - 1)
            own = np.flatnonzero(models.ids[at] == member)
            x, at = _matrix(batch["data"], d)[own], at[own]
            keys = batch["key"].to_numpy()[own].view(np.uint64)
            n_missing = (x == 0).sum(axis=1)
            for rows in _alike(np.c_[at, np.packbits(x != 0, axis=1)]) if len(own) else []:
                cluster = at[rows[0]]
                x[rows] = conditional_fill(models.means[cluster], models.covs[cluster], x[rows],
                                           keys[rows] if draw else None)
            data = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * d, pa.int32()), pa.array(x.ravel()))
            yield pa.record_batch([batch["point_id"].take(pa.array(own)), pa.array(member[own], pa.int32()), data,
                                   pa.array(n_missing, pa.int32())],
                                  names=["point_id", "membership", "data", "n_missing"])
    return run


def filled_points(points: DataFrame, blocks: list[Broadcast], seed: int | None = None) -> DataFrame:
    """Unique points with missing coordinates filled under their current
    cluster: by the conditional mean, or by a conditional draw given ``seed``.
    Points of no known cluster give no row."""
    schema = "point_id bigint, membership int, data array<double>, n_missing int"
    rows = points.where("membership is not null").select(
        "point_id", "membership", "data", row_key(seed or 0, "impute", F.col("point_id")).alias("key"))
    if not blocks:
        return points.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionAll, [rows.mapInArrow(_filler(b, seed is not None), schema) for b in blocks])


def impute_mean(points: DataFrame, params: DataFrame, d: int = DIM) -> DataFrame:
    return filled_points(distinct_points(points, d), model_blocks(params, d))


def impute_draw(points: DataFrame, params: DataFrame, seed: int = 13, d: int = DIM) -> DataFrame:
    return filled_points(distinct_points(points, d), model_blocks(params, d), seed)


def imputed_text(points: DataFrame, params: DataFrame, d: int = DIM) -> DataFrame:
    return impute_mean(points, params, d).select("point_id", format_vector("data").alias("text"))


# --------------------------------------------------------------------------- tables and statistics

def missing_patterns(points: DataFrame, d: int = DIM) -> DataFrame:
    pts = distinct_points(points, d)
    return (pts.groupBy("membership", "pattern")
               .agg(F.count(F.lit(1)).alias("n_points"))
               .withColumn("n_missing", F.length(F.regexp_replace("pattern", "0", "")).cast("int"))
               .withColumn("imputable", (F.col("n_missing") >= 1) & (F.col("n_missing") < d))
               .select("membership", "pattern", "n_missing", "imputable", "n_points"))


def validate_points(points: DataFrame, params: DataFrame, d: int = DIM) -> DataFrame:
    """One row per point_id with ``reason`` (NULL when valid)."""
    ids = params.select(F.col("cluster_id").alias("__cl")).distinct()
    pts = points.dropDuplicates(["point_id"])
    joined = pts.join(ids, pts["membership"] == ids["__cl"], "left")
    reason = first_failure([
        ("null_data", F.col("data").isNull()),
        ("bad_length", F.size("data") != d),
        ("unknown_cluster", F.col("membership").isNotNull() & F.col("__cl").isNull()),
    ])
    return joined.withColumn("reason", reason).drop("__cl")


def cluster_stats(points: DataFrame, d: int = DIM) -> DataFrame:
    """Count, mean and scatter matrix per current cluster over complete points."""
    pts = complete_points(points, d).where(F.col("membership").isNotNull())
    return group_moments(pts.withColumnRenamed("membership", "cluster_id"), "cluster_id", "data", d)


def model_refresh(params: DataFrame, updates: DataFrame) -> DataFrame:
    """Field-level latest-value merge of parameter changes into the model table."""
    def latest(field):
        return F.max(F.when(F.col(field).isNotNull(),
                            F.struct(F.col("updated_at").alias("t"), F.col(field).alias("v"))))
    upd = (updates.groupBy(F.col("cluster_id").alias("__cl"))
                  .agg(latest("mix_prob").alias("__mp"), latest("mean").alias("__mu"),
                       latest("cov").alias("__cov"), F.max("updated_at").alias("updated_at")))
    joined = params.join(upd, params["cluster_id"] == upd["__cl"], "full_outer")
    return joined.select(
        F.coalesce("cluster_id", "__cl").alias("cluster_id"),
        F.coalesce(F.col("__mp.v"), F.col("mix_prob")).alias("mix_prob"),
        F.coalesce(F.col("__mu.v"), F.col("mean")).alias("mean"),
        F.coalesce(F.col("__cov.v"), F.col("cov")).alias("cov"),
        "updated_at")


def init_models(points: DataFrame, clusters: int = 10) -> DataFrame:
    """Equal weights, zero means, identity covariances; D = usual data length."""
    from paramjoin.functions.arrays import mode_length
    d = mode_length(points, "data")
    ident = F.transform(F.sequence(F.lit(0), F.col("d") - 1),
                        lambda i: F.transform(F.sequence(F.lit(0), F.col("d") - 1),
                                              lambda j: F.when(i == j, 1.0).otherwise(0.0)))
    return d.select(F.explode(F.sequence(F.lit(0), F.lit(clusters - 1))).alias("cluster_id"),
                    F.lit(1.0 / clusters).alias("mix_prob"),
                    F.array_repeat(F.lit(0.0), F.col("d")).alias("mean"),
                    ident.alias("cov"))


def mix_posterior(points: DataFrame, params: DataFrame, seed: int = 17,
                  prior: float = 1.0) -> DataFrame:
    """Dirichlet(n_c + prior) draw of mixing weights from current memberships."""
    counts = (points.where(F.col("membership").isNotNull())
                    .groupBy("membership").agg(F.countDistinct("point_id").alias("n")))
    per = (params.select("cluster_id")
                 .join(counts, F.col("cluster_id") == F.col("membership"), "left")
                 .select("cluster_id", F.coalesce("n", F.lit(0)).alias("n_points")))
    packed = per.agg(F.sort_array(F.collect_list(F.struct("cluster_id", "n_points"))).alias("s"))
    shapes = F.transform("s", lambda e: e["n_points"].cast("double") + F.lit(prior))
    packed = packed.select("s", shapes.alias("__shape"), row_key(seed, "mix").alias("__key"))
    drawn = packed.withColumn("w", dirichlet_draw(F.col("__shape"), F.col("__key")))
    return drawn.select(F.explode(F.arrays_zip("s", "w")).alias("z")).select(
        F.col("z.s.cluster_id").alias("cluster_id"), F.col("z.s.n_points").alias("n_points"),
        F.col("z.w").alias("mix_prob"))


# --------------------------------------------------------------------------- jobs on a table folder

def _gp(spark, base):
    return read_table(spark, base, "gmm_points"), read_table(spark, base, "gmm_params")


def prepare_models_job(spark: SparkSession, base: str) -> DataFrame:
    return prepare_models(read_table(spark, base, "gmm_params"))


def impute_mean_job(spark: SparkSession, base: str) -> DataFrame:
    return impute_mean(*_gp(spark, base))


def impute_job(spark: SparkSession, base: str) -> DataFrame:
    """Conditional draws for missing coordinates, written as the imputed points table."""
    out = job_dir(spark, "gmm_impute")
    impute_draw(*_gp(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def imputed_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Imputed vectors as text lines '[a, b, ...]', written as text files."""
    out = job_dir(spark, "gmm_imputed_text")
    lines = imputed_text(*_gp(spark, base)).persist()
    try:
        lines.select("text").write.mode("overwrite").text(f"{out}/text")
        lines.write.mode("overwrite").parquet(f"{out}/table")
    finally:
        lines.unpersist()
    return spark.read.parquet(f"{out}/table")


def pair_log_density_job(spark: SparkSession, base: str) -> DataFrame:
    return pair_log_density(*_gp(spark, base))


def responsibilities_job(spark: SparkSession, base: str) -> DataFrame:
    return responsibilities(*_gp(spark, base))


def log_likelihood_job(spark: SparkSession, base: str) -> DataFrame:
    return log_likelihood(*_gp(spark, base))


def membership_draw_job(spark: SparkSession, base: str) -> DataFrame:
    """Draw new memberships and write them."""
    out = job_dir(spark, "gmm_membership_draw")
    membership_draw(*_gp(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def missing_patterns_job(spark: SparkSession, base: str) -> DataFrame:
    return missing_patterns(read_table(spark, base, "gmm_points"))


def validate_points_job(spark: SparkSession, base: str) -> DataFrame:
    """Write valid points and the quarantine; return one row per point_id."""
    out = job_dir(spark, "gmm_points_validate")
    checked = validate_points(*_gp(spark, base)).persist()
    try:
        write_split(checked, "reason", f"{out}/valid", f"{out}/quarantine")
        return spark.read.parquet(f"{out}/valid").select(
            "point_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")
        ).unionByName(spark.read.parquet(f"{out}/quarantine").select(
            "point_id", F.lit(False).alias("valid"), "reason"))
    finally:
        checked.unpersist()


def cluster_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return cluster_stats(read_table(spark, base, "gmm_points"))


def model_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    """Apply parameter changes and write the refreshed model table."""
    out = job_dir(spark, "gmm_model_refresh")
    model_refresh(read_table(spark, base, "gmm_params"),
                  read_table(spark, base, "gmm_updates")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def init_models_job(spark: SparkSession, base: str) -> DataFrame:
    return init_models(read_table(spark, base, "gmm_points"))


def mix_posterior_job(spark: SparkSession, base: str) -> DataFrame:
    return mix_posterior(*_gp(spark, base))


# --------------------------------------------------------------------------- equivalent SQL (DuckDB)

_DISTINCT_POINTS = """
WITH pts AS (SELECT point_id, any_value(membership) AS membership, any_value(data) AS data
             FROM gmm_points GROUP BY point_id),
p6 AS (SELECT *, list_aggregate(list_transform(data, lambda v: CASE WHEN v IS NULL OR v = 0.0
                  THEN '1' ELSE '0' END), 'string_agg', '') AS pattern
       FROM pts WHERE data IS NOT NULL AND len(data) = 6)
"""

MISSING_PATTERNS_SQL = _DISTINCT_POINTS + """
SELECT membership, pattern, length(replace(pattern, '0', ''))::INTEGER AS n_missing,
       length(replace(pattern, '0', '')) BETWEEN 1 AND 5 AS imputable, count(*) AS n_points
FROM p6 GROUP BY membership, pattern
"""

VALIDATE_POINTS_SQL = """
WITH pts AS (SELECT point_id, any_value(membership) AS membership, any_value(data) AS data
             FROM gmm_points GROUP BY point_id)
SELECT point_id, reason IS NULL AS valid, reason FROM (
  SELECT point_id, CASE WHEN data IS NULL THEN 'null_data'
                        WHEN len(data) <> 6 THEN 'bad_length'
                        WHEN membership IS NOT NULL AND membership NOT IN
                             (SELECT cluster_id FROM gmm_params) THEN 'unknown_cluster' END AS reason
  FROM pts)
"""

CLUSTER_STATS_SQL = _DISTINCT_POINTS + """,
c AS (SELECT membership AS cluster_id, data FROM p6
      WHERE membership IS NOT NULL AND pattern = '000000'),
m AS (SELECT cluster_id, count(*) AS n,
             [avg(data[1]), avg(data[2]), avg(data[3]), avg(data[4]), avg(data[5]), avg(data[6])] AS mean
      FROM c GROUP BY cluster_id),
cells AS (SELECT c.cluster_id, i, j, sum((c.data[i] - m.mean[i]) * (c.data[j] - m.mean[j])) AS s
          FROM c JOIN m USING (cluster_id), range(1, 7) r1(i), range(1, 7) r2(j)
          GROUP BY c.cluster_id, i, j),
rows_ AS (SELECT cluster_id, i, list(s ORDER BY j) AS r FROM cells GROUP BY cluster_id, i)
SELECT m.cluster_id, m.n, m.mean, list(r ORDER BY i) AS scatter
FROM rows_ JOIN m USING (cluster_id) GROUP BY m.cluster_id, m.n, m.mean
"""

MODEL_REFRESH_SQL = """
WITH u AS (
  SELECT cluster_id,
         arg_max(mix_prob, updated_at) FILTER (WHERE mix_prob IS NOT NULL) AS mp,
         arg_max(mean, updated_at) FILTER (WHERE mean IS NOT NULL) AS mu,
         arg_max(cov, updated_at) FILTER (WHERE cov IS NOT NULL) AS cv,
         max(updated_at) AS updated_at
  FROM gmm_updates GROUP BY cluster_id)
SELECT coalesce(p.cluster_id, u.cluster_id) AS cluster_id, coalesce(u.mp, p.mix_prob) AS mix_prob,
       coalesce(u.mu, p.mean) AS mean, coalesce(u.cv, p.cov) AS cov, u.updated_at
FROM gmm_params p FULL OUTER JOIN u ON p.cluster_id = u.cluster_id
"""

INIT_MODELS_SQL = """
WITH m AS (SELECT len(data) AS d, count(*) AS n FROM gmm_points WHERE data IS NOT NULL GROUP BY 1
           ORDER BY n DESC, d DESC LIMIT 1)
SELECT c.cluster_id::INTEGER AS cluster_id, (1.0 / 10)::DOUBLE AS mix_prob,
       list_transform(range(m.d), lambda i: 0.0::DOUBLE) AS mean,
       list_transform(range(m.d), lambda i: list_transform(range(m.d),
           lambda j: CASE WHEN i = j THEN 1.0 ELSE 0.0 END::DOUBLE)) AS cov
FROM m, range(10) c(cluster_id)
"""
