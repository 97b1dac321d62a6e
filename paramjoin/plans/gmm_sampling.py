"""Sampling and fitting for the Gaussian mixture: multivariate normal and
inverse-Wishart draws per component, conjugate posterior draws of means and
covariances, repeated sampling sweeps, and an EM fit.

Where the work grows with the data it runs on Spark: draws are generated
rows spread over partitions (no single task holds a whole component's
draws) and computed JVM-side or on Arrow batches in numpy; per-component
statistics of the points are one aggregate with map-side combining. Only
per-component quantities (a handful of D x D matrices, bounded by the
component count, which is size-checked) are factorised in numpy, inside a
task or, for the EM fit, on the driver between passes, as MLlib's mixture
fit does.
"""

from __future__ import annotations

import logging
import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.functions.random import element_keys, np_gamma, np_normal, row_key, standard_normal
from paramjoin.operators.model_join import DEFAULT_MAX_BROADCAST_ROWS, bounded_count
from paramjoin.plans import gmm
from paramjoin.session import checkpoint_root, job_dir, stored
from paramjoin.sources.tables import read_table

log = logging.getLogger(__name__)
DIM = gmm.DIM
DRAWS_PER_TASK_ROW = 50_000
#: Weight of the prior mean, in points.
KAPPA0 = 0.01
MODEL_SCHEMA = "cluster_id int, mix_prob double, mean array<double>, cov array<array<double>>"


def _checked_clusters(params: DataFrame) -> int:
    n = bounded_count(params, DEFAULT_MAX_BROADCAST_ROWS)
    if n is None:
        raise ValueError("the mixture has more components than can be broadcast")
    return n


def _draw_rows(params: DataFrame, n: int, cols: list[str]) -> DataFrame:
    """(cols..., draw) with draw = 1..n for every component row.

    Each component first fans out to chunks of at most DRAWS_PER_TASK_ROW
    draws; the chunks are spread over partitions before they expand, so a
    large n is generated by many tasks.
    """
    chunks = max(1, math.ceil(n / DRAWS_PER_TASK_ROW))
    k = params.count()
    spread = (params.select(*cols, F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("__c"))
                    .repartition(max(1, min(k * chunks, 10_000)), "cluster_id", "__c"))
    lo = F.col("__c") * F.lit(DRAWS_PER_TASK_ROW) + F.lit(1)
    hi = F.least(lo + F.lit(DRAWS_PER_TASK_ROW - 1), F.lit(n))
    return spread.select(*cols, F.explode(F.sequence(lo, hi)).alias("draw"))


# --------------------------------------------------------------------------- numpy pieces

def _cholesky_batches(batches):
    for pdf in batches:
        chol = []
        for cov in pdf["cov"]:
            s = np.array([list(r) for r in cov], dtype=float)
            chol.append(np.linalg.cholesky(s).ravel().tolist())
        yield pdf.assign(chol=chol)[["cluster_id", "mean", "chol"]]


def with_cholesky(params: DataFrame) -> DataFrame:
    """(cluster_id, mean, chol): the lower Cholesky factor of cov, row-major."""
    return params.select("cluster_id", "mean", "cov").mapInPandas(
        _cholesky_batches, "cluster_id int, mean array<double>, chol array<double>")


def np_inverse_wishart(psi: np.ndarray, dof: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Inverse-Wishart(psi[k], dof[k]) draws, one per key, by the Bartlett
    construction: A = L^-T B B^T L^-1 is Wishart(psi^-1, dof) when L L^T = psi
    and B is lower triangular with B_ii^2 ~ chi2(dof - i) and B_ij ~ N(0, 1);
    the draw is A^-1 = L B^-T B^-1 L^T."""
    k, d, _ = psi.shape
    keys = keys.astype(np.uint64)
    b = np.zeros((k, d, d))
    for i in range(d):
        shape = (dof - i) / 2.0
        b[:, i, i] = np.sqrt(2.0 * np_gamma(shape, element_keys(keys, np.full(k, 1000 + i))))
        for j in range(i):
            b[:, i, j] = np_normal(element_keys(keys, np.full(k, 2000 + i * d + j)), 0)
    chol = np.linalg.cholesky(psi)
    binv = np.linalg.inv(b)
    m = chol @ np.transpose(binv, (0, 2, 1))
    w = m @ np.transpose(m, (0, 2, 1))
    return 0.5 * (w + np.transpose(w, (0, 2, 1)))


def _iw_batches(d: int):
    def fn(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            psi = np.stack([np.array([list(r) for r in s], dtype=float) for s in pdf["scale"]])
            w = np_inverse_wishart(psi, pdf["dof"].to_numpy(dtype=float),
                                   pdf["__key"].to_numpy().astype(np.int64).astype(np.uint64))
            yield pd.DataFrame({"cluster_id": pdf["cluster_id"], "draw": pdf["draw"],
                                "w": [m.tolist() for m in w]})
    return fn


# --------------------------------------------------------------------------- draws

def mvn_draws(params: DataFrame, n: int = 10_000, seed: int = 41) -> DataFrame:
    """n draws per component of N(mean, cov), as x = mean + L z (JVM-side).

    z are keyed standard normals of (seed, cluster_id, draw, i), so the
    draws do not depend on partitioning or retries.
    """
    d = _width(params)
    rows = _draw_rows(with_cholesky(params), n, ["cluster_id", "mean", "chol"])
    z = [standard_normal(seed, "mvn", F.col("cluster_id"), F.col("draw"), j) for j in range(d)]
    x = []
    for i in range(d):
        acc = F.get(F.col("mean"), i)
        for j in range(i + 1):
            acc = acc + F.get(F.col("chol"), i * d + j) * z[j]
        x.append(acc)
    return rows.select("cluster_id", F.col("draw").cast("int").alias("draw"),
                       F.array(*x).alias("x"))


def inverse_wishart_draws(params: DataFrame, n: int = 2_000, dof: int = 20,
                          seed: int = 43) -> DataFrame:
    """n inverse-Wishart(cov, dof) draws per component (numpy on Arrow batches)."""
    d = _width(params)
    if dof <= d + 3:
        raise ValueError(f"degrees of freedom must exceed D + 3 = {d + 3}")
    src = params.select("cluster_id", F.col("cov").alias("scale"), F.lit(float(dof)).alias("dof"))
    rows = _draw_rows(src, n, ["cluster_id", "scale", "dof"])
    rows = rows.withColumn("__key", row_key(seed, "iw", F.col("cluster_id"), F.col("draw")))
    return rows.mapInPandas(_iw_batches(d), "cluster_id int, draw int, w array<array<double>>")


def _width(params: DataFrame) -> int:
    d = params.agg(F.max(F.size("mean"))).first()[0]
    if not d:
        raise ValueError("no component has a mean")
    return int(d)


# --------------------------------------------------------------------------- posteriors

def _assigned_stats(points: DataFrame, params: DataFrame, d: int) -> DataFrame:
    """Per component of ``params``: n, mean and scatter of the complete points
    currently assigned to it (zeros for an empty component)."""
    stats = gmm.cluster_stats(points, d).withColumnRenamed("mean", "__xbar")
    zero_vec = F.array_repeat(F.lit(0.0), d)
    zero_mat = F.array_repeat(zero_vec, d)
    return (params.join(stats, "cluster_id", "left")
                  .select("cluster_id", "mix_prob", "mean", "cov",
                          F.coalesce("n", F.lit(0)).alias("n"),
                          F.coalesce("__xbar", zero_vec).alias("xbar"),
                          F.coalesce("scatter", zero_mat).alias("scatter")))


def _mean_post_batches(seed: int, kappa0: float):
    def fn(batches):
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                cov = np.array([list(v) for v in r.cov], dtype=float)
                xbar = np.asarray(r.xbar, dtype=float)
                k = r.n + kappa0
                centre = r.n * xbar / k
                chol = np.linalg.cholesky(cov / k)
                key = element_keys(np.array([seed], dtype=np.uint64),
                                   np.array([r.cluster_id], dtype=np.uint64))
                z = np.array([np_normal(element_keys(key, np.array([j], dtype=np.uint64)), 0)[0]
                              for j in range(len(xbar))])
                out.append((r.cluster_id, r.mix_prob, (centre + chol @ z).tolist(),
                            [list(v) for v in r.cov], int(r.n)))
            yield pd.DataFrame(out, columns=["cluster_id", "mix_prob", "mean", "cov", "n_points"])
    return fn


def mean_posterior(points: DataFrame, params: DataFrame, seed: int = 47, kappa0: float = KAPPA0,
                   d: int = DIM) -> DataFrame:
    """New mean per component from N(n xbar / (n + k0), cov / (n + k0)).

    The prior on a component's mean is N(0, cov / k0) with the component's
    current covariance; xbar and n come from its complete assigned points.
    """
    st = _assigned_stats(points, params, d)
    return st.mapInPandas(_mean_post_batches(seed, kappa0),
                          MODEL_SCHEMA + ", n_points bigint")


def _cov_post_batches(seed: int, dof0: float, d: int, kappa0: float | None):
    def fn(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            psi = np.stack([np.eye(d) + np.array([list(v) for v in s], dtype=float)
                            for s in pdf["scatter"]])
            n = pdf["n"].to_numpy(dtype=float)
            if kappa0 is not None:
                xbar = np.stack([np.asarray(v, dtype=float) for v in pdf["xbar"]])
                psi += (kappa0 * n / (kappa0 + n))[:, None, None] * xbar[:, :, None] * xbar[:, None, :]
            dof = dof0 + n
            keys = element_keys(np.full(len(pdf), seed, dtype=np.uint64),
                                pdf["cluster_id"].to_numpy().astype(np.uint64))
            w = np_inverse_wishart(psi, dof, keys)
            yield pd.DataFrame({"cluster_id": pdf["cluster_id"], "mix_prob": pdf["mix_prob"],
                                "mean": pdf["mean"], "cov": [m.tolist() for m in w],
                                "n_points": pdf["n"].astype("int64")})
    return fn


def cov_posterior(points: DataFrame, params: DataFrame, seed: int = 53, d: int = DIM,
                  kappa0: float | None = None) -> DataFrame:
    """New covariance per component from inverse-Wishart(I + S, D + 2 + n).

    S is the scatter of the component's complete assigned points about their
    mean; the prior is inverse-Wishart(I, D + 2). With ``kappa0`` the mean is
    integrated out under its prior N(0, cov / k0), which adds
    k0 n / (k0 + n) xbar xbar^T: the draw to make before one of the mean.
    """
    st = _assigned_stats(points, params, d)
    return st.mapInPandas(_cov_post_batches(seed, float(d + 2), d, kappa0),
                          MODEL_SCHEMA + ", n_points bigint")


# --------------------------------------------------------------------------- sweeps

def gibbs_iterations(points: DataFrame, params: DataFrame, iterations: int = 3,
                     seed: int = 59, d: int = DIM) -> tuple[DataFrame, DataFrame]:
    """Repeated sampling sweeps; returns (final model, final points).

    One sweep: redraw every point's membership from its observed coordinates,
    fill its missing ones by conditional draws under the new component, then
    redraw weights, covariances and means. The observed data stay beside the
    completed ones, so every sweep fills the same gaps anew. A point without
    any observed coordinate takes a membership by the mixing weights and stays
    unfilled; it counts for the weights only. Completed points and the model
    are checkpointed to the shared folder in every sweep, which cuts the
    lineage and survives executor loss.
    """
    checkpoint_root(points.sparkSession)
    model = params.select("cluster_id", "mix_prob", "mean", "cov")
    observed = gmm.distinct_points(points, d).select("point_id", "membership", "data").checkpoint(eager=True)
    pts = observed
    for it in range(iterations):
        s = seed + 1000 * it
        blocks = gmm.model_blocks(model, d)
        assigned = gmm.with_scores(observed, blocks).select("point_id", "data", gmm.drawn_cluster(s + 1).alias("membership"))
        pts = gmm.filled_points(assigned, blocks, s).select("point_id", "membership", "data").checkpoint(eager=True)
        for block in blocks:
            block.unpersist()
        weights = gmm.mix_posterior(pts, model, seed=s + 2).select("cluster_id", "mix_prob")
        model = model.drop("mix_prob").join(weights, "cluster_id")
        model = cov_posterior(pts, model, seed=s + 4, d=d, kappa0=KAPPA0).drop("n_points")
        model = mean_posterior(pts, model, seed=s + 3, d=d, kappa0=KAPPA0).drop("n_points")
        model = model.select("cluster_id", "mix_prob", "mean", "cov").checkpoint(eager=True)
    return model, pts


# --------------------------------------------------------------------------- EM fit

def _em_partials(model: list[tuple], d: int):
    """Per partition: [n, total log-likelihood, sum r_k, sum r_k a, sum r_k a a^T]
    as one flat array, computed in numpy on Arrow batches; a is a point's distance
    from the component's current mean, so large means don't cost digits."""
    mus = np.array([m[2] for m in model], dtype=float)
    precs = np.array([m[3] for m in model], dtype=float)
    consts = np.array([math.log(m[1]) - 0.5 * (d * math.log(2 * math.pi) + m[4])
                       for m in model])
    k = len(model)

    def fn(batches):
        n, ll = 0.0, 0.0
        s0, s1, s2 = np.zeros(k), np.zeros((k, d)), np.zeros((k, d, d))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack([np.asarray(v, dtype=float) for v in pdf["data"]])
            dx = x[:, None, :] - mus[None, :, :]
            lw = np.stack([consts[j] - 0.5 * ((dx[:, j] @ precs[j]) * dx[:, j]).sum(axis=1) for j in range(k)], axis=1)
            mx = lw.max(axis=1)
            lse = mx + np.log(np.exp(lw - mx[:, None]).sum(axis=1))
            r = np.exp(lw - lse[:, None])
            n += len(x)
            ll += lse.sum()
            s0 += r.sum(axis=0)
            for j in range(k):
                s1[j] += r[:, j] @ dx[:, j]
                s2[j] += (r[:, j, None] * dx[:, j]).T @ dx[:, j]
        flat = np.concatenate([[n, ll], s0, s1.ravel(), s2.ravel()])
        yield pd.DataFrame({"s": [flat.tolist()]})
    return fn


def _em_stats(points: DataFrame, model: list[tuple], d: int) -> list:
    """One pass over the points: totals of the E-step statistics.

    Partials are summed position by position in Spark, so only the final
    vector (size bounded by the model) reaches the driver, and the plan is
    the same on every pass.
    """
    partial = points.mapInPandas(_em_partials(model, d), "s array<double>")
    totals = (partial.select(F.posexplode("s").alias("i", "v"))
                     .groupBy("i").agg(F.sum("v").alias("v")).collect())
    flat = np.zeros(len(totals))
    for r in totals:
        flat[r["i"]] = r["v"]
    k = len(model)
    s0, s1 = flat[2:2 + k], flat[2 + k:2 + k + k * d].reshape(k, d)
    s2 = flat[2 + k + k * d:].reshape(k, d, d)
    out = [flat[1], flat[0]]
    for j in range(k):
        out.append(s0[j])
        out += list(s1[j])
        out += [s2[j, a, b] for a in range(d) for b in range(a, d)]
    return out


def _prep(rows: list[tuple]) -> list[tuple]:
    out = []
    for cid, w, mu, cov in rows:
        c = np.array(cov, dtype=float)
        sign, logdet = np.linalg.slogdet(c)
        if sign <= 0:
            raise ValueError(f"component {cid}: covariance is not positive definite")
        out.append((cid, float(w), list(map(float, mu)), np.linalg.inv(c).tolist(), float(logdet)))
    return out


def _moved(old: list[tuple], new: list[tuple]) -> float:
    """The largest change of a weight (times ten) or of a mean's coordinate."""
    return max((max(10 * abs(a[1] - b[1]), *(abs(u - v) for u, v in zip(a[2], b[2]))) for a, b in zip(old, new)), default=0.0)


def mean_log_likelihood(points: DataFrame, rows: list[tuple], d: int = DIM) -> float:
    """The mean log-likelihood of complete points under model rows."""
    stats = _em_stats(gmm.complete_points(points, d).select("data"), _prep(rows), d)
    return stats[0] / stats[1]


def em_fit(points: DataFrame, params: DataFrame, max_iter: int = 100, tol: float = 1e-7,
           d: int = DIM, reg: float = 0.0, settled: float = 0.005) -> tuple[list[tuple], float, float]:
    """EM on the complete points, started from ``params``, until the likelihood
    and the parameters (within ``settled``) stand still.

    Returns (model rows, start mean log-likelihood, final mean log-likelihood).
    Every EM step does not lower the likelihood, so the fit is never worse
    than its start. The points are checkpointed once and each iteration is
    one aggregate over them.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    pts = gmm.complete_points(points, d).select("data").checkpoint(eager=True)
    _checked_clusters(params)
    rows = [(r["cluster_id"], r["mix_prob"], list(r["mean"]), [list(v) for v in r["cov"]])
            for r in params.select("cluster_id", "mix_prob", "mean", "cov").collect()]
    rows.sort(key=lambda r: r[0])
    start_ll, prev, best = None, None, (rows, -math.inf)
    for _ in range(max_iter + 1):
        stats = _em_stats(pts, _prep(rows), d)
        total_ll, n = stats[0], stats[1]
        ll = total_ll / n
        if start_ll is None:
            start_ll = ll
        if ll >= best[1]:
            best = (rows, ll)
        new = _m_step(rows, stats[2:], n, d, reg)
        if prev is not None and abs(ll - prev) < tol and _moved(rows, new) < settled:
            break
        prev, rows = ll, new
    return best[0], start_ll, best[1]


def _m_step(rows, sums, n, d, reg):
    per = 1 + d + d * (d + 1) // 2
    new = []
    for k, (cid, w, mu, cov) in enumerate(rows):
        s = sums[k * per:(k + 1) * per]
        s0 = s[0]
        if s0 <= 1e-12:
            new.append((cid, w, mu, cov))
            continue
        shift = np.array(s[1:1 + d]) / s0
        second = np.zeros((d, d))
        pos = 1 + d
        for i in range(d):
            for j in range(i, d):
                second[i, j] = second[j, i] = s[pos] / s0
                pos += 1
        m = np.array(mu) + shift
        c = second - np.outer(shift, shift) + reg * np.eye(d)
        c = 0.5 * (c + c.T)
        new.append((cid, s0 / n, m.tolist(), c.tolist()))
    return new


def with_likely_cluster(points: DataFrame, params: DataFrame, d: int = DIM) -> DataFrame:
    """Unique points with at least one observed coordinate; those of no known cluster take the likeliest one."""
    known = params.select(F.col("cluster_id").alias("known"))
    seen = gmm.distinct_points(points, d).where(F.col("n_missing") < d).join(known, F.col("membership") == F.col("known"), "left")
    best = F.get(F.sort_array(F.transform("scores", lambda e: F.struct(-e["log_weight"], e["cluster_id"].alias("c")))), 0)["c"]
    lost = gmm.with_scores(seen.where("known is null").select("point_id", "data"), gmm.model_blocks(params, d))
    return seen.where("known is not null").select("point_id", "membership", "data").unionAll(
        lost.select("point_id", best.alias("membership"), "data"))


def fit_from_imputed(points: DataFrame, params: DataFrame, d: int = DIM) -> DataFrame:
    """The mixture fitted to all points, their gaps filled once by conditional means under ``params``.

    Logs how well this fit and the fit to complete points alone explain the complete points.
    """
    filled = stored(gmm.filled_points(with_likely_cluster(points, params, d), gmm.model_blocks(params, d)))
    rows, _, _ = em_fit(filled, params, d=d)
    _, _, alone = em_fit(points, params, d=d)
    log.info("mean log-likelihood of complete points: %s under the fit to all, %s under the fit to complete points",
             mean_log_likelihood(points, rows, d), alone)
    return _model_table(points.sparkSession, rows)


def multiple_imputation(points: DataFrame, params: DataFrame, copies: int = 5, seed: int = 61, d: int = DIM) -> DataFrame:
    """(point_id, copy, membership, data): completed copies of all points with an observed coordinate.

    Each copy draws a cluster from the point's posterior and its missing
    coordinates from that cluster's conditional normal distribution.
    """
    blocks = gmm.model_blocks(params, d)
    scored = stored(gmm.with_scores(gmm.observed_points(points.dropDuplicates(["point_id"]), d), blocks))
    made = []
    for copy in range(1, copies + 1):
        own = scored.select("point_id", "data", gmm.drawn_cluster(seed + 2 * copy).alias("membership"))
        made.append(gmm.filled_points(own, blocks, seed + 2 * copy + 1).select("point_id", F.lit(copy).alias("copy"), "membership", "data"))
    return reduce(DataFrame.unionAll, made)


def fit(spark: SparkSession, points: DataFrame, params: DataFrame, **kw) -> DataFrame:
    return _model_table(spark, em_fit(points, params, **kw)[0])


def _model_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    total = sum(r[1] for r in rows)
    return spark.createDataFrame([(int(c), float(w / total), m, v) for c, w, m, v in rows],
                                 MODEL_SCHEMA)


# --------------------------------------------------------------------------- jobs on a table folder

def _gp(spark, base):
    return read_table(spark, base, "gmm_points"), read_table(spark, base, "gmm_params")


def mvn_draws_job(spark: SparkSession, base: str) -> DataFrame:
    return mvn_draws(read_table(spark, base, "gmm_params"))


def inverse_wishart_draws_job(spark: SparkSession, base: str) -> DataFrame:
    return inverse_wishart_draws(read_table(spark, base, "gmm_params"))


def _filled(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """All assigned points, their gaps filled by conditional draws, and the mixture."""
    points, params = _gp(spark, base)
    return gmm.impute_draw(points, params), params


def mean_posterior_job(spark: SparkSession, base: str) -> DataFrame:
    return mean_posterior(*_filled(spark, base))


def cov_posterior_job(spark: SparkSession, base: str) -> DataFrame:
    return cov_posterior(*_filled(spark, base))


def gibbs_iterations_job(spark: SparkSession, base: str) -> DataFrame:
    """Three sweeps; the final model is written and returned."""
    model, _ = gibbs_iterations(*_gp(spark, base))
    out = job_dir(spark, "gmm_gibbs_iterations")
    model.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def multiple_imputation_job(spark: SparkSession, base: str) -> DataFrame:
    return stored(multiple_imputation(*_gp(spark, base)), "gmm_multiple_imputation")


def fit_from_imputed_job(spark: SparkSession, base: str) -> DataFrame:
    return fit_from_imputed(*_gp(spark, base))


def fit_job(spark: SparkSession, base: str) -> DataFrame:
    return fit(spark, *_gp(spark, base))
