"""Linear-regression jobs over typed labelled points and a table of models.

Points (``lr_points``) meet models (``lr_params``) on the exact segment
string; NULL segments match nothing. A (point, model) pair is usable when the
point has a label and a complete feature vector and the model's weights are
at least as long as the features (extra weights are ignored). Per pair:
residual r = theta[:size(x)] . x - y and squared-loss gradient g = r * x.

The model table is small and fixed, so the default plan broadcasts it after a
row-count check; the point table is never shuffled for the join, and a hot
segment costs nothing extra. Per-model totals are plain ``sum`` aggregates
(partial aggregation before a tiny shuffle); per-point totals over several
models of one segment fold the segment's model array within the row.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paramjoin.functions.arrays import (assemble_sum, dot_prefix, drop_prefixed,
                                        elementwise_sum_aggs, mode_length, no_null_elements,
                                        all_finite, scale)
from paramjoin.functions.random import uniform
from paramjoin.operators.latest import latest_all, latest_one
from paramjoin.operators.model_join import (DEFAULT_MAX_BROADCAST_ROWS, MAX_BROADCAST_BYTES,
                                            fits_broadcast, model_join, models_by_key)
from paramjoin.operators.quarantine import first_failure, write_split
from paramjoin.session import job_dir, stored
from paramjoin.sources.tables import read_table

log = logging.getLogger(__name__)
LEARNING_RATE = 0.1
DEFAULT_STEPS = 10
POINT_COLS = ["sample_id", "segment", "x", "y", "observed_at", "ingested_at"]


# --------------------------------------------------------------------------- building blocks

def usable_points(points: DataFrame) -> DataFrame:
    """Rows with a label and a complete feature vector."""
    return points.where(F.col("y").isNotNull() & no_null_elements("x"))


def model_side(params: DataFrame) -> DataFrame:
    """Model columns renamed so they never clash with point columns."""
    return params.select("model_id", F.col("segment").alias("model_segment"), "theta")


def model_width(models: DataFrame, limit: int = DEFAULT_MAX_BROADCAST_ROWS) -> int | None:
    """Longest weight vector of a model table small enough to broadcast, else None.

    One action reads at most limit + 1 model rows for both the size check and
    the width.
    """
    n, w, cells = models.limit(limit + 1).agg(F.count(F.lit(1)), F.max(F.size("theta")), F.sum(F.size("theta"))).first()
    if n > limit or 8 * (cells or 0) > MAX_BROADCAST_BYTES:
        return None
    return int(w or 0)


def longest_model(models: DataFrame) -> int:
    """Longest weight vector of a model table of any size."""
    return int(models.agg(F.max(F.size("theta"))).first()[0] or 0)


def segment_pairs(points: DataFrame, params: DataFrame, strategy: str = "auto") -> DataFrame:
    """Usable (point row, model) pairs on equal segment, with ``r`` added."""
    return _pairs_and_width(points, params, strategy)[0]


def segment_pairs_and_width(points: DataFrame, params: DataFrame, strategy: str = "auto"):
    """Usable pairs with ``r`` and the longest model width (also on a stream)."""
    return _pairs_and_width(points, params, strategy)


def _pairs_and_width(points, params, strategy="auto"):
    models = model_side(params)
    width = model_width(models)
    pairs = model_join(usable_points(points), models, data_key="segment",
                       model_key="model_segment", strategy=strategy,
                       condition=F.size("theta") >= F.size("x"),
                       broadcastable=width is not None)
    if width is None:
        return pairs.withColumn("r", dot_prefix("theta", "x") - F.col("y")), longest_model(models)
    return pairs.withColumn("r", dot_prefix("theta", "x", width) - F.col("y")), width


def per_model_totals(pairs: DataFrame, width: int, extra=()) -> DataFrame:
    """Per model: n_points, gradient (sum of r*x, as long as the longest x), extras."""
    g = scale("x", F.col("r"))
    agg = (pairs.withColumn("__g", g)
                .groupBy("model_id", "model_segment")
                .agg(F.count(F.lit(1)).alias("n_points"),
                     F.max(F.size("x")).alias("__len"),
                     *elementwise_sum_aggs("__g", width), *extra))
    agg = agg.withColumn("gradient", assemble_sum(width, "__len"))
    return drop_prefixed(agg).drop("__len")


# --------------------------------------------------------------------------- jobs on DataFrames

def segment_predict(points: DataFrame, params: DataFrame, strategy: str = "auto") -> DataFrame:
    models = model_side(params)
    width = model_width(models)
    pairs = model_join(points.where(no_null_elements("x")), models, data_key="segment",
                       model_key="model_segment", strategy=strategy,
                       condition=F.size("theta") >= F.size("x"),
                       broadcastable=width is not None)
    return pairs.select("sample_id", "model_id",
                        dot_prefix("theta", "x", width).alias("prediction"), "y")


def gradient_list(points: DataFrame, params: DataFrame, strategy: str = "auto") -> DataFrame:
    """One gradient per usable (point row, model) pair, not merged."""
    pairs = segment_pairs(points, params, strategy)
    return pairs.select("sample_id", "model_id", scale("x", F.col("r")).alias("gradient"))


def segment_gradient(points: DataFrame, params: DataFrame, strategy: str = "auto") -> DataFrame:
    """Per point row: the gradients under all usable models of its segment, summed.

    With a broadcastable model table the models of each segment are packed
    into one array, the join is unique-key and the sum over models is a fold
    inside the row: no shuffle at all. Otherwise pairs are shuffled and
    grouped by a per-row id taken at the scan.
    """
    models = model_side(params)
    small = fits_broadcast(models)
    pts = usable_points(points)
    if small and strategy in ("auto", "broadcast"):
        packed = models_by_key(models, "model_segment", ["model_id", "theta"], "__models",
                               order_by="model_id")
        joined = pts.join(F.broadcast(packed), pts["segment"] == packed["model_segment"])
        ok = F.filter("__models", lambda m: F.size(m["theta"]) >= F.size("x"))
        joined = joined.withColumn("__ok", ok).where(F.size("__ok") > 0)
        grads = F.transform("__ok", lambda m: scale("x", dot_prefix(m["theta"], "x") - F.col("y")))
        zero = F.array_repeat(F.lit(0.0), F.size("x"))
        total = F.aggregate(grads, zero, lambda acc, g: F.zip_with(acc, g, lambda a, b: a + b))
        return joined.select("sample_id", "segment", F.size("__ok").alias("n_models"),
                             total.alias("gradient"))
    pts = pts.withColumn("__rid", F.monotonically_increasing_id())
    pairs = segment_pairs(pts, params, "shuffle" if not small else strategy)
    width = longest_model(models)
    grouped = (pairs.withColumn("__g", scale("x", F.col("r")))
                    .groupBy("__rid", "sample_id", "segment")
                    .agg(F.count(F.lit(1)).cast("int").alias("n_models"),
                         F.max(F.size("x")).alias("__len"),
                         *elementwise_sum_aggs("__g", width)))
    return grouped.select("sample_id", "segment", "n_models",
                          assemble_sum(width, "__len").alias("gradient"))


def batch_gradient(points: DataFrame, params: DataFrame, strategy: str = "auto") -> DataFrame:
    """Per model: pairs, summed gradient and mean half squared residual."""
    pairs, width = _pairs_and_width(points, params, strategy)
    tot = per_model_totals(pairs, width, extra=[F.sum(F.col("r") * F.col("r")).alias("__rr")])
    return tot.select("model_id", F.col("model_segment").alias("segment"), "n_points", "gradient",
                      (F.col("__rr") / 2.0 / F.col("n_points")).alias("loss"))


def segment_loss(points: DataFrame, params: DataFrame, strategy: str = "auto") -> DataFrame:
    """Mean squared error per model over the current version of each point."""
    current = latest_all(points, ["sample_id"], "ingested_at")
    pairs = segment_pairs(current, params, strategy)
    per_model = (pairs.groupBy("model_id")
                      .agg(F.count(F.lit(1)).alias("n_points"),
                           F.avg(F.col("r") * F.col("r")).alias("mse")))
    return (params.select("model_id", "segment")
                  .join(per_model, "model_id", "left")
                  .select("model_id", "segment",
                          F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
                          "mse"))


def all_models_score(points: DataFrame, params: DataFrame) -> DataFrame:
    """Every complete point against every model, segments ignored (key-free join)."""
    models = params.select("model_id", "theta")
    width = model_width(models)
    pairs = model_join(points.where(no_null_elements("x")), models,
                       condition=F.size("theta") >= F.size("x"),
                       broadcastable=width is not None)
    pred = dot_prefix("theta", "x", width)
    return pairs.select("sample_id", "model_id", pred.alias("prediction"),
                        (pred - F.col("y")).alias("residual"))


def unmatched_points(points: DataFrame, params: DataFrame) -> DataFrame:
    """Point rows that no model can serve, with the reason."""
    per_segment = (params.groupBy(F.col("segment").alias("__seg"))
                         .agg(F.max(F.size("theta")).alias("__maxlen")))
    joined = points.join(per_segment, points["segment"] == per_segment["__seg"],
                         "left")
    reason = (F.when(F.col("segment").isNull(), F.lit("no_segment"))
                .when(F.col("__seg").isNull(), F.lit("no_model"))
                .when(F.col("x").isNotNull() & (F.size("x") > F.col("__maxlen")),
                      F.lit("short_theta")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
                  .select(*POINT_COLS, "reason"))


def match_stats(points: DataFrame, params: DataFrame) -> DataFrame:
    """How points and models meet: one row of counts, from per-segment counts."""
    usable = F.col("y").isNotNull() & no_null_elements("x")
    per_seg = (points.groupBy("segment")
                     .agg(F.count(F.lit(1)).alias("rows"),
                          F.sum(F.when(usable, 1).otherwise(0)).alias("usable")))
    models = params.groupBy(F.col("segment").alias("mseg")).agg(F.count(F.lit(1)).alias("nm"))
    joined = per_seg.join(models, per_seg["segment"] == models["mseg"], "full_outer")
    return joined.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_points"),
        F.coalesce(F.sum(F.col("rows") - F.col("usable")), F.lit(0)).cast("long").alias("n_skipped"),
        F.coalesce(F.sum("nm"), F.lit(0)).cast("long").alias("n_models"),
        F.coalesce(F.sum(F.coalesce("usable", F.lit(0)) * F.coalesce("nm", F.lit(0))),
                   F.lit(0)).cast("long").alias("n_pairs"),
        F.coalesce(F.sum(F.when(F.col("mseg").isNull(), F.col("usable"))),
                   F.lit(0)).cast("long").alias("n_points_unmatched"),
        F.coalesce(F.sum(F.when(F.coalesce("usable", F.lit(0)) == 0, F.col("nm"))),
                   F.lit(0)).cast("long").alias("n_models_unmatched"),
    )


def validate_points(points: DataFrame, d: int = 8) -> DataFrame:
    """Points with ``reason`` = first failed check, NULL when valid."""
    x = F.col("x")
    reason = first_failure([
        ("null_segment", F.col("segment").isNull()),
        ("null_y", F.col("y").isNull()),
        ("null_x", x.isNull()),
        ("x_length", F.size(x) != d),
        ("null_element", F.exists(x, lambda v: v.isNull())),
        ("not_finite", F.isnan("y") | (F.abs("y") == F.lit(float("inf"))) | ~all_finite(x)),
    ])
    return points.withColumn("reason", reason)


def init_model(points: DataFrame) -> DataFrame:
    """One all-zero weight vector, one longer than the usual feature count."""
    return mode_length(points, "x").select(
        F.array_repeat(F.lit(0.0), F.col("d") + 1).alias("theta"))


def gradient_descent(points: DataFrame, params: DataFrame, steps: int = DEFAULT_STEPS,
                     rate: float = LEARNING_RATE) -> DataFrame:
    """Full-batch gradient steps per model; one row per (model, position).

    The weights stay a table from step to step, so neither the number of models
    nor their width is bound to the driver's memory.
    """
    models = stored(model_side(params))
    width = longest_model(models)
    pts = stored(usable_points(points).select("segment", "x", "y"))
    for _ in range(steps):
        pairs, _ = _pairs_and_width(pts, models.withColumnRenamed("model_segment", "segment"))
        sums = pairs.withColumn("__g", scale("x", F.col("r"))).groupBy("model_id") \
            .agg(F.count(F.lit(1)).alias("n"), *elementwise_sum_aggs("__g", width)) \
            .select("model_id", "n", assemble_sum(width, F.lit(width)).alias("g"))
        moved = F.zip_with("theta", F.slice("g", 1, F.size("theta")), lambda t, g: t - rate * g / F.col("n"))
        models = stored(models.join(sums, "model_id", "left").select(
            "model_id", "model_segment", F.when(F.col("n").isNull(), F.col("theta")).otherwise(moved).alias("theta")))
    return models.select("model_id", F.posexplode("theta").alias("pos", "theta"))


def minibatch_gradient(points: DataFrame, params: DataFrame, fraction: float = 0.1,
                       seed: int = 7) -> DataFrame:
    """Mean gradient per model over a seeded Bernoulli sample of usable pairs.

    Each pair's keep decision is a keyed hash of (seed, row content, number
    among equal rows, model), so the same rows give the same sample in any order
    and on any layout.
    """
    equal = points.groupBy(*points.columns).agg(F.count(F.lit(1)).alias("__n"))
    pts = equal.select("*", F.explode(F.sequence(F.lit(1), F.col("__n").cast("int"))).alias("__copy"))
    pairs, width = _pairs_and_width(pts, params)
    kept = pairs.where(uniform(seed, "minibatch", F.xxhash64(*points.columns), F.col("__copy"), F.col("model_id"))
                       < F.lit(fraction))
    tot = per_model_totals(kept, width)
    return tot.select("model_id", F.col("n_points").alias("n_sampled"),
                      F.transform("gradient", lambda g: g / F.col("n_points")).alias("gradient"))


_FIT_D = 8
_FIT_SCHEMA = "segment string, n_points bigint, w array<double>, b double"


def _solve_normal_equations(batches):
    """Least squares from per-segment sums of z z' and z y, z = (x, 1)."""
    k = _FIT_D + 1
    iu = np.triu_indices(k)
    for pdf in batches:
        out = []
        for rec in pdf.itertuples(index=False):
            zz = np.zeros((k, k))
            zz[iu] = np.asarray(rec.zz, dtype=float)
            zz = zz + np.triu(zz, 1).T
            zy = np.asarray(rec.zy, dtype=float)
            beta = np.linalg.lstsq(zz, zy, rcond=None)[0]
            out.append((rec.segment, int(rec.n_points), beta[:_FIT_D].tolist(), float(beta[-1])))
        yield pd.DataFrame(out, columns=["segment", "n_points", "w", "b"])


def segment_fit(points: DataFrame, min_points: int = _FIT_D + 1) -> DataFrame:
    """Least-squares linear model with intercept per segment.

    One pass aggregates the normal equations (45 + 9 sums per segment,
    partially aggregated before the shuffle); a tiny numpy step solves each
    segment; a second pass measures the mean squared error of the fit.
    """
    latest = latest_one(points, ["sample_id"], "ingested_at")
    # stored once: of two equally late rows, the fit and its error must see the same one
    pts = stored(latest.where(F.col("segment").isNotNull() & F.col("y").isNotNull()
                              & no_null_elements("x") & (F.size("x") == _FIT_D)).select("segment", "x", "y"))
    z = [F.get(F.col("x"), i) for i in range(_FIT_D)] + [F.lit(1.0)]
    k = _FIT_D + 1
    zz = [F.sum(z[i] * z[j]) for i in range(k) for j in range(i, k)]
    zy = [F.sum(z[i] * F.col("y")) for i in range(k)]
    stats = (pts.groupBy("segment")
                .agg(F.count(F.lit(1)).alias("n_points"), F.array(*zz).alias("zz"),
                     F.array(*zy).alias("zy"))
                .where(F.col("n_points") >= min_points))
    fits = stats.mapInPandas(_solve_normal_equations, _FIT_SCHEMA)
    pred = F.aggregate(F.zip_with("w", "x", lambda a, b: a * b), F.lit(0.0),
                       lambda s, v: s + v) + F.col("b")
    mse = (pts.join(fits.select(F.col("segment").alias("__seg"), "w", "b"),
                    F.col("segment") == F.col("__seg"))
              .groupBy("__seg").agg(F.avg((pred - F.col("y")) ** 2).alias("mse")))
    return fits.join(mse, fits["segment"] == mse["__seg"]).select("segment", "n_points", "w",
                                                                  "b", "mse")


def label_gradient(embeddings: DataFrame, d: int = 64) -> DataFrame:
    """Gradient of the zero start model summed per label over embeddings.

    Every label's start model is the same all-zero vector (d + 1 long), so it
    is attached as a constant; one scan and a partial aggregate per label.
    """
    emb = embeddings.where(F.col("label").isNotNull() & no_null_elements("embedding")
                           & (F.size("embedding") == d))
    pts = emb.select("label", F.col("embedding").cast(T.ArrayType(T.DoubleType())).alias("x"),
                     F.col("label").cast("double").alias("y"))
    pts = pts.withColumn("theta", F.array_repeat(F.lit(0.0), d + 1))
    pts = pts.withColumn("r", dot_prefix("theta", "x", d) - F.col("y"))
    agg = (pts.withColumn("__g", scale("x", F.col("r")))
              .groupBy("label")
              .agg(F.count(F.lit(1)).alias("n_points"), *elementwise_sum_aggs("__g", d)))
    return agg.select("label", "n_points", assemble_sum(d, F.lit(d)).alias("gradient"))


# --------------------------------------------------------------------------- jobs on a table folder

def _pp(spark, base):
    return read_table(spark, base, "lr_points"), read_table(spark, base, "lr_params")


def segment_predict_job(spark: SparkSession, base: str) -> DataFrame:
    return segment_predict(*_pp(spark, base))


def gradient_list_job(spark: SparkSession, base: str) -> DataFrame:
    return gradient_list(*_pp(spark, base))


def segment_gradient_job(spark: SparkSession, base: str) -> DataFrame:
    return segment_gradient(*_pp(spark, base))


def batch_gradient_job(spark: SparkSession, base: str) -> DataFrame:
    return batch_gradient(*_pp(spark, base))


def segment_loss_job(spark: SparkSession, base: str) -> DataFrame:
    return segment_loss(*_pp(spark, base))


def all_models_score_job(spark: SparkSession, base: str) -> DataFrame:
    return all_models_score(*_pp(spark, base))


def unmatched_points_job(spark: SparkSession, base: str) -> DataFrame:
    return unmatched_points(*_pp(spark, base))


def match_stats_job(spark: SparkSession, base: str) -> DataFrame:
    return match_stats(*_pp(spark, base))


def gradient_descent_job(spark: SparkSession, base: str) -> DataFrame:
    return gradient_descent(*_pp(spark, base))


def minibatch_gradient_job(spark: SparkSession, base: str) -> DataFrame:
    return minibatch_gradient(*_pp(spark, base))


def segment_fit_job(spark: SparkSession, base: str) -> DataFrame:
    return segment_fit(read_table(spark, base, "lr_points"))


def init_model_job(spark: SparkSession, base: str) -> DataFrame:
    return init_model(read_table(spark, base, "lr_points"))


def label_gradient_job(spark: SparkSession, base: str) -> DataFrame:
    return label_gradient(read_table(spark, base, "embeddings"))


def latest_points_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of each sample, written as the de-duplicated points table."""
    out = job_dir(spark, "lr_points_latest")
    latest_one(read_table(spark, base, "lr_points"), ["sample_id"], "ingested_at") \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def validate_points_job(spark: SparkSession, base: str) -> DataFrame:
    """Write clean points and the quarantine; return the quarantine."""
    out = job_dir(spark, "lr_points_validate")
    checked = validate_points(read_table(spark, base, "lr_points"))
    log.info("points by reason: %s", write_split(checked, "reason", f"{out}/clean", f"{out}/quarantine"))
    return spark.read.parquet(f"{out}/quarantine")


# --------------------------------------------------------------------------- equivalent SQL (DuckDB)

_USABLE = ("y IS NOT NULL AND x IS NOT NULL "
           "AND list_bool_and(list_transform(x, lambda v: v IS NOT NULL))")

SEGMENT_PREDICT_SQL = """
SELECT p.sample_id, m.model_id,
       list_sum(list_transform(range(1, len(p.x) + 1), lambda i: m.theta[i] * p.x[i])) AS prediction,
       p.y
FROM lr_points p JOIN lr_params m ON p.segment = m.segment
WHERE p.x IS NOT NULL AND list_bool_and(list_transform(p.x, lambda v: v IS NOT NULL))
  AND len(m.theta) >= len(p.x)
"""

GRADIENT_LIST_SQL = f"""
WITH pairs AS (
  SELECT p.sample_id, m.model_id, p.x,
         list_sum(list_transform(range(1, len(p.x) + 1), lambda i: m.theta[i] * p.x[i])) - p.y AS r
  FROM (SELECT * FROM lr_points WHERE {_USABLE}) p
  JOIN lr_params m ON p.segment = m.segment AND len(m.theta) >= len(p.x))
SELECT sample_id, model_id, list_transform(x, lambda v: v * r) AS gradient FROM pairs
"""

BATCH_GRADIENT_SQL = f"""
WITH pairs AS (
  SELECT m.model_id, m.segment, p.x,
         list_sum(list_transform(range(1, len(p.x) + 1), lambda i: m.theta[i] * p.x[i])) - p.y AS r
  FROM (SELECT * FROM lr_points WHERE {_USABLE}) p
  JOIN lr_params m ON p.segment = m.segment AND len(m.theta) >= len(p.x)),
elems AS (
  SELECT model_id, i, sum(r * x[i]) AS s
  FROM (SELECT model_id, r, x, unnest(range(1, len(x) + 1)) AS i FROM pairs)
  GROUP BY model_id, i),
grads AS (SELECT model_id, list(s ORDER BY i) AS gradient FROM elems GROUP BY model_id),
tot AS (SELECT model_id, any_value(segment) AS segment, count(*) AS n_points,
               sum(r * r) / 2.0 / count(*) AS loss FROM pairs GROUP BY model_id)
SELECT t.model_id, t.segment, t.n_points, g.gradient, t.loss
FROM tot t JOIN grads g USING (model_id)
"""

SEGMENT_LOSS_SQL = f"""
WITH cur AS (
  SELECT DISTINCT p.* FROM lr_points p
  JOIN (SELECT sample_id, max(ingested_at) AS t FROM lr_points GROUP BY sample_id) l
    ON p.sample_id = l.sample_id AND p.ingested_at = l.t),
pairs AS (
  SELECT m.model_id,
         list_sum(list_transform(range(1, len(p.x) + 1), lambda i: m.theta[i] * p.x[i])) - p.y AS r
  FROM (SELECT * FROM cur WHERE {_USABLE}) p
  JOIN lr_params m ON p.segment = m.segment AND len(m.theta) >= len(p.x)),
agg AS (SELECT model_id, count(*) AS n, avg(r * r) AS mse FROM pairs GROUP BY model_id)
SELECT m.model_id, m.segment, coalesce(a.n, 0) AS n_points, a.mse
FROM lr_params m LEFT JOIN agg a USING (model_id)
"""

ALL_MODELS_SCORE_SQL = """
SELECT p.sample_id, m.model_id,
       list_sum(list_transform(range(1, len(p.x) + 1), lambda i: m.theta[i] * p.x[i])) AS prediction,
       list_sum(list_transform(range(1, len(p.x) + 1), lambda i: m.theta[i] * p.x[i])) - p.y AS residual
FROM lr_points p JOIN lr_params m ON len(m.theta) >= len(p.x)
WHERE p.x IS NOT NULL AND list_bool_and(list_transform(p.x, lambda v: v IS NOT NULL))
"""

UNMATCHED_POINTS_SQL = """
WITH seg AS (SELECT segment, max(len(theta)) AS maxlen FROM lr_params GROUP BY segment)
SELECT p.*, CASE WHEN p.segment IS NULL THEN 'no_segment'
                 WHEN s.segment IS NULL THEN 'no_model'
                 ELSE 'short_theta' END AS reason
FROM lr_points p LEFT JOIN seg s ON p.segment = s.segment
WHERE p.segment IS NULL OR s.segment IS NULL OR (p.x IS NOT NULL AND len(p.x) > s.maxlen)
"""

MATCH_STATS_SQL = f"""
WITH u AS (SELECT * FROM lr_points WHERE {_USABLE})
SELECT (SELECT count(*) FROM lr_points) AS n_points,
       (SELECT count(*) FROM lr_points) - (SELECT count(*) FROM u) AS n_skipped,
       (SELECT count(*) FROM lr_params) AS n_models,
       (SELECT count(*) FROM u JOIN lr_params m ON u.segment = m.segment) AS n_pairs,
       (SELECT count(*) FROM u WHERE NOT EXISTS
          (SELECT 1 FROM lr_params m WHERE m.segment = u.segment)) AS n_points_unmatched,
       (SELECT count(*) FROM lr_params m WHERE NOT EXISTS
          (SELECT 1 FROM u WHERE u.segment = m.segment)) AS n_models_unmatched
"""

VALIDATE_POINTS_SQL = """
SELECT * FROM (
  SELECT p.*, CASE
    WHEN segment IS NULL THEN 'null_segment'
    WHEN y IS NULL THEN 'null_y'
    WHEN x IS NULL THEN 'null_x'
    WHEN len(x) <> 8 THEN 'x_length'
    WHEN NOT list_bool_and(list_transform(x, lambda v: v IS NOT NULL)) THEN 'null_element'
    WHEN NOT isfinite(y) OR NOT list_bool_and(list_transform(x, lambda v: isfinite(v))) THEN 'not_finite'
  END AS reason FROM lr_points p)
WHERE reason IS NOT NULL
"""

INIT_MODEL_SQL = """
WITH m AS (SELECT len(x) AS d, count(*) AS n FROM lr_points WHERE x IS NOT NULL GROUP BY 1
           ORDER BY n DESC, d DESC LIMIT 1)
SELECT list_transform(range(d + 1), lambda i: 0.0::DOUBLE) AS theta FROM m
"""

LABEL_GRADIENT_SQL = """
WITH e AS (SELECT label, embedding::DOUBLE[] AS x, label::DOUBLE AS y FROM embeddings
           WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 64
             AND list_bool_and(list_transform(embedding, lambda v: v IS NOT NULL))),
el AS (SELECT label, i, sum((0.0 - y) * x[i]) AS s
       FROM (SELECT label, x, y, unnest(range(1, 65)) AS i FROM e) GROUP BY label, i)
SELECT label, (SELECT count(*) FROM e WHERE e.label = el2.label) AS n_points, gradient
FROM (SELECT label, list(s ORDER BY i) AS gradient FROM el GROUP BY label) el2
"""

SEGMENT_GRADIENT_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS rid, * FROM lr_points WHERE {_USABLE}),
pairs AS (
  SELECT p.rid, p.sample_id, p.segment, p.x,
         list_sum(list_transform(range(1, len(p.x) + 1), lambda i: m.theta[i] * p.x[i])) - p.y AS r
  FROM p JOIN lr_params m ON p.segment = m.segment AND len(m.theta) >= len(p.x)),
el AS (SELECT rid, i, sum(r * x[i]) AS s
       FROM (SELECT rid, r, x, unnest(range(1, len(x) + 1)) AS i FROM pairs) GROUP BY rid, i),
g AS (SELECT rid, list(s ORDER BY i) AS gradient FROM el GROUP BY rid),
n AS (SELECT rid, any_value(sample_id) AS sample_id, any_value(segment) AS segment,
             count(*)::INTEGER AS n_models FROM pairs GROUP BY rid)
SELECT sample_id, segment, n_models, gradient FROM n JOIN g USING (rid)
"""
