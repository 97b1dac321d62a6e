"""How well published regression weights do: in force day by day, and against every earlier version.

Weights are published as changes; a field that a change leaves out stays as it
was. :func:`published_error` scores each point with the weights in force when it
was observed. The history is cut by hours: each model's state at the start of an
hour comes from the last change before it, and points meet only the changes of
their own hour. So neither a model with very many changes nor a segment with
very many points gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paramjoin.functions.arrays import all_finite, dot_prefix, no_null_elements
from paramjoin.operators.latest import latest_all
from paramjoin.plans.linreg import usable_points
from paramjoin.sources.tables import read_table

FEATURES = 8
#: Stands before every change: the time of the starting table's weights.
START = "1900-01-01 00:00:00"


def _changes(params: DataFrame, updates: DataFrame) -> DataFrame:
    """The starting table as first changes, and all later ones: (model_id, segment, theta, at)."""
    fields = ["model_id", "segment", "theta"]
    return params.select(*fields, F.lit(START).cast("timestamp_ntz").alias("at")).unionAll(updates.select(*fields, F.col("updated_at").alias("at")))


def _hour(at: str):
    return F.date_trunc("hour", at).cast("timestamp_ntz")


def _last_set(field: str):
    """The newest value of a field that is set, with its time."""
    return F.max(F.when(F.col(field).isNotNull(), F.struct("at", field)))


def in_force(params: DataFrame, updates: DataFrame, first, last) -> DataFrame:
    """(model_id, segment, theta, hour, begin, end): what each model uses from ``begin`` until before
    ``end``, cut at full hours from ``first`` to ``last``; the last period of an hour has no end."""
    changes, hour = _changes(params, updates).withColumn("hour", _hour("at")), F.expr("interval 1 hour")
    by_hour = Window.partitionBy("model_id").orderBy("hour")
    so_far = by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = changes.groupBy("model_id", "hour").agg(_last_set("segment").alias("s"), _last_set("theta").alias("t")).select(
        "model_id", F.last("s.segment", True).over(so_far).alias("segment"), F.last("t.theta", True).over(so_far).alias("theta"),
        F.greatest(F.col("hour") + hour, F.lit(first)).alias("from"),
        F.least(F.coalesce(F.lead("hour").over(by_hour), F.lit(last)), F.lit(last)).alias("upto"))
    starts = states.where(F.col("from") <= F.col("upto")).select(
        "model_id", "segment", "theta", F.explode(F.sequence("from", "upto", hour)).alias("hour")).withColumn("at", F.col("hour"))
    inside = changes.where(F.col("hour").between(F.lit(first), F.lit(last))).select(*starts.columns, F.lit(1).alias("turn"))
    within = Window.partitionBy("model_id", "hour").orderBy("at", "turn")
    kept = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return starts.withColumn("turn", F.lit(0)).unionAll(inside).select(
        "model_id", F.last("segment", True).over(kept).alias("segment"), F.last("theta", True).over(kept).alias("theta"),
        "hour", F.col("at").alias("begin"), F.lead("at").over(within).alias("end"))


def published_error(points: DataFrame, params: DataFrame, updates: DataFrame) -> DataFrame:
    """(model_id, day, n_points, mse): each day's error of the weights that were in force when its points were observed.

    The newest version of each point counts. A point meets every model that
    served exactly its segment then and had enough weights. Later changes never
    alter earlier days.
    """
    current = usable_points(latest_all(points, ["sample_id"], "ingested_at")).where("observed_at is not null") \
        .select("sample_id", F.col("segment").alias("own"), "x", "y", "observed_at", _hour("observed_at").alias("hour"))
    span = points.agg(F.min(_hour("observed_at")), F.max(_hour("observed_at"))).first()
    first, last = (F.lit(v and v.isoformat(" ")).cast("timestamp_ntz") for v in span)
    periods = in_force(params, updates, first, last).where("segment is not null and theta is not null")
    met = current.join(periods, (periods["hour"] == current["hour"]) & (F.col("own") == F.col("segment"))
                       & (F.col("begin") <= F.col("observed_at")) & (F.col("end").isNull() | (F.col("observed_at") < F.col("end")))
                       & (F.size("theta") >= F.size("x")))
    error = dot_prefix("theta", "x") - F.col("y")
    return met.select("model_id", F.to_date("observed_at").alias("day"), error.alias("error")).groupBy("model_id", "day") \
        .agg(F.count("*").alias("n_points"), F.avg(F.col("error") * F.col("error")).alias("mse"))


def rollback_check(points: DataFrame, params: DataFrame, updates: DataFrame, d: int = FEATURES) -> DataFrame:
    """(model_id, segment, n_points, current_mse, best_mse, best_updated_at): would an earlier version do better today?

    Versions never meet points: a segment's summed products of features and
    labels give the error of any number of weight vectors.
    """
    changes = _changes(params, updates)
    segments = changes.groupBy("model_id").agg(_last_set("segment")["segment"].alias("segment"))
    versions = changes.where((F.size("theta") >= d) & no_null_elements("theta") & all_finite("theta"))
    good = F.col("y").isNotNull() & all_finite(F.array("y")) & (F.size("x") == d) & no_null_elements("x") & all_finite("x")
    current = latest_all(points, ["sample_id"], "ingested_at").where(good)
    cells = [F.get("x", i) for i in range(d)] + [F.col("y")]
    pairs = [(i, j) for i in range(d + 1) for j in range(i, d + 1)]
    sums = current.groupBy("segment").agg(F.count("*").alias("n_points"), *(F.avg(cells[i] * cells[j]).alias(f"m{i}_{j}") for i, j in pairs))
    v = [F.get("theta", i) for i in range(d)] + [F.lit(-1.0)]
    mse = sum((v[i] * v[j] * F.col(f"m{i}_{j}") * (1 if i == j else 2) for i, j in pairs), F.lit(0.0))
    scored = versions.drop("segment").join(segments, "model_id").join(sums, "segment").select(
        "model_id", "segment", "n_points", "at", F.greatest(mse, F.lit(0.0)).alias("mse"))
    best = F.min(F.struct("mse", "at"))
    return scored.groupBy("model_id", "segment", "n_points").agg(F.max_by("mse", "at").alias("current_mse"), best.alias("best")).select(
        "model_id", "segment", "n_points", "current_mse", F.col("best.mse").alias("best_mse"),
        F.when(F.col("best.at") > F.lit(START).cast("timestamp_ntz"), F.col("best.at")).alias("best_updated_at"))


def _tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, base, name) for name in ("lr_points", "lr_params", "lr_updates"))


def published_error_job(spark: SparkSession, base: str) -> DataFrame:
    return published_error(*_tables(spark, base))


def rollback_check_job(spark: SparkSession, base: str) -> DataFrame:
    return rollback_check(*_tables(spark, base))


# --------------------------------------------------------------------------- equivalent SQL (DuckDB)

_CURRENT_POINTS = """
WITH pts AS (SELECT DISTINCT * FROM lr_points p
             WHERE ingested_at = (SELECT max(ingested_at) FROM lr_points q WHERE q.sample_id = p.sample_id)),
changes AS (SELECT model_id, segment, theta, TIMESTAMP '1900-01-01' AS since FROM lr_params
            UNION ALL SELECT model_id, segment, theta, updated_at FROM lr_updates)"""

PUBLISHED_ERROR_SQL = _CURRENT_POINTS + """,
times AS (SELECT DISTINCT model_id, since FROM changes),
periods AS (
  SELECT t.model_id, t.since, lead(t.since) OVER (PARTITION BY t.model_id ORDER BY t.since) AS upto,
         last_value(s.segment IGNORE NULLS) OVER w AS segment, last_value(h.theta IGNORE NULLS) OVER w AS theta
  FROM times t
  LEFT JOIN (SELECT model_id, since, max(segment) AS segment FROM changes GROUP BY ALL) s USING (model_id, since)
  LEFT JOIN (SELECT model_id, since, max(theta) AS theta FROM changes GROUP BY ALL) h USING (model_id, since)
  WINDOW w AS (PARTITION BY t.model_id ORDER BY t.since)),
pairs AS (
  SELECT f.model_id, p.observed_at::DATE AS day,
         list_sum(list_transform(range(1, len(p.x) + 1), lambda i: f.theta[i] * p.x[i])) - p.y AS e
  FROM pts p JOIN periods f ON p.segment = f.segment AND p.observed_at >= f.since
       AND (f.upto IS NULL OR p.observed_at < f.upto) AND len(f.theta) >= len(p.x)
  WHERE p.y IS NOT NULL AND p.x IS NOT NULL AND list_bool_and(list_transform(p.x, lambda v: v IS NOT NULL)))
SELECT model_id, day, count(*) AS n_points, avg(e * e) AS mse FROM pairs GROUP BY model_id, day
"""

ROLLBACK_CHECK_SQL = _CURRENT_POINTS + """,
served AS (SELECT model_id, arg_max(segment, since) FILTER (WHERE segment IS NOT NULL) AS segment FROM changes GROUP BY model_id),
good AS (SELECT * FROM pts WHERE len(x) = 8 AND isfinite(y) AND list_bool_and(list_transform(x, lambda v: v IS NOT NULL AND isfinite(v)))),
scored AS (
  SELECT c.model_id, s.segment, c.since, count(*) AS n,
         avg(pow(list_sum(list_transform(range(1, 9), lambda i: c.theta[i] * p.x[i])) - p.y, 2)) AS mse
  FROM (SELECT model_id, since, max(theta) AS theta FROM changes WHERE len(theta) >= 8
          AND list_bool_and(list_transform(theta, lambda v: v IS NOT NULL AND isfinite(v))) GROUP BY model_id, since) c
  JOIN served s USING (model_id) JOIN good p ON p.segment = s.segment
  GROUP BY c.model_id, s.segment, c.since)
SELECT model_id, segment, any_value(n) AS n_points, arg_max(mse, since) AS current_mse, min(mse) AS best_mse,
       nullif(arg_min(since, mse), TIMESTAMP '1900-01-01') AS best_updated_at
FROM scored GROUP BY model_id, segment
"""
