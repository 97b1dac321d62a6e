"""Jobs over labelled points kept as text lines: ingest, quarantine, count,
seed ids, per-line gradients, the one-step comparison fit, and writing or
generating text lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.functions.arrays import (assemble_sum, dot_prefix, elementwise_sum_aggs, mode_length,
                                        no_null_elements, scale)
from paramjoin.operators.model_join import model_join
from paramjoin.operators.seeding import dense_index
from paramjoin.session import job_dir, stored
from paramjoin.sources.tables import read_table
from paramjoin.sources.text_points import (DEFAULT_FEATURES, generate_points, parse_lines,
                                           points_to_text)

log = logging.getLogger(__name__)
POINT_COLS = ["file_name", "line_no", "id", "x", "y"]


def ingest_lines(lines: DataFrame, points_path: str, quarantine_path: str,
                 d: int = DEFAULT_FEATURES) -> dict[str, int]:
    """Validate and parse lines; write parsed points and the quarantine.

    The parse runs once: the parsed frame is persisted for both writes.
    Returns the number of valid and invalid lines.
    """
    parsed = parse_lines(lines, d).persist()
    try:
        parsed.where(F.col("reason").isNull()).select(*POINT_COLS) \
              .write.mode("overwrite").parquet(points_path)
        parsed.where(F.col("reason").isNotNull()) \
              .select("file_name", "line_no", "value", "reason") \
              .write.mode("overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()
    spark = lines.sparkSession
    return {"valid": spark.read.parquet(points_path).count(),
            "invalid": spark.read.parquet(quarantine_path).count()}


def quarantine_lines(lines: DataFrame, d: int = DEFAULT_FEATURES) -> DataFrame:
    return (parse_lines(lines, d).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "value", "reason"))


def scan_count(lines: DataFrame, d: int = DEFAULT_FEATURES) -> DataFrame:
    """One row: lines, valid lines, invalid lines (single pass)."""
    return count_parsed(parse_lines(lines, d))


def count_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.agg(F.count(F.lit(1)).alias("n_lines"),
                      F.count("id").alias("n_valid")) \
                 .withColumn("n_invalid", F.col("n_lines") - F.col("n_valid"))


def text_gradient(lines: DataFrame, params: DataFrame, d: int = DEFAULT_FEATURES) -> DataFrame:
    """Per valid line: gradient under the 'global' start model, which every point meets."""
    pts = parse_lines(lines, d).where(F.col("reason").isNull()).select(*POINT_COLS)
    start = params.where(F.col("segment") == "global").select("theta")
    pairs = model_join(pts, start, strategy="broadcast")
    r = dot_prefix("theta", "x", d) - F.col("y")
    return pairs.select("file_name", "line_no", "id",
                        F.slice(scale("x", r), 1, d).alias("gradient"))


def one_step_fit(lines: DataFrame, d: int = DEFAULT_FEATURES) -> DataFrame:
    """One full-batch gradient step of size 1 from zero weights on mean squared
    loss: w_j = mean(y * x_j). One aggregate over the parsed lines."""
    pts = parse_lines(lines, d).where(F.col("reason").isNull())
    sums = (pts.withColumn("__g", scale("x", "y")).groupBy(F.lit(1))
               .agg(F.count(F.lit(1)).alias("n"), *elementwise_sum_aggs("__g", d)))
    w = F.transform(assemble_sum(d, F.lit(d)), lambda s: s / F.col("n"))
    return sums.select(F.posexplode(w).alias("j", "w")) \
               .select(F.col("j").cast("int"), "w")


def seed_line_ids(lines: DataFrame) -> DataFrame:
    """Dense 0-based row id in (file_name, line_no) order, for every line."""
    return dense_index(lines.select("file_name", "line_no"), ["file_name", "line_no"], "row_id")


def points_as_text(points: DataFrame) -> DataFrame:
    """Complete typed points as text lines (sample_id, value)."""
    ok = points.where(no_null_elements("x") & F.col("y").isNotNull())
    return ok.select("sample_id", points_to_text("sample_id").alias("value"))


# --------------------------------------------------------------------------- jobs on a table folder

def ingest_job(spark: SparkSession, base: str) -> DataFrame:
    out = job_dir(spark, "lr_lines_ingest")
    log.info("lines: %s", ingest_lines(read_table(spark, base, "lr_lines"), f"{out}/points", f"{out}/quarantine"))
    return spark.read.parquet(f"{out}/points")


def quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    return quarantine_lines(read_table(spark, base, "lr_lines"))


def scan_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Parse every line once, keep the result as a table, and count from it."""
    parsed = stored(parse_lines(read_table(spark, base, "lr_lines")).select(*POINT_COLS, "reason"), "lr_lines_parsed")
    return count_parsed(parsed)


def text_gradient_job(spark: SparkSession, base: str) -> DataFrame:
    found = stored(text_gradient(read_table(spark, base, "lr_lines"), read_table(spark, base, "lr_params")), "lr_text_gradient")
    log.info("gradients: %d", found.count())
    return found


def one_step_fit_job(spark: SparkSession, base: str) -> DataFrame:
    return one_step_fit(read_table(spark, base, "lr_lines"))


def seed_line_ids_job(spark: SparkSession, base: str) -> DataFrame:
    return seed_line_ids(read_table(spark, base, "lr_lines"))


def points_to_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Write complete typed points as text files; return (sample_id, value)."""
    out = job_dir(spark, "lr_points_to_text")
    lines = points_as_text(read_table(spark, base, "lr_points")).persist()
    try:
        lines.select("value").write.mode("overwrite").text(f"{out}/text")
        lines.write.mode("overwrite").parquet(f"{out}/table")
    finally:
        lines.unpersist()
    return spark.read.parquet(f"{out}/table")


def generate_lines_job(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Synthetic text lines sized like lr_points: n = distinct sample ids,
    d = most frequent feature count. Written as text files."""
    pts = read_table(spark, base, "lr_points")
    n = pts.agg(F.countDistinct("sample_id")).first()[0]
    d = mode_length(pts, "x").first()[0]
    gen = generate_points(spark, int(n), int(d), seed)
    lines = gen.select("id", points_to_text("id").alias("value"))
    out = job_dir(spark, "generate_lr_lines")
    lines.select("value").write.mode("overwrite").text(f"{out}/text")
    return lines


# --------------------------------------------------------------------------- equivalent SQL (DuckDB)

_LINE_RULE = r"""
WITH s AS (SELECT file_name, line_no, value, string_split(coalesce(value, ''), '|') AS f FROM lr_lines),
t AS (SELECT *, string_split(f[2], ',') AS toks FROM s WHERE len(f) >= 3),
v AS (
  SELECT file_name, line_no, value, f, toks FROM t
  WHERE regexp_full_match(trim(f[1], ' '), '[0-9]+')
    AND TRY_CAST(trim(f[1], ' ') AS BIGINT) IS NOT NULL
    AND len(toks) = 16
    AND list_bool_and(list_transform(toks, lambda x: regexp_full_match(trim(x, ' '),
        '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
    AND regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
"""

INGEST_SQL = _LINE_RULE + """
SELECT file_name, line_no, CAST(trim(f[1], ' ') AS BIGINT) AS id,
       list_transform(toks, lambda x: CAST(trim(x, ' ') AS DOUBLE)) AS x,
       CAST(trim(f[3], ' ') AS DOUBLE) AS y
FROM v
"""

SCAN_COUNT_SQL = _LINE_RULE + """
SELECT (SELECT count(*) FROM lr_lines) AS n_lines, (SELECT count(*) FROM v) AS n_valid,
       (SELECT count(*) FROM lr_lines) - (SELECT count(*) FROM v) AS n_invalid
"""

TEXT_GRADIENT_SQL = _LINE_RULE + """,
p AS (SELECT file_name, line_no, CAST(trim(f[1], ' ') AS BIGINT) AS id,
             list_transform(toks, lambda x: CAST(trim(x, ' ') AS DOUBLE)) AS x,
             CAST(trim(f[3], ' ') AS DOUBLE) AS y FROM v),
pr AS (SELECT p.*, list_sum(list_transform(range(1, 17), lambda i: m.theta[i] * p.x[i])) - p.y AS r
       FROM p JOIN (SELECT theta FROM lr_params WHERE segment = 'global') m ON TRUE)
SELECT file_name, line_no, id, list_transform(x, lambda v: v * r) AS gradient FROM pr
"""

ONE_STEP_FIT_SQL = _LINE_RULE + """,
p AS (SELECT list_transform(toks, lambda x: CAST(trim(x, ' ') AS DOUBLE)) AS x,
             CAST(trim(f[3], ' ') AS DOUBLE) AS y FROM v)
SELECT (j - 1)::INTEGER AS j, sum(y * x[j]) / count(*) AS w
FROM (SELECT x, y, unnest(range(1, 17)) AS j FROM p) GROUP BY j
"""

SEED_LINE_IDS_SQL = """
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) - 1 AS row_id
FROM lr_lines
"""
