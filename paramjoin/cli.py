"""Command line: the regression workload over labelled-point text files.

    python -m paramjoin lr <local|global> PATH [--features D] [--out DIR]
    python -m paramjoin generate_lr_data N PATH [--features D] [--seed S]
    python -m paramjoin mllib_lr PATH [--features D]
    python -m paramjoin lr_read_time PATH [--features D]

``lr`` joins every valid line of PATH (text, one 'id|f1,...,fd|y' per
line) to an all-zero start model and computes each point's squared-loss
gradient; ``local`` ships the model to every task (broadcast), ``global``
shuffles both sides by key. ``generate_lr_data`` writes N synthetic lines,
``mllib_lr`` runs one full-batch gradient step from zero weights, and
``lr_read_time`` times scan, parse and count. Each prints its row counts
and elapsed seconds; ``--out`` writes the gradients as parquet.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.functions.arrays import dot_prefix, scale
from paramjoin.operators.model_join import model_join
from paramjoin.plans import text_lines
from paramjoin.sources.text_points import (DEFAULT_FEATURES, generate_points, parse_lines,
                                           points_to_text)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with the file they came from and a number that ascends within each file."""
    raw = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file_name"))
    return raw.select("file_name", F.monotonically_increasing_id().alias("line_no"), "value")


def lr_gradients(lines: DataFrame, strategy: str, d: int) -> DataFrame:
    """Per valid line: its gradient under the zero start model.

    ``local`` ships the model to every task. ``global`` shuffles points and
    model by key: every point meets the one model, so the model has a copy for
    each of the keys over which the points are spread.
    """
    spark = lines.sparkSession
    pts = parse_lines(lines, d).where(F.col("reason").isNull()).select("file_name", "line_no", "id", "x", "y")
    start = spark.range(1).select(F.array_repeat(F.lit(0.0), d + 1).alias("theta"))
    if strategy == "local":
        pairs = model_join(pts, start, strategy="broadcast")
    else:
        keys = int(spark.conf.get("spark.sql.shuffle.partitions"))
        copies = start.select("theta", F.explode(F.sequence(F.lit(0), F.lit(keys - 1))).alias("copy"))
        pairs = model_join(pts, copies, data_key=F.pmod(F.xxhash64("file_name", "line_no"), F.lit(keys)).cast("int"),
                           model_key="copy", strategy="shuffle")
    r = dot_prefix("theta", "x", d + 1) - F.col("y")
    return pairs.select("file_name", "line_no", "id", scale("x", r).alias("gradient"))


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="paramjoin")
    sub = ap.add_subparsers(dest="cmd", required=True)
    lr = sub.add_parser("lr")
    lr.add_argument("method", choices=["local", "global"])
    lr.add_argument("path")
    lr.add_argument("--out")
    gen = sub.add_parser("generate_lr_data")
    gen.add_argument("n", type=int)
    gen.add_argument("path")
    gen.add_argument("--seed", type=int, default=42)
    for name in ("mllib_lr", "lr_read_time"):
        sub.add_parser(name).add_argument("path")
    for p in sub.choices.values():
        p.add_argument("--features", type=int, default=DEFAULT_FEATURES)
    args = ap.parse_args(argv)

    spark = SparkSession.builder.appName(f"paramjoin {args.cmd}").getOrCreate()
    t0 = time.perf_counter()
    d = args.features
    if args.cmd == "lr":
        grads = lr_gradients(read_lines(spark, args.path), args.method, d)
        if args.out:
            grads.write.mode("errorifexists").parquet(args.out)
            n = spark.read.parquet(args.out).count()
        else:
            n = grads.count()
        print(f"points with a gradient: {n}")
    elif args.cmd == "generate_lr_data":
        pts = generate_points(spark, args.n, d, args.seed)
        pts.select(points_to_text("id").alias("value")).write.mode("errorifexists").text(args.path)
        print(f"lines written: {args.n}")
    elif args.cmd == "mllib_lr":
        for r in text_lines.one_step_fit(read_lines(spark, args.path), d).orderBy("j").collect():
            print(f"w[{r['j']}] = {r['w']!r}")
    else:
        r = text_lines.scan_count(read_lines(spark, args.path), d).first()
        print(f"lines: {r['n_lines']}  valid: {r['n_valid']}  invalid: {r['n_invalid']}")
    print(f"seconds: {time.perf_counter() - t0:.3f}")
    return 0
