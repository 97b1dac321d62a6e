"""Split rows into a clean table and a quarantine with a reason per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first failed check, NULL when all pass.

    ``checks`` are (reason, failed-condition) pairs in the order they apply.
    A NULL condition counts as passed.
    """
    expr = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def write_split(df: DataFrame, reason_col: str, clean_path: str, quarantine_path: str,
                clean_cols: Sequence[str] | None = None) -> dict[str, int]:
    """Write clean rows and quarantined rows in one pass over ``df``.

    The frame is persisted for the two writes and the count report, which
    reads the written quarantine instead of recomputing the checks.
    Returns counts per reason plus ``valid``.
    """
    df = df.persist()
    try:
        clean = df.where(F.col(reason_col).isNull())
        clean = clean.select(*clean_cols) if clean_cols else clean.drop(reason_col)
        clean.write.mode("overwrite").parquet(clean_path)
        df.where(F.col(reason_col).isNotNull()).write.mode("overwrite").parquet(quarantine_path)
        spark = df.sparkSession
        report = {r["reason"]: r["n"] for r in
                  spark.read.parquet(quarantine_path).groupBy(F.col(reason_col).alias("reason"))
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
        report["valid"] = spark.read.parquet(clean_path).count()
        return report
    finally:
        df.unpersist()
