"""Latest version per key: fold exact repeats and late corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_one(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: a row with the greatest ``version`` (ties: any one).

    A single hash aggregate with ``max_by``; Spark combines map-side, so exact
    repeats and stale versions shrink before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(*keys)
              .agg(F.max_by(packed, F.col(version)).alias("__row"))
              .select(*keys, *[F.col("__row")[c].alias(c) for c in others]))


def latest_all(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """All distinct rows that carry the greatest ``version`` of their key.

    The window and the de-duplication share one hash partitioning on the key.
    """
    w = Window.partitionBy(*keys)
    return (df.withColumn("__top", F.max(version).over(w))
              .where(F.col(version) == F.col("__top"))
              .drop("__top")
              .dropDuplicates())
