"""The smallest value of each group, also where one group holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group's rows are dealt over this many pieces: one for each bit of a long.
PIECES = 64


def with_smallest(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """`rows` with the smallest `value` of their `key` as column `name`.

    The smallest values are combined before the shuffle. Each returns to every
    piece that holds rows of its key, never to more pieces than the key has
    rows, so that no task joins a whole group. Rows without a key or value go.
    """
    dealt = rows.withColumn("piece", F.pmod(F.xxhash64(value), F.lit(PIECES)).cast("int"))
    least = dealt.groupBy(key).agg(F.min(value).alias(name), F.expr("bit_or(shiftleft(1L, piece))").alias("held"))
    held = F.filter(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda p: F.getbit("held", p) == 1)
    return dealt.join(least.select(key, name, F.explode(held).alias("piece")), [key, "piece"]).drop("piece")
