"""Dense, 0-based row ids in a given order, without a single-partition window.

The rows are range-partitioned and sorted on the order columns, written to
the checkpoint folder (so both passes below see one fixed layout, also after
an executor loss), numbered within each partition, and shifted by the row
count of all earlier partitions. Only the per-partition counts (one row per
partition) are broadcast. A hot value of the leading order column is split
across partitions by the range bounds, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def dense_index(df: DataFrame, order_cols: Sequence[str], id_col: str = "row_id",
                num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``id_col`` = the 0-based position of each row in the order.

    The order columns should form a unique key; ties get distinct ids in an
    unspecified order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from paramjoin.session import checkpoint_root
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("__mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("__mid"), 33)
    counts = ranged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part")
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("__n")).alias("__offset"))
    return (ranged.withColumn("__part", part)
                  .join(F.broadcast(offsets), "__part")
                  .withColumn(id_col, F.col("__offset") + (F.col("__mid").bitwiseAND(F.lit(_LOW_BITS))))
                  .drop("__part", "__offset", "__mid"))
