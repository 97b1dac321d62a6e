"""Count, mean and scatter matrix of the vectors of each group, at any width.

Every task centres its vectors batch by batch before it multiplies them and
merges the results pairwise, so large means don't cost digits, and one row per
task and group leaves it. Those rows are merged in two levels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks whose results are merged together first.
MERGED = 64

Moments = tuple[int, np.ndarray, np.ndarray]


def merge(a: Moments, b: Moments) -> Moments:
    """Moments of two sets of vectors together."""
    n, apart = a[0] + b[0], b[1] - a[1]
    return n, a[1] + apart * (b[0] / n), a[2] + b[2] + np.outer(apart, apart) * (a[0] * b[0] / n)


def _record(keys: list, found: list[Moments], kind: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch([pa.array(keys, kind), pa.array([m[0] for m in found], pa.int64()),
                            pa.array([m[1] for m in found], pa.list_(pa.float64())),
                            pa.array([m[2].ravel() for m in found], pa.list_(pa.float64()))], names=["key", "n", "mean", "scatter"])


def _per_task(d: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[object, Moments] = {}
        kind = None
        for batch in batches:
            kind = batch.column(0).type
            coded = batch.column(0).dictionary_encode("encode")
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, d)
            for i, key in enumerate(coded.dictionary.to_pylist()):
                own = x[coded.indices.to_numpy() == i]
                mean = own.mean(axis=0)
                new = len(own), mean, (own - mean).T @ (own - mean)
                found[key] = merge(found[key], new) if key in found else new
        if found:
            yield _record(list(found), list(found.values()), kind)
    return run


def _merged(rows: pa.Table) -> pa.Table:
    total = None
    for n, mean, scatter in zip(rows["n"].to_pylist(), rows["mean"], rows["scatter"]):
        mean = mean.values.to_numpy()
        new = n, mean, scatter.values.to_numpy().reshape(len(mean), -1)
        total = merge(total, new) if total else new
    return pa.Table.from_batches([_record([rows["key"][0].as_py()], [total], rows["key"].type)])


def group_moments(rows: DataFrame, key: str, vector: str, d: int) -> DataFrame:
    """(key, n, mean, scatter): per value of ``key``, null included, the number of vectors, their mean and the
    sum of (x - mean)(x - mean)' as rows. ``vector`` must hold d numbers in every row."""
    kind = rows.schema[key].dataType.simpleString()
    schema = f"key {kind}, n bigint, mean array<double>, scatter array<double>"
    parts = rows.select(F.col(key).alias("key"), F.col(vector).alias("x")).mapInArrow(_per_task(d), schema)
    level = F.floor(F.spark_partition_id() / MERGED)
    found = parts.withColumn("level", level).groupBy("key", "level").applyInArrow(_merged, schema).groupBy("key").applyInArrow(_merged, schema)
    lines = F.transform(F.sequence(F.lit(0), F.lit(d - 1)), lambda i: F.slice("scatter", i * d + 1, d))
    return found.select(F.col("key").alias(key), "n", "mean", lines.alias("scatter"))
