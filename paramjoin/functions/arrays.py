"""Vector arithmetic on array columns, kept JVM-side.

Two forms are offered. The higher-order forms (``transform``/``aggregate``)
work for any length. The ``width`` forms unroll a known maximum length of up
to UNROLLED_WIDTH into plain element accesses, which whole-stage code
generation compiles; beyond it the plan's size no longer depends on the width.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNROLLED_WIDTH = 64


def col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def no_null_elements(arr) -> Column:
    """True when the array is non-null and holds no NULL element."""
    arr = col(arr)
    return arr.isNotNull() & ~F.exists(arr, lambda v: v.isNull())


def all_finite(arr) -> Column:
    arr = col(arr)
    return F.forall(arr, lambda v: ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))


def dot_prefix(theta, x, width: int | None = None) -> Column:
    """sum over i < size(x) of theta[i] * x[i]; extra theta elements are ignored.

    With a ``width`` up to UNROLLED_WIDTH the sum is unrolled over positions
    0..width-1 (positions past size(x) add 0), summed left to right.
    """
    theta, x = col(theta), col(x)
    if width is None or width > UNROLLED_WIDTH:
        prods = F.zip_with(F.slice(theta, 1, F.size(x)), x, lambda a, b: a * b)
        return F.aggregate(prods, F.lit(0.0), lambda s, v: s + v)
    n = F.size(x)
    acc = F.lit(0.0)
    for i in range(width):
        acc = acc + F.when(F.lit(i) < n, F.get(theta, i) * F.get(x, i)).otherwise(F.lit(0.0))
    return acc


def scale(x, r) -> Column:
    """Elementwise x * r. The one-element array binds r, so that an expensive r
    is computed once and not for every element."""
    x = col(x)
    return F.get(F.transform(F.array(col(r)), lambda k: F.transform(x, lambda v: v * k)), 0)


def elementwise_sum_aggs(arr, width: int, prefix: str = "__s") -> list[Column]:
    """Aggregate columns summing position i of ``arr`` over rows, for i < width.

    Positions past a row's length contribute nothing. Each is an ordinary
    ``sum``, or a single vector sum beyond UNROLLED_WIDTH; Spark aggregates
    both partially before the shuffle.
    """
    arr = col(arr)
    if width > UNROLLED_WIDTH:
        given = F.transform(F.coalesce(arr, F.array().cast("array<double>")), lambda v: F.coalesce(v, F.lit(0.0)))
        padded = F.concat(given, F.array_repeat(F.lit(0.0), F.lit(width) - F.size(given)))
        return [Summarizer.sum(array_to_vector(padded)).alias(prefix)]
    return [F.sum(F.get(arr, i)).alias(f"{prefix}{i}") for i in range(width)]


def assemble_sum(width: int, length, prefix: str = "__s") -> Column:
    """Array of the ``width`` summed positions, cut to ``length`` elements."""
    if width > UNROLLED_WIDTH:
        return F.slice(vector_to_array(F.col(prefix)), 1, col(length))
    arr = F.array(*[F.coalesce(F.col(f"{prefix}{i}"), F.lit(0.0)) for i in range(width)])
    return F.slice(arr, 1, col(length))


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time.

    Spark puts an expression anew at every place that names it, also inside a
    function that runs per element; a bound variable is only read there.
    """
    return F.get(F.transform(F.array(value), use), 0)


def drop_prefixed(df: DataFrame, prefix: str = "__s") -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])


def mode_length(df: DataFrame, arr: str) -> DataFrame:
    """One-row frame with ``d``: the most frequent length of non-null ``arr``,
    ties going to the larger length."""
    return (df.where(F.col(arr).isNotNull())
              .groupBy(F.size(arr).alias("d")).count()
              .orderBy(F.col("count").desc(), F.col("d").desc())
              .limit(1).select("d"))


def format_vector(arr) -> Column:
    """Text form '[a, b, ...]'; every number reads back as the same double."""
    return F.concat(F.lit("["), F.array_join(F.transform(col(arr), lambda v: v.cast("string")),
                                             ", "), F.lit("]"))
