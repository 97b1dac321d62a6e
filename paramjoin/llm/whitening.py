"""Whitening of embeddings by incremental eigendecomposition.

Each task keeps the number, the mean and the eigendecomposition of the scatter
of the vectors it has seen. A block of vectors, centred and reduced to at most
as many rows as it has dimensions with the same scatter, enters by rank-one
updates: the new eigenvalues are the roots of a secular equation, and
directions that the update hardly touches are set aside (deflation). The tasks'
spectra are merged in groups by further rank-one updates. A last pass over all
vectors projects their covariance on the merged basis and solves that small
problem (Rayleigh-Ritz), which brings the components to double precision.

Entries become whole numbers first, so that counts, sums and deviations are
exact and the same in any order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.functions.arrays import all_finite, assemble_sum, elementwise_sum_aggs, mode_length, no_null_elements
from paramjoin.session import checkpoint_root

COMPONENTS = 8
#: A vector's entry c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Larger entries have no exact whole number here.
LARGEST = float(1 << 40)
BLOCK_ROWS = 4096
#: So many spectra are merged in one task.
FAN_IN = 16
EPS = np.finfo(float).eps


class Spectrum(NamedTuple):
    """Vectors seen so far: count, exact sums, and the ascending eigenvalues and eigenvectors of their scatter."""
    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """`poles` minus each root of 1 + sum(weights / (poles - root)), a row for each root.

    Every root lies between its pole and the next. It is sought as a distance
    from the nearer of the two, so that small differences keep all digits.
    """
    gaps = np.diff(poles, append=poles[-1] + weights.sum())
    at = np.arange(len(poles))
    middle = 1 + (weights / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    right = (middle < 0) & (at < len(poles) - 1)
    origin = at + right
    away = poles - poles[origin][:, None]
    own = weights[origin]
    others = np.where(at == origin[:, None], 0, weights)
    low, high = np.where(right, -gaps / 2, 0), np.where(right, 0, gaps / 2)
    high[-1] = gaps[-1]
    root = (low + high) / 2
    for _ in range(100):
        terms = others / np.where(others > 0, away - root[:, None], 1)
        level = 1 + terms.sum(axis=1)
        value = root * level - own
        slope = level + root * (terms / np.where(others > 0, away - root[:, None], 1)).sum(axis=1)
        below = (value < 0) == (root > 0)
        low, high = np.where(below, root, low), np.where(below, high, root)
        new = root - value / slope
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        done = np.abs(new - root) <= 4 * EPS * np.abs(new)
        root = new
        if done.all():
            break
    return away - root[:, None]


def rank_one(values: np.ndarray, vectors: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after v v' is added to the matrix."""
    z = v @ vectors
    size = np.sqrt(z @ z)
    small = 8 * EPS * max(values[-1], size * size)
    if size * size <= small * EPS:
        return values, vectors
    vectors = vectors.copy()
    cuts = np.flatnonzero(np.diff(values) > small) + 1
    for begin, end in zip([0, *cuts], [*cuts, len(values)]):
        if end - begin > 1:
            # Equal eigenvalues: turn their directions so that only the last one meets v.
            own = z[begin:end].copy()
            length = np.sqrt(own @ own)
            if length == 0:
                continue
            target = -np.copysign(length, own[-1])
            own[-1] -= target
            vectors[:, begin:end] -= np.outer(vectors[:, begin:end] @ own, own * (2 / (own @ own)))
            z[begin:end] = 0
            z[end - 1] = target
    moved = np.flatnonzero(np.abs(z) * size > small)
    if not len(moved):
        return values, vectors
    poles = values[moved]
    away = _secular_roots(poles, z[moved] ** 2)
    # Weights for which the computed roots are exact keep the new directions at right angles.
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    weights = np.copysign(np.sqrt(np.abs(np.prod(-away / between, axis=0))), z[moved])
    turn = weights / away
    turn /= np.sqrt((turn ** 2).sum(axis=1, keepdims=True))
    values = values.copy()
    nearest = np.abs(away).argmin(axis=1)
    at = np.arange(len(moved))
    values[moved] = poles[nearest] - away[at, nearest]
    vectors[:, moved] = vectors[:, moved] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def join(a: Spectrum, n: int, sums: np.ndarray, rows: np.ndarray) -> Spectrum:
    """A spectrum with n more vectors, given their sums and rows that have their scatter."""
    if n == 0:
        return a
    values, vectors = a.values, a.vectors
    if a.n:
        apart = (sums / n - a.sums / a.n) * np.sqrt(a.n * (n / (a.n + n)))
        rows = np.vstack([rows, apart])
    for row in rows:
        values, vectors = rank_one(values, vectors, row)
    return Spectrum(a.n + n, a.sums + sums, values, vectors)


def empty(d: int) -> Spectrum:
    return Spectrum(0, np.zeros(d, np.int64), np.zeros(d), np.eye(d))


def whole_numbers(vectors: pa.Array, d: int) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    cells = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, d)
    return np.floor(cells * SCALE).astype(np.int64) + SHIFT


def _spectra(d: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = empty(d)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                x = whole_numbers(batch.column(0).slice(at, BLOCK_ROWS), d)
                sums = x.sum(axis=0)
                seen = join(seen, len(x), sums, np.linalg.qr(x - sums / len(x), mode="r"))
        if seen.n:
            yield pa.RecordBatch.from_pandas(_table([seen]), preserve_index=False)
    return run


def _table(spectra: list[Spectrum]) -> pd.DataFrame:
    return pd.DataFrame({"n": [s.n for s in spectra], "sums": [s.sums for s in spectra],
                         "values": [s.values for s in spectra], "vectors": [s.vectors.ravel() for s in spectra]})


def _spectrum(row) -> Spectrum:
    return Spectrum(row.n, np.array(row.sums), np.array(row.values), np.array(row.vectors).reshape(len(row.sums), -1))


def merge(spectra: list[Spectrum]) -> Spectrum:
    first, *rest = spectra
    for s in rest:
        first = join(first, s.n, s.sums, (s.vectors * np.sqrt(np.maximum(s.values, 0))).T)
    return first


def spectrum(vectors: DataFrame, d: int) -> Spectrum:
    """The merged spectrum of a column of usable vectors: tasks first, then groups of FAN_IN spectra at a time."""
    schema = "n bigint, sums array<bigint>, values array<double>, vectors array<double>"
    parts = vectors.mapInArrow(_spectra(d), schema).withColumn("part", F.spark_partition_id()).checkpoint()

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        return _table([merge([_spectrum(r) for r in rows.itertuples()])]).assign(part=rows["part"].iloc[0] // FAN_IN)

    while parts.count() > 1:
        parts = parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(merged, schema + ", part int").checkpoint()
    last = parts.first()
    return _spectrum(last) if last else empty(d)


class Whitening(NamedTuple):
    """What turns a vector into uncorrelated components of variance 1."""
    n: int
    sums: np.ndarray
    #: A column for each component: its unit eigenvector over the root of its variance; NaN without variance.
    basis: np.ndarray
    #: Each component's share of the whole variance.
    explained: np.ndarray


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (x * n - sums) / n


def _products(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of all vectors projected on the columns of `basis`."""
    d, k = basis.shape
    shared = vectors.sparkSession.sparkContext.broadcast(basis)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                y = _centred(whole_numbers(batch.column(0).slice(at, BLOCK_ROWS), d), n, sums) @ shared.value
                total += y.T @ y
        yield pa.record_batch([pa.array(range(k), pa.int32()), pa.array(list(total))], names=["i", "cells"])

    rows = vectors.mapInArrow(run, "i int, cells array<double>").groupBy("i").agg(*elementwise_sum_aggs("cells", k)) \
        .select("i", assemble_sum(k, F.lit(k)).alias("cells")).collect()
    return np.array([r["cells"] for r in sorted(rows, key=lambda r: r["i"])]) / n


def usable(vec: str, d: int) -> Column:
    """True for vectors of d finite entries that have an exact whole number."""
    return F.coalesce((F.size(vec) == d) & no_null_elements(vec) & all_finite(vec)
                      & ~F.exists(vec, lambda c: F.abs(c) > LARGEST), F.lit(False))


def fit(vectors: DataFrame, d: int, components: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """The whitening of a column of usable vectors, and the largest entry by which the
    covariance of the whitened vectors differs from the identity. None without vectors."""
    checkpoint_root(vectors.sparkSession)
    seen = spectrum(vectors, d)
    if not seen.n:
        return None
    start = np.linalg.qr(seen.vectors[:, ::-1])[0]
    values, turn = np.linalg.eigh(_products(vectors, seen.n, seen.sums, start))
    whole = max(values.sum(), 0.0)
    values, directions = values[::-1][:components], (start @ turn)[:, ::-1][:, :components]
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])])
    varies = values > 64 * EPS * whole
    basis = directions / np.sqrt(np.where(varies, values, np.nan))
    off = np.abs(_products(vectors, seen.n, seen.sums, basis[:, varies]) - np.eye(varies.sum())).max() if varies.any() else 0.0
    explained = np.where(varies, values, 0) / (whole or 1)
    return Whitening(seen.n, seen.sums, basis, explained), float(off)


def _whitener(shared):
    def run(vectors: pa.Array) -> pa.Array:
        model: Whitening = shared.value
        d, k = model.basis.shape
        x = whole_numbers(vectors, d) * model.n - model.sums
        fits = (x.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 - 2 ** 20
        cells = pa.array((x / model.n @ model.basis).ravel(), from_pandas=True)
        return pa.StructArray.from_arrays(
            [pa.array((x ** 2).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * k, pa.int32()), cells)],
            ["deviation", "whitened"])
    return F.arrow_udf(run, "struct<deviation:bigint,whitened:array<double>>")


def whiten(table: DataFrame, vec_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: `row` (the input row), `component` (from 1, by
    falling variance), `n` (vectors fitted), `deviation` (the exact sum over dimensions of
    (n * x - sum of all x) squared, x being the whole numbers), `whitened`, `explained` (the
    component's share of the variance) and `identity_error` (how far the covariance of the
    whitened vectors is from the identity).

    Vectors that are missing, hold a missing, infinite or very large entry, or
    differ in length from most others are left out; a table without usable
    vectors gives no row. Repeated rows count each time. A deviation beyond 64
    bits and the values of a component without variance are null.
    """
    width = mode_length(table.select(F.col(vec_col).alias("v")), "v").first()
    d = width["d"] if width else 0
    rows = table.where(usable(f"`{vec_col}`", d)) if d else table.limit(0)
    got = fit(rows.select(F.col(vec_col).alias("v")), d, components) if d else None
    model, off = got or (Whitening(0, np.zeros(1, np.int64), np.zeros((1, 1)), np.zeros(1)), 0.0)
    found = _whitener(table.sparkSession.sparkContext.broadcast(model))(F.col("row").getField(vec_col))
    share = F.array(*map(F.lit, model.explained.tolist()))
    return rows.select(F.struct("*").alias("row")).select("row", found.alias("found")).select(
        "row", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened")).select(
        "row", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("at")).alias("explained"), F.lit(off).alias("identity_error"))


def whitening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's leading whitened components."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return whiten(vectors.select("vec_id", "embedding")).select(
        "row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
