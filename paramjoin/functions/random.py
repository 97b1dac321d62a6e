"""Seeded, repeatable random draws keyed by row values.

Every draw is a pure function of (seed, stream tag, row keys): a 64-bit hash
turned into a uniform. Results therefore do not depend on partitioning, task
order or retries, so a recomputed partition after an executor loss yields the
same values. Uniform, normal, exponential and categorical draws are JVM-side
column expressions; gamma draws (rejection sampling) run vectorised in numpy
on Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from paramjoin.functions.arrays import once
from pyspark.sql import types as T

_INV_2_53 = 1.0 / float(1 << 53)


def _hash(seed: int, *keys) -> Column:
    cols = [F.lit(int(seed)).cast("long")]
    for k in keys:
        cols.append(k if isinstance(k, Column) else F.lit(k))
    return F.xxhash64(*cols)


def uniform(seed: int, *keys) -> Column:
    """Uniform double in [0, 1) from the hash of (seed, keys)."""
    return F.shiftrightunsigned(_hash(seed, *keys), 11).cast("double") * F.lit(_INV_2_53)


def open_uniform(seed: int, *keys) -> Column:
    """Uniform double in (0, 1), safe for logarithms."""
    bits = F.shiftrightunsigned(_hash(seed, *keys), 11).cast("double")
    return (bits + F.lit(0.5)) * F.lit(_INV_2_53)


def standard_normal(seed: int, *keys) -> Column:
    """Standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = open_uniform(seed, *keys, "bm1")
    u2 = uniform(seed, *keys, "bm2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def exponential(seed: int, *keys) -> Column:
    """Exponential(1) draw, i.e. Gamma(1, 1)."""
    return -F.log(open_uniform(seed, *keys))


def row_key(seed: int, *keys) -> Column:
    """A 64-bit key for the numpy samplers, derived from (seed, keys)."""
    return _hash(seed, *keys)


def categorical(weights: Column, u: Column) -> Column:
    """0-based index drawn with probability weights[k] / sum(weights).

    ``u`` is a uniform in [0, 1). Weights need not sum to 1. The result is
    NULL for a NULL array, a NULL, negative or NaN weight, or a zero total. An
    index of weight 0 is never returned.
    """
    return once(weights, lambda own: once(F.aggregate(own, F.lit(0.0), lambda s, w: s + w),
                                          lambda total: once(u * total, lambda target: _pick(own, total, target))))


def _pick(weights: Column, total: Column, target: Column) -> Column:
    bad = F.exists(weights, lambda w: w.isNull() | (w < 0) | F.isnan(w))
    init = F.struct(F.lit(0.0).alias("cum"), F.lit(0).alias("i"),
                    F.lit(-1).alias("k"), F.lit(-1).alias("last"))

    def step(acc, w):
        cum = acc["cum"] + w
        hit = (acc["k"] < 0) & (w > 0) & (target < cum)
        return F.struct(cum.alias("cum"), (acc["i"] + 1).alias("i"),
                        F.when(hit, acc["i"]).otherwise(acc["k"]).alias("k"),
                        F.when(w > 0, acc["i"]).otherwise(acc["last"]).alias("last"))

    pick = F.aggregate(weights, init, step, lambda acc: F.when(acc["k"] >= 0, acc["k"]).otherwise(acc["last"]))
    return (F.when(weights.isNull() | bad | ~(total > 0), F.lit(None).cast("int"))
            .otherwise(pick))


# ---------------------------------------------------------------------------
# numpy side: counter-based uniforms and Marsaglia-Tsang gamma draws

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def _mix(z: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser over a uint64 array (wrapping arithmetic)."""
    z = (z ^ (z >> np.uint64(30))) * _M1
    z = (z ^ (z >> np.uint64(27))) * _M2
    return z ^ (z >> np.uint64(31))


def np_uniform(keys: np.ndarray, counter: int) -> np.ndarray:
    """Uniforms in (0, 1), one per key, for stream position ``counter``."""
    with np.errstate(over="ignore"):
        z = _mix(keys + np.uint64(counter + 1) * _GOLD)
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) * _INV_2_53


def np_normal(keys: np.ndarray, counter: int) -> np.ndarray:
    u1 = np_uniform(keys, 2 * counter)
    u2 = np_uniform(keys, 2 * counter + 1)
    return np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * np.pi * u2)


def element_keys(row_keys: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Distinct keys per (row, element) pair."""
    with np.errstate(over="ignore"):
        return _mix(row_keys.astype(np.uint64) ^ _mix(index.astype(np.uint64) + _GOLD))


def np_gamma(shape: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Gamma(shape, 1) draws by Marsaglia-Tsang, one per (shape, key).

    Rejection runs until every draw is accepted; each attempt uses fresh
    counter positions, so the result is exact and repeatable. Shapes below 1
    use the boost Gamma(a) = Gamma(a + 1) * U^(1/a).
    """
    shape = np.asarray(shape, dtype=np.float64)
    keys = np.asarray(keys).astype(np.uint64)
    out = np.full(shape.shape, np.nan)
    valid = shape > 0
    boost = valid & (shape < 1.0)
    a = np.where(boost, shape + 1.0, shape)
    d = a - 1.0 / 3.0
    c = 1.0 / np.sqrt(9.0 * np.where(valid, d, 1.0))
    pending = np.nonzero(valid)[0]
    attempt = 0
    while pending.size:
        k = keys[pending]
        z = np_normal(k, 3 * attempt)
        u = np_uniform(k, 6 * attempt + 1_000_003)
        dp, cp = d[pending], c[pending]
        v = (1.0 + cp * z) ** 3
        with np.errstate(invalid="ignore", divide="ignore"):
            ok = (v > 0) & (np.log(u) < 0.5 * z * z + dp - dp * v + dp * np.log(v))
        out[pending[ok]] = dp[ok] * v[ok]
        pending = pending[~ok]
        attempt += 1
    if boost.any():
        ub = np_uniform(keys[boost], 2_000_003)
        out[boost] *= ub ** (1.0 / shape[boost])
    return out


def _dirichlet_series(shapes: pd.Series, keys: pd.Series) -> pd.Series:
    lengths = np.fromiter((0 if s is None else len(s) for s in shapes), dtype=np.int64,
                          count=len(shapes))
    if lengths.sum() == 0:
        return pd.Series([None if s is None else [] for s in shapes])
    flat = np.concatenate([np.asarray(s, dtype=np.float64) for s in shapes if s is not None
                           and len(s)])
    row = np.repeat(np.arange(len(shapes)), lengths)
    pos = np.arange(flat.size) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ek = element_keys(keys.to_numpy().astype(np.int64).astype(np.uint64)[row], pos)
    g = np_gamma(flat, ek)
    sums = np.bincount(row, weights=g, minlength=len(shapes))
    vals = g / sums[row]
    parts = np.split(vals, np.cumsum(lengths)[:-1])
    return pd.Series([None if s is None else p for s, p in zip(shapes, parts)])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def dirichlet_draw(shapes: pd.Series, keys: pd.Series) -> pd.Series:
    """One Dirichlet(shapes) draw per row, keyed by a 64-bit row key."""
    return _dirichlet_series(shapes, keys)


@F.pandas_udf(T.DoubleType())
def gamma_draw(shape: pd.Series, keys: pd.Series) -> pd.Series:
    """One Gamma(shape, 1) draw per row, keyed by a 64-bit row key."""
    k = keys.to_numpy().astype(np.int64).astype(np.uint64)
    return pd.Series(np_gamma(shape.to_numpy(dtype=np.float64), k))
