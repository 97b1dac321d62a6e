"""Mixture models of wide vectors, checked on vectors that they weren't made from.

:func:`imputation_check` hides about a fifth of each vector and restores it under
one covariance that all labels share. Every vector has gaps of its own, so equal
gaps can't share a factorisation; instead the small systems of many vectors are
solved as one stack, all from the same inverse covariance.

:func:`label_check` gives each label its own covariance and judges every vector
by the model of the other half of the table, to find wrong and missing labels.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.functions.arrays import all_finite, no_null_elements
from paramjoin.operators.moments import group_moments
from paramjoin.session import stored
from paramjoin.sources.tables import read_table

log = logging.getLogger(__name__)
WIDTH = 64
#: Added to the diagonal of every covariance.
RIDGE = 0.001
#: Vectors whose systems are solved together.
STACK = 256


def usable(embeddings: DataFrame, d: int = WIDTH) -> DataFrame:
    """(vec_id, label, x) of the vectors with d finite entries."""
    good = (F.size("embedding") == d) & no_null_elements("embedding") & all_finite("embedding")
    return embeddings.where(good).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("x"))


def hidden(x: np.ndarray) -> np.ndarray:
    """Which entries are hidden: those whose first four decimals make a multiple of five."""
    return np.floor(np.abs(x) * 10_000) % 5 == 0


def restore(x: np.ndarray, gone: np.ndarray, log_mix: np.ndarray, means: np.ndarray, precision: np.ndarray) -> np.ndarray:
    """Vectors with their hidden entries replaced by conditional means over all components.

    Given the visible entries, the hidden ones h of a component have mean
    m_h - P_hh^-1 P_ho (x_o - m_o), P being the inverse covariance; with that
    filling, the quadratic form over all entries is that of the visible ones.
    """
    away = np.where(gone[:, None], 0, x[:, None] - means)
    system = np.where(gone[:, :, None] & gone[:, None], precision, np.eye(len(precision)))
    right = np.where(gone[:, None], away @ precision, 0)
    away = away - np.linalg.solve(system, right.transpose(0, 2, 1)).transpose(0, 2, 1)
    weights = log_mix - 0.5 * np.einsum("nkd,nkd->nk", away @ precision, away)
    weights = np.exp(weights - weights.max(axis=1, keepdims=True))
    weights /= weights.sum(axis=1, keepdims=True)
    return np.where(gone, np.einsum("nk,nkd->nd", weights, means + away), x)


def _vectors(batch: pa.RecordBatch, d: int) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


def imputation_check(embeddings: DataFrame, d: int = WIDTH) -> DataFrame:
    """(vec_id, pos, actual, imputed) for the hidden entries of all vectors with an even id.

    The model comes from the labelled vectors with an odd id; without any there is no row.
    """
    rows = usable(embeddings, d)
    schema = "vec_id bigint, pos int, actual double, imputed double"
    labels, pooled = [], np.zeros((d, d))
    for r in group_moments(rows.where("label is not null and vec_id % 2 != 0"), "label", "x", d).toLocalIterator():
        labels.append((r["n"], r["mean"]))
        pooled += np.array(r["scatter"])
    if not labels:
        return embeddings.sparkSession.createDataFrame([], schema)
    sizes, means = np.array([n for n, _ in labels]), np.array([m for _, m in labels])
    shared = embeddings.sparkSession.sparkContext.broadcast(
        (np.log(sizes / sizes.sum()), means, np.linalg.inv(pooled / sizes.sum() + RIDGE * np.eye(d))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, STACK):
                part = batch.slice(at, STACK)
                x = _vectors(part, d)
                gone = hidden(x)
                row, pos = np.nonzero(gone)
                yield pa.record_batch([part["vec_id"].take(pa.array(row)), pa.array(pos, pa.int32()), pa.array(x[gone]),
                                       pa.array(restore(x, gone, *shared.value)[gone])], names=["vec_id", "pos", "actual", "imputed"])

    return rows.where("vec_id % 2 = 0").select("vec_id", "x").mapInArrow(run, schema)


def label_check(embeddings: DataFrame, d: int = WIDTH) -> DataFrame:
    """(vec_id, label, best_label, doubt): the label whose component explains each vector best, and by how much
    (in log density) it beats the label given. Vectors with even and odd ids judge each other."""
    rows = usable(embeddings, d).withColumn("odd", F.col("vec_id") % 2 != 0)
    models = {}
    for odd in (False, True):
        found = sorted(group_moments(rows.where("label is not null").where(F.col("odd") == odd), "label", "x", d).toLocalIterator(),
                       key=lambda r: r["label"])
        total = sum(r["n"] for r in found)
        factors = [np.linalg.cholesky(np.array(r["scatter"]) / r["n"] + RIDGE * np.eye(d)) for r in found]
        models[odd] = [(r["label"], np.log(r["n"] / total) - np.log(np.diagonal(f)).sum() - d / 2 * np.log(2 * np.pi),
                        np.array(r["mean"]), np.linalg.inv(f)) for r, f in zip(found, factors)]
    shared = embeddings.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, odd = _vectors(batch, d), batch["odd"].to_numpy(zero_copy_only=False)
            given = batch["label"].to_pylist()
            best, doubt = [None] * len(x), [None] * len(x)
            for own in (False, True):
                model, at = shared.value[not own], np.flatnonzero(odd == own)
                if not model or not len(at):
                    continue
                scores = np.array([const - 0.5 * (((x[at] - mean) @ inverse.T) ** 2).sum(axis=1) for _, const, mean, inverse in model])
                places = {label: i for i, (label, *_) in enumerate(model)}
                for i, top, column in zip(at.tolist(), scores.argmax(axis=0), scores.T):
                    best[i] = model[top][0]
                    if given[i] in places:
                        doubt[i] = float(column[top] - column[places[given[i]]])
            yield pa.record_batch([batch["vec_id"], batch["label"], pa.array(best, pa.int32()), pa.array(doubt, pa.float64())],
                                  names=["vec_id", "label", "best_label", "doubt"])

    return rows.mapInArrow(run, "vec_id bigint, label int, best_label int, doubt double")


def imputation_check_job(spark: SparkSession, base: str) -> DataFrame:
    """Restore the hidden entries, write them and report their root mean squared error."""
    found = stored(imputation_check(read_table(spark, base, "embeddings")), "embedding_imputation_check")
    error = found.agg(F.sqrt(F.avg((F.col("imputed") - F.col("actual")) ** 2))).first()[0]
    log.info("root mean squared error of restored entries: %s", error)
    return found


def label_check_job(spark: SparkSession, base: str) -> DataFrame:
    return label_check(read_table(spark, base, "embeddings"))
