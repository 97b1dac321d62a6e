"""The three workloads written against the generic engine call
:func:`paramjoin.operators.param_join.param_join_apply`, each with its own
key expressions, model preparation, pair function and per-datum combiner.

* regression: latest points meet the models of their segment; the pair
  function is the squared-loss gradient, combined by elementwise sum;
* mixture: every point meets every component, without keys; the pair function
  is the log of weight times density at the observed coordinates, for which
  points of a batch that miss the same ones share a factorisation; the deltas
  are collected and normalised into the posterior vector;
* topics: the words of document blocks, with their document's
  probabilities, meet the topic vector of the word; the pair function gives
  each word's expected topic counts, combined by elementwise sum per block.

The job returns one row per datum: workload, datum_id, block_id (word
block for topics, else NULL) and the result vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.functions.arrays import (assemble_sum, dot_prefix, elementwise_sum_aggs,
                                        no_null_elements, scale)
from paramjoin.operators.latest import latest_one
from paramjoin.operators.param_join import DELTA, param_join_apply
from paramjoin.plans import gmm, lda, linreg
from paramjoin.session import stored
from paramjoin.sources.tables import read_table

def regression_gradients(points: DataFrame, params: DataFrame) -> DataFrame:
    data = linreg.usable_points(latest_one(points, ["sample_id"], "ingested_at")) \
        .select("sample_id", "segment", "x", "y")
    models = linreg.model_side(params)
    width = linreg.longest_model(models)
    return param_join_apply(
        data, models, datum_cols=["sample_id"], data_key="segment", model_key="model_segment",
        condition=F.size("theta") >= F.size("x"),
        apply=lambda: F.array(scale("x", dot_prefix("theta", "x", width) - F.col("y"))),
        combine=[F.max(F.size(DELTA)).alias("__len"), *elementwise_sum_aggs(DELTA, width)],
        finalize=lambda per: per.select(
            F.lit("lr").alias("workload"), F.col("sample_id").alias("datum_id"),
            F.lit(None).cast("int").alias("block_id"),
            assemble_sum(width, "__len").alias("result")))


def _log_weight(params: DataFrame, d: int):
    """Pair function: the component and its log weight at the point, in any number of dimensions."""
    blocks = gmm.model_blocks(params, d)

    def run(data: pa.Array, clusters: pa.Array) -> pa.Array:
        x, wanted = data.flatten().fill_null(0.0).to_numpy(zero_copy_only=False).reshape(-1, d), clusters.to_numpy()
        out = np.full(len(x), -np.inf)
        for block in blocks:
            models = block.value
            for at, cluster in enumerate(models.ids):
                rows = np.flatnonzero(wanted == cluster)
                if len(rows):
                    out[rows] = gmm.log_weights(gmm.ModelBlock(*(part[at:at + 1] for part in models)), x[rows])[:, 0]
        return pa.array(out)

    weight = F.arrow_udf(run, "double")
    return lambda: F.array(F.struct("cluster_id", weight("data", "cluster_id").alias("lw")))


def mixture_posteriors(points: DataFrame, params: DataFrame, d: int = gmm.DIM) -> DataFrame:
    data = gmm.distinct_points(points, d).where(F.col("n_missing") < d).select("point_id", "data")

    def finalize(per: DataFrame) -> DataFrame:
        srt = F.sort_array("deltas")
        mx = F.array_max(F.transform(srt, lambda e: e["lw"]))
        ex = F.transform(srt, lambda e: F.exp(e["lw"] - mx))
        total = F.aggregate(ex, F.lit(0.0), lambda a, v: a + v)
        return per.select(F.lit("gmm").alias("workload"), F.col("point_id").alias("datum_id"),
                          F.lit(None).cast("int").alias("block_id"),
                          F.transform(ex, lambda v: v / total).alias("result"))

    return param_join_apply(data, params.where("mix_prob > 0").select("cluster_id"), datum_cols=["point_id"],
                            apply=_log_weight(params, d), finalize=finalize)


def topic_expectations(blocks: DataFrame, docs: DataFrame, topic_rows: DataFrame,
                       topics: int = lda.TOPICS, wbs: int = lda.WORDS_PER_BLOCK) -> DataFrame:
    """Expected topic counts per document block.

    The data side is one row per (document block, word) with the word's
    count and its document's probabilities; the model side has
    one topic vector per global word id, and the two meet on word id
    (broadcast when the vocabulary passes the size check, else shuffled).
    Each pair gives the word's expected topic counts, summed per block.
    """
    ok_probs = (F.col("doc_probs").isNotNull() & (F.size("doc_probs") == topics)
                & no_null_elements("doc_probs"))
    blocks = lda.two_part_assemble(blocks, docs) \
        .where(ok_probs & (F.size("words") == F.size("counts")))
    data = (blocks.select("doc_id", "word_block_id", "doc_probs",
                          F.explode(F.arrays_zip("words", "counts")).alias("z"))
                  .select("doc_id", "word_block_id", "doc_probs",
                          (F.col("word_block_id") * F.lit(wbs) + F.col("z.words")).cast("int")
                          .alias("word_id"),
                          F.col("z.counts").cast("double").alias("count"))
                  .where(F.col("word_id").isNotNull() & (F.col("count") > 0)))

    vectors = stored(lda.word_topic_vectors(topic_rows, wbs, topics).select(
        F.col("word_id").alias("__w"), F.col("topic_probs").alias("__tp")))

    def word_expectation():
        # one fold: the total of the weights, then the normalised counts in
        # its finish step, so the products are formed twice per word and the
        # total once
        def weights():
            return F.zip_with("doc_probs", "__tp", lambda a, b: a * b)
        return F.aggregate(
            weights(), F.lit(0.0), lambda acc, v: acc + v,
            lambda tot: F.when(tot > 0, F.array(F.transform(
                weights(), lambda v: v / tot * F.col("count")))))

    return param_join_apply(
        data, vectors, datum_cols=["doc_id", "word_block_id"], data_key="word_id",
        model_key="__w", apply=word_expectation,
        combine=elementwise_sum_aggs(DELTA, topics),
        finalize=lambda per: per.select(
            F.lit("lda").alias("workload"), F.col("doc_id").alias("datum_id"),
            F.col("word_block_id").alias("block_id"),
            assemble_sum(topics, F.lit(topics)).alias("result")))


def param_join_apply_job(spark: SparkSession, base: str) -> DataFrame:
    """All three engine workloads over the given tables, one row per datum."""
    def t(name):
        return read_table(spark, base, name)
    return (regression_gradients(t("lr_points"), t("lr_params"))
            .unionByName(mixture_posteriors(t("gmm_points"), t("gmm_params")))
            .unionByName(topic_expectations(t("lda_blocks"), t("lda_docs"), t("lda_topic_rows"))))
